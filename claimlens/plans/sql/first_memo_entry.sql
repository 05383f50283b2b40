-- One translation memo entry per review id: the earliest written row, ties to the smallest
-- (title_en, text_en); a missing id is the blank id ''.
SELECT review_id, title_en, text_en
FROM (
    SELECT coalesce(review_id, '') AS review_id, title_en, text_en,
           row_number() OVER (
               PARTITION BY coalesce(review_id, '') ORDER BY cached_at, title_en, text_en
           ) AS rn
    FROM translation_cache
)
WHERE rn = 1
