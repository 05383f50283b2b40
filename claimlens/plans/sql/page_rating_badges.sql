-- Average rating and review count of the first rating badge ("4,5 (120)") anywhere in each landed
-- product page, scripts included; a comma decimal reads as a point; no badge gives NULLs.
SELECT model_code, timezone('UTC', fetched_at) AS fetched_at,
       CASE WHEN regexp_matches(html, '([0-9]+[.,][0-9]+)[ \t\n\r\f\v]*\(([0-9]+)\)')
            THEN CAST(replace(regexp_extract(html, '([0-9]+[.,][0-9]+)[ \t\n\r\f\v]*\(([0-9]+)\)', 1), ',', '.') AS DOUBLE) END AS avg_rating,
       CASE WHEN regexp_matches(html, '([0-9]+[.,][0-9]+)[ \t\n\r\f\v]*\(([0-9]+)\)')
            THEN TRY_CAST(regexp_extract(html, '([0-9]+[.,][0-9]+)[ \t\n\r\f\v]*\(([0-9]+)\)', 2) AS INTEGER) END AS review_count
FROM product_pages
