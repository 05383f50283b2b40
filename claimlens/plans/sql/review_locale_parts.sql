-- Language and country of every review on the assembled pages (latest fetch of each page, from page 0
-- through the first page with fewer than 50 reviews): the locale split at its first underscore.
WITH fetched AS (
    SELECT queried_product_id, page_no, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.data.reviews.reviews') END AS arr
    FROM review_pages
),
latest AS (
    SELECT queried_product_id, page_no, arg_max(arr, fetched_at) AS arr
    FROM fetched
    GROUP BY queried_product_id, page_no
),
counted AS (
    SELECT queried_product_id, page_no, arr,
           CAST(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS BIGINT) AS n
    FROM latest
),
stops AS (
    SELECT queried_product_id, min(CASE WHEN n < 50 THEN page_no END) AS stop
    FROM counted
    GROUP BY queried_product_id
),
elems AS (
    SELECT c.queried_product_id, c.page_no,
           unnest(json_extract(c.arr, '$[*]')) AS e,
           unnest(generate_series(0, c.n - 1)) AS pos
    FROM counted c JOIN stops s ON c.queried_product_id = s.queried_product_id
    WHERE c.n > 0 AND (s.stop IS NULL OR c.page_no <= s.stop)
),
located AS (
    SELECT queried_product_id, page_no, pos, coalesce(json_extract_string(e, '$.locale'), '') AS locale
    FROM elems
)
SELECT queried_product_id, page_no, CAST(pos AS INTEGER) AS pos, locale,
       CASE WHEN strpos(locale, '_') > 0 THEN substr(locale, 1, strpos(locale, '_') - 1) ELSE locale END AS language,
       CASE WHEN strpos(locale, '_') > 0 THEN substr(locale, strpos(locale, '_') + 1) ELSE '' END AS country
FROM located
