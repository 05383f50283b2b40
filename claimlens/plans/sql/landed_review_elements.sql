-- Every review element of every landed review page (latest fetch per product and page; copies count
-- once): (product, page, 0-based position, review id, the element as compact JSON text). A body that
-- is not valid JSON, or has no array at data.reviews.reviews, gives no rows.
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
elems AS (
    SELECT queried_product_id, page_no,
           unnest(json_extract(arr, '$[*]')) AS e,
           unnest(generate_series(0, n - 1)) AS pos
    FROM counted
    WHERE n > 0
)
SELECT queried_product_id, page_no, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.id') AS review_id,
       CAST(e AS VARCHAR) AS review
FROM elems
