-- Incentivized and verified flags of every review element of the latest fetch of each landed page,
-- from the badge ids; absent or empty badges give false.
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
       coalesce(list_contains(json_extract_string(e, '$.badges[*].id'), 'incentivizedReview'), false) AS is_incentivized,
       coalesce(list_contains(json_extract_string(e, '$.badges[*].id'), 'verifiedPurchaser'), false) AS is_verified
FROM elems
