-- Review pages kept per product: the latest fetch of each page, from page 0 through the first
-- page with fewer than 50 reviews (all pages when none is short); unparsable bodies hold 0 reviews.
WITH fetched AS (
    SELECT queried_product_id, page_no, fetched_at,
           CASE WHEN json_valid(body)
                THEN coalesce(json_array_length(json_extract(body, '$.data.reviews.reviews')), 0)
                ELSE 0 END AS n
    FROM review_pages
),
latest AS (
    SELECT queried_product_id, page_no, arg_max(n, fetched_at) AS n_reviews
    FROM fetched
    GROUP BY queried_product_id, page_no
),
stops AS (
    SELECT queried_product_id, min(CASE WHEN n_reviews < 50 THEN page_no END) AS stop
    FROM latest
    GROUP BY queried_product_id
)
SELECT l.queried_product_id, l.page_no, CAST(l.n_reviews AS INTEGER) AS n_reviews
FROM latest l JOIN stops s ON l.queried_product_id = s.queried_product_id
WHERE s.stop IS NULL OR l.page_no <= s.stop
