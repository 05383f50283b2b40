-- Review elements of the assembled pages of every worklist product, stamped with the product's sitemap
-- position: (product, position, page, position in page, review id).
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
docs AS (
    SELECT sitemap_seq,
           regexp_extract_all(body, '(?i)https://shop\.lavatech-demo\.test(/it/it/catalogo/lavastoviglie/[^<\s"]+/([A-Za-z0-9]{8,14}))', 1) AS paths,
           regexp_extract_all(body, '(?i)https://shop\.lavatech-demo\.test(/it/it/catalogo/lavastoviglie/[^<\s"]+/([A-Za-z0-9]{8,14}))', 2) AS codes
    FROM sitemaps
),
based AS (
    SELECT sitemap_seq, paths, codes,
           coalesce(sum(len(paths)) OVER (
               ORDER BY sitemap_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) AS base
    FROM docs
),
hits AS (
    SELECT unnest(codes) AS model_code,
           'https://shop.lavatech-demo.test' || unnest(paths) AS url,
           base + unnest(range(1, len(paths) + 1)) AS rank
    FROM based
),
catalog AS (
    SELECT model_code, arg_max(url, rank) AS url, CAST(min(rank) AS BIGINT) AS pos
    FROM hits
    GROUP BY model_code
),
latest_pages AS (
    SELECT model_code, arg_max(html, fetched_at) AS html
    FROM product_pages
    GROUP BY model_code
),
worklist AS (
    SELECT c.model_code, c.pos,
           CASE WHEN regexp_matches(p.html, '([0-9]+[.,][0-9]+)[ \t\n\r\f\v]*\(([0-9]+)\)')
                THEN TRY_CAST(regexp_extract(p.html, '([0-9]+[.,][0-9]+)[ \t\n\r\f\v]*\(([0-9]+)\)', 2) AS INTEGER) END AS review_count
    FROM catalog c JOIN latest_pages p ON c.model_code = p.model_code
)
SELECT el.queried_product_id, w.pos AS pos_product, el.page_no, CAST(el.pos AS INTEGER) AS pos,
       json_extract_string(el.e, '$.id') AS review_id
FROM elems el JOIN worklist w ON el.queried_product_id = w.model_code
WHERE coalesce(w.review_count, 0) > 0
