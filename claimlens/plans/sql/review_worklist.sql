-- Catalog products whose reviews are collected: sitemap codes with a landed page (its latest fetch)
-- whose first rating badge counts more than zero reviews; with the code's sitemap position.
WITH docs AS (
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
SELECT model_code, review_count, pos
FROM worklist
WHERE coalesce(review_count, 0) > 0
