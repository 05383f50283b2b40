-- Every catalog product URL in the sitemap documents, ranked by document number then offset,
-- reduced per model code to the URL of its last occurrence, the rank of its first, and a count.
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
)
SELECT model_code, arg_max(url, rank) AS url, CAST(min(rank) AS BIGINT) AS first, CAST(count(*) AS BIGINT) AS n
FROM hits
GROUP BY model_code
