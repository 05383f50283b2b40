-- Raw reviews of catalog dishwashers: rows whose queried product is a landed sitemap product whose URL
-- is not an accessory URL and is a dishwasher URL (every catalog URL lies under the dishwasher path, so
-- the name test of the category rule cannot add a product here), in worklist, page and position order.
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
),
raw AS (
    SELECT el.queried_product_id,
           coalesce(json_extract_string(e, '$.productId'), '') AS review_product_id,
           json_extract_string(e, '$.id') AS review_id,
           coalesce(json_extract_string(e, '$.locale'), '') AS locale,
           coalesce(json_extract_string(e, '$.date'), '') AS date,
           CAST(json_extract(e, '$.rating') AS INTEGER) AS rating,
           replace(replace(coalesce(json_extract_string(e, '$.title'), ''), chr(13), ' '), chr(10), ' ') AS title,
           replace(replace(coalesce(json_extract_string(e, '$.text'), ''), chr(13), ' '), chr(10), ' ') AS text,
           coalesce(json_extract_string(e, '$.user'), '') AS user,
           CAST(json_extract(e, '$.recommendation') AS BOOLEAN) AS recommendation,
           coalesce(list_contains(json_extract_string(e, '$.badges[*].id'), 'incentivizedReview'), false) AS is_incentivized,
           coalesce(list_contains(json_extract_string(e, '$.badges[*].id'), 'verifiedPurchaser'), false) AS is_verified,
           CASE WHEN json_exists(e, '$.upVotes') THEN CAST(json_extract(e, '$.upVotes') AS INTEGER) ELSE 0 END AS upvotes,
           CASE WHEN json_exists(e, '$.downVotes') THEN CAST(json_extract(e, '$.downVotes') AS INTEGER) ELSE 0 END AS downvotes,
           CAST(json_extract(list_filter(json_extract(e, '$.secondaryRating[*]'), lambda x: json_extract_string(x, '$.category') = 'Varietà di programmi')[-1], '$.value') AS INTEGER) AS rating_programs,
           CAST(json_extract(list_filter(json_extract(e, '$.secondaryRating[*]'), lambda x: json_extract_string(x, '$.category') = 'Comfort di carico')[-1], '$.value') AS INTEGER) AS rating_loading,
           CAST(json_extract(list_filter(json_extract(e, '$.secondaryRating[*]'), lambda x: json_extract_string(x, '$.category') = 'Risultati di lavaggio ed asciugatura')[-1], '$.value') AS INTEGER) AS rating_washing,
           CAST(json_extract(list_filter(json_extract(e, '$.secondaryRating[*]'), lambda x: json_extract_string(x, '$.category') = 'Rumorosità')[-1], '$.value') AS INTEGER) AS rating_noise,
           coalesce(json_extract_string(list_filter(json_extract(e, '$.context[*]'), lambda x: json_extract_string(x, '$.category') = 'Età')[-1], '$.value'), '') AS age,
           coalesce(json_extract_string(list_filter(json_extract(e, '$.context[*]'), lambda x: json_extract_string(x, '$.category') = 'Descrivi te stesso/a:')[-1], '$.value'), '') AS household,
           coalesce(json_extract_string(list_filter(json_extract(e, '$.context[*]'), lambda x: json_extract_string(x, '$.category') = 'Quanto spesso usi questo prodotto?')[-1], '$.value'), '') AS usage_frequency,
           w.pos AS pos_product, el.page_no AS page_no, el.pos AS pos_in_page
    FROM elems el JOIN worklist w ON el.queried_product_id = w.model_code
    WHERE coalesce(w.review_count, 0) > 0
),
dishwashers AS (
    SELECT c.model_code
    FROM catalog c JOIN latest_pages p ON c.model_code = p.model_code
    WHERE lower(c.url) NOT LIKE '%/accessori/%' AND lower(c.url) LIKE '%/lavastoviglie%'
)
SELECT queried_product_id, review_product_id, review_id, locale, date, rating, title, text, user, recommendation, is_incentivized, is_verified, upvotes, downvotes, rating_programs, rating_loading, rating_washing, rating_noise, age, household, usage_frequency
FROM raw
WHERE queried_product_id IN (SELECT model_code FROM dishwashers)
ORDER BY pos_product, page_no, pos_in_page
