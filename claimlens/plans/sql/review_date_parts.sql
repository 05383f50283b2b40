-- Year, month, day and time of day of every review on the assembled pages, as written on the clock:
-- the zone suffix is dropped before parsing, never applied. Time is HH:MM:SS, plus six fraction digits
-- when the fraction is not zero; blank or unparsable dates give NULL parts.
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
dated AS (
    SELECT queried_product_id, page_no, pos, coalesce(json_extract_string(e, '$.date'), '') AS date,
           regexp_replace(coalesce(json_extract_string(e, '$.date'), ''), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS local
    FROM elems
),
parsed AS (
    SELECT *, coalesce(
               try_strptime(local, '%Y-%m-%dT%H:%M:%S.%f'),
               try_strptime(local, '%Y-%m-%dT%H:%M:%S'),
               try_strptime(local, '%Y%m%dT%H%M%S')
           ) AS ts
    FROM dated
)
SELECT queried_product_id, page_no, CAST(pos AS INTEGER) AS pos, date,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CASE WHEN ts IS NULL THEN NULL
            WHEN epoch_us(ts) % 1000000 = 0 THEN strftime(ts, '%H:%M:%S')
            ELSE strftime(ts, '%H:%M:%S') || '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0')
       END AS time
FROM parsed
