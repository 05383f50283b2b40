-- Aspect ratings and survey answers of every review element of the latest fetch of each landed page:
-- the value of the last entry whose category is exactly the Italian label; none gives NULL for
-- ratings and '' for answers.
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
       CAST(json_extract(list_filter(json_extract(e, '$.secondaryRating[*]'), lambda x: json_extract_string(x, '$.category') = 'Varietà di programmi')[-1], '$.value') AS INTEGER) AS rating_programs,
       CAST(json_extract(list_filter(json_extract(e, '$.secondaryRating[*]'), lambda x: json_extract_string(x, '$.category') = 'Comfort di carico')[-1], '$.value') AS INTEGER) AS rating_loading,
       CAST(json_extract(list_filter(json_extract(e, '$.secondaryRating[*]'), lambda x: json_extract_string(x, '$.category') = 'Risultati di lavaggio ed asciugatura')[-1], '$.value') AS INTEGER) AS rating_washing,
       CAST(json_extract(list_filter(json_extract(e, '$.secondaryRating[*]'), lambda x: json_extract_string(x, '$.category') = 'Rumorosità')[-1], '$.value') AS INTEGER) AS rating_noise,
       coalesce(json_extract_string(list_filter(json_extract(e, '$.context[*]'), lambda x: json_extract_string(x, '$.category') = 'Età')[-1], '$.value'), '') AS age,
       coalesce(json_extract_string(list_filter(json_extract(e, '$.context[*]'), lambda x: json_extract_string(x, '$.category') = 'Descrivi te stesso/a:')[-1], '$.value'), '') AS household,
       coalesce(json_extract_string(list_filter(json_extract(e, '$.context[*]'), lambda x: json_extract_string(x, '$.category') = 'Quanto spesso usi questo prodotto?')[-1], '$.value'), '') AS usage_frequency
FROM elems
