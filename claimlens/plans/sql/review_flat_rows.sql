-- The 21-column raw review row of every review element on the assembled pages: text fields default to
-- '' when absent, votes to 0 when absent (a present null stays NULL), line breaks become spaces, badges
-- become two flags and the last entry of each Italian aspect or survey label gives its column.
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
)
SELECT queried_product_id,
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
       coalesce(json_extract_string(list_filter(json_extract(e, '$.context[*]'), lambda x: json_extract_string(x, '$.category') = 'Quanto spesso usi questo prodotto?')[-1], '$.value'), '') AS usage_frequency
FROM elems
