-- Survey answers of every review on the assembled pages encoded through the code label lists: age band
-- midpoint, household size, uses per week; the first label id of an exact, case-sensitive label decides.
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
,
answers AS (
    SELECT queried_product_id, page_no, pos,
           coalesce(json_extract_string(list_filter(json_extract(e, '$.context[*]'), lambda x: json_extract_string(x, '$.category') = 'Età')[-1], '$.value'), '') AS age,
           coalesce(json_extract_string(list_filter(json_extract(e, '$.context[*]'), lambda x: json_extract_string(x, '$.category') = 'Descrivi te stesso/a:')[-1], '$.value'), '') AS household,
           coalesce(json_extract_string(list_filter(json_extract(e, '$.context[*]'), lambda x: json_extract_string(x, '$.category') = 'Quanto spesso usi questo prodotto?')[-1], '$.value'), '') AS usage_frequency
    FROM elems
),
codes AS (
    SELECT list, label, arg_min(value, label_id) AS value FROM code_labels GROUP BY list, label
)
SELECT a.queried_product_id, a.page_no, CAST(a.pos AS INTEGER) AS pos,
       CAST(trunc(ca.value) AS INTEGER) AS age_midpoint,
       CAST(trunc(ch.value) AS INTEGER) AS household_size,
       CAST(cu.value AS DOUBLE) AS usage_weekly
FROM answers a
LEFT JOIN codes ca ON ca.list = 'age' AND ca.label = a.age
LEFT JOIN codes ch ON ch.list = 'household' AND ch.label = a.household
LEFT JOIN codes cu ON cu.list = 'usage' AND cu.label = a.usage_frequency
