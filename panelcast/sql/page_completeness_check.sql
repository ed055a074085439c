-- Per request, whether the counting pages form a complete run.
WITH p AS (
  SELECT page_id, request, page_no, fetched_at, http_status, body,
    http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS counts
  FROM survey_pages
), w AS (
  SELECT *,
    row_number() OVER (PARTITION BY request, page_no ORDER BY counts DESC, fetched_at DESC, page_id DESC) AS rn,
    CASE WHEN NOT counts THEN 0 WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') ELSE 0 END AS n_records
  FROM p
), classified AS (
  SELECT *, counts AND rn = 1 AS is_latest,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN NOT counts THEN 'bad_json'
         WHEN rn > 1 THEN 'superseded'
         WHEN n_records = 0 THEN 'no_data' END AS reason
  FROM w
), raw AS (
  SELECT page_id, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec,
         unnest(range(CAST(n_records AS BIGINT))) AS record_pos
  FROM classified WHERE reason IS NULL
), records AS (
  SELECT page_id, record_pos,
    CASE WHEN regexp_full_match(regexp_replace(rec->>'year', '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND CAST(regexp_replace(rec->>'year', '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(CAST(regexp_replace(rec->>'year', '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(CAST(regexp_replace(rec->>'year', '^\s+|\s+$', '', 'g') AS DOUBLE) AS INTEGER) END AS year,
    rec->>'year' AS year_text,
    upper(regexp_replace(rec->>'state_alpha', '\s', '', 'g')) AS state_alpha,
    rec->>'county_ansi' AS county_ansi,
    rec->>'agg_level_desc' AS agg_level_desc,
    rec->>'commodity_desc' AS commodity_desc,
    rec->>'statisticcat_desc' AS statisticcat_desc,
    rec->>'unit_desc' AS unit_desc,
    rec->>'reference_period_desc' AS reference_period_desc,
    rec->>'Value' AS value_text,
    CASE WHEN regexp_full_match(replace(regexp_replace(rec->>'Value', '^\s+|\s+$', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(regexp_replace(rec->>'Value', '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) END AS value
  FROM raw
)
, per AS (
  SELECT request,
    count(DISTINCT page_no) FILTER (WHERE is_latest) AS pages,
    max(page_no) FILTER (WHERE is_latest) AS max_page,
    CAST(coalesce(sum(n_records) FILTER (WHERE is_latest), 0) AS BIGINT) AS records,
    list(page_no) FILTER (WHERE is_latest) AS have,
    arg_max(n_records, page_no) FILTER (WHERE is_latest) AS last_n,
    TRY_CAST(nullif(regexp_extract(any_value(request), '(^|&)page_size=([0-9]+)', 2), '') AS INTEGER) AS page_size
  FROM classified GROUP BY request
), m AS (
  SELECT *, CASE WHEN max_page IS NULL THEN []::INTEGER[]
                 ELSE list_filter(CAST(range(1, max_page + 1) AS INTEGER[]), lambda x: NOT list_contains(coalesce(have, []), x)) END AS missing_pages
  FROM per
)
SELECT request, pages, max_page, records, missing_pages,
  max_page IS NOT NULL AND len(missing_pages) = 0 AND coalesce(last_n < page_size, false) AS complete
FROM m
