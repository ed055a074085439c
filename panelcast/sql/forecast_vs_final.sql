-- In-season forecasts against the final annual estimate.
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
, r AS (
  SELECT * FROM records
  WHERE agg_level_desc IN ('STATE', 'NATIONAL') AND year IS NOT NULL AND value IS NOT NULL
), finals AS (
  SELECT state_alpha, commodity_desc, statisticcat_desc, year, avg(value) AS final
  FROM r WHERE reference_period_desc = 'YEAR'
  GROUP BY ALL
), forecasts AS (
  SELECT state_alpha, commodity_desc, statisticcat_desc, year, reference_period_desc, avg(value) AS forecast
  FROM r WHERE starts_with(reference_period_desc, 'YEAR - ') AND ends_with(reference_period_desc, 'FORECAST')
  GROUP BY ALL
)
SELECT f.state_alpha, f.commodity_desc, f.statisticcat_desc, f.year, f.reference_period_desc,
  f.forecast, n.final, n.final - f.forecast AS revision,
  CASE WHEN n.final <> 0 THEN 100 * (n.final - f.forecast) / n.final END AS revision_pct
FROM forecasts f JOIN finals n USING (state_alpha, commodity_desc, statisticcat_desc, year)
