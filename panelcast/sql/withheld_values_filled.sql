-- Final yield, area and production per measure; a missing one is worked out from the other two.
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
, finals AS (
  SELECT * FROM records WHERE reference_period_desc = 'YEAR' AND year IS NOT NULL
), measures AS (
  SELECT DISTINCT commodity_desc, replace(unit_desc, ' / ACRE', '') AS measure
  FROM finals WHERE statisticcat_desc = 'YIELD' AND unit_desc LIKE '% / ACRE'
), per_measure AS (
  SELECT agg_level_desc, state_alpha, county_ansi, f.commodity_desc, year, measure,
    avg(value) FILTER (statisticcat_desc = 'YIELD') AS yield, avg(value) FILTER (statisticcat_desc = 'PRODUCTION') AS production
  FROM finals f JOIN measures m ON f.commodity_desc = m.commodity_desc
    AND (statisticcat_desc = 'YIELD' AND unit_desc = measure || ' / ACRE' OR statisticcat_desc = 'PRODUCTION' AND unit_desc = measure)
  GROUP BY ALL
), areas AS (
  SELECT agg_level_desc, state_alpha, county_ansi, commodity_desc, year, avg(value) AS acres
  FROM finals WHERE statisticcat_desc = 'AREA HARVESTED' AND unit_desc = 'ACRES' GROUP BY ALL
), joined AS (
  SELECT p.*, acres,
    CASE WHEN yield IS NULL AND production IS NOT NULL AND acres <> 0 THEN 'YIELD'
         WHEN acres IS NULL AND production IS NOT NULL AND yield <> 0 THEN 'AREA HARVESTED'
         WHEN production IS NULL AND yield IS NOT NULL AND acres IS NOT NULL THEN 'PRODUCTION' END AS filled
  FROM per_measure p LEFT JOIN areas a
    ON p.agg_level_desc IS NOT DISTINCT FROM a.agg_level_desc AND p.state_alpha IS NOT DISTINCT FROM a.state_alpha
    AND p.county_ansi IS NOT DISTINCT FROM a.county_ansi AND p.commodity_desc = a.commodity_desc AND p.year = a.year
)
SELECT agg_level_desc, state_alpha, county_ansi, commodity_desc, year, measure,
  CASE filled WHEN 'YIELD' THEN production / acres ELSE yield END AS yield,
  CASE filled WHEN 'AREA HARVESTED' THEN production / yield ELSE acres END AS acres,
  CASE filled WHEN 'PRODUCTION' THEN yield * acres ELSE production END AS production,
  filled, CASE WHEN yield * acres <> 0 THEN production / (yield * acres) END AS ratio
FROM joined
