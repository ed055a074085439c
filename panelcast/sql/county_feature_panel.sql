-- The feature panel of every county and commodity with a bushel yield.
WITH c_s AS (
  SELECT source, regexp_replace(line, '^\s+|\s+$', '', 'g') AS ls FROM climate_lines
), c_k AS (
  SELECT *,
    regexp_full_match(substring(ls, 1, 3), '\s*[+-]?[0-9]+\s*') AND regexp_full_match(substring(ls, 7, 4), '\s*[+-]?[0-9]+\s*') AS key_ok,
    regexp_replace(substring(ls, 11), '^\s+|\s+$', '', 'g') AS rest
  FROM c_s
), c_t AS (
  SELECT *, CASE WHEN key_ok THEN CAST(trim(substring(ls, 1, 3)) AS INTEGER) END AS code,
    CASE WHEN rest = '' THEN []::VARCHAR[] ELSE string_split_regex(rest, '\s+') END AS toks
  FROM c_k
), c_ok AS (
  SELECT source, code AS state_code, TRY_CAST(trim(substring(ls, 4, 3)) AS INTEGER) AS division,
         CAST(trim(substring(ls, 7, 4)) AS INTEGER) AS year, toks[1:12] AS vals
  FROM c_t
  WHERE ls <> '' AND key_ok AND NOT (code > 50 AND code <> 110) AND len(toks) >= 12
    AND len(list_filter(toks[1:12], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) = 0
), parsed AS (
  SELECT source, state_code, state_alpha, division, year, CAST(month AS INTEGER) AS month, CAST(vals[month] AS DOUBLE) AS value
  FROM (SELECT c_ok.*, sc.state_alpha, unnest(range(1, 13)) AS month FROM c_ok JOIN state_codes sc ON sc.code = c_ok.state_code)
),
cweather_w AS (
  SELECT state_alpha, county_ansi, year,
    bool_or(source = 'climate-temp-monthly-v2') AS has_t, bool_or(source = 'climate-prec-monthly-v2') AS has_p,
    avg(value) FILTER (WHERE source = 'climate-temp-monthly-v2' AND month = 7) AS t7,
    avg(value) FILTER (WHERE source = 'climate-temp-monthly-v2' AND month = 8) AS t8,
    avg(value) FILTER (WHERE source = 'climate-prec-monthly-v2' AND month = 6) AS p6,
    avg(value) FILTER (WHERE source = 'climate-prec-monthly-v2' AND month = 7) AS p7,
    avg(value) FILTER (WHERE source = 'climate-prec-monthly-v2' AND month = 8) AS p8
  FROM (SELECT *, lpad(CAST(division AS VARCHAR), 3, '0') AS county_ansi FROM parsed WHERE division > 0) GROUP BY state_alpha, county_ansi, year
), cweather AS (
  SELECT state_alpha, county_ansi, year, temp_JA, prec_JA, prec_JA * prec_JA AS prec_JA_sq, p6 AS prec_jun FROM (
    SELECT *,
      CASE WHEN t7 IS NULL AND t8 IS NULL THEN NULL ELSE (coalesce(t7, 0) + coalesce(t8, 0)) / ((t7 IS NOT NULL)::INT + (t8 IS NOT NULL)::INT) END AS temp_JA,
      CASE WHEN p7 IS NULL AND p8 IS NULL THEN NULL ELSE (coalesce(p7, 0) + coalesce(p8, 0)) / ((p7 IS NOT NULL)::INT + (p8 IS NOT NULL)::INT) END AS prec_JA
    FROM cweather_w WHERE has_t AND has_p)
),
s_p AS (
  SELECT page_id, request, page_no, fetched_at, http_status, body,
    http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS counts
  FROM survey_pages
), s_w AS (
  SELECT *, row_number() OVER (PARTITION BY request, page_no ORDER BY counts DESC, fetched_at DESC, page_id DESC) AS rn,
    CASE WHEN NOT counts THEN 0 WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') ELSE 0 END AS n_records
  FROM s_p
), s_raw AS (
  SELECT page_id, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec, unnest(range(CAST(n_records AS BIGINT))) AS record_pos
  FROM s_w WHERE counts AND rn = 1 AND n_records > 0
), records AS (
  SELECT page_id, record_pos, CASE WHEN regexp_full_match(regexp_replace(rec->>'year', '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND CAST(regexp_replace(rec->>'year', '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(CAST(regexp_replace(rec->>'year', '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(CAST(regexp_replace(rec->>'year', '^\s+|\s+$', '', 'g') AS DOUBLE) AS INTEGER) END AS year,
    upper(regexp_replace(rec->>'state_alpha', '\s', '', 'g')) AS state_alpha, rec->>'county_ansi' AS county_ansi,
    rec->>'agg_level_desc' AS agg_level_desc, rec->>'commodity_desc' AS commodity_desc,
    rec->>'statisticcat_desc' AS statisticcat_desc, rec->>'unit_desc' AS unit_desc,
    rec->>'reference_period_desc' AS reference_period_desc, CASE WHEN regexp_full_match(replace(regexp_replace(rec->>'Value', '^\s+|\s+$', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(regexp_replace(rec->>'Value', '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) END AS value
  FROM s_raw
), sya AS (
  SELECT state_alpha AS state, year,
    avg(value) FILTER (WHERE statisticcat_desc = 'YIELD' AND unit_desc = 'BU / ACRE') AS yield_bu_acre,
    CAST(round(coalesce(sum(value) FILTER (WHERE statisticcat_desc = 'AREA HARVESTED' AND unit_desc = 'ACRES'), 0)) AS BIGINT) AS acres_harvested
  FROM records
  WHERE agg_level_desc = 'STATE' AND commodity_desc = 'SOYBEANS' AND state_alpha IN ('IA', 'IL', 'IN', 'OH', 'MO', 'MN', 'NE')
    AND year BETWEEN 1988 AND 2024 AND statisticcat_desc IN ('YIELD', 'AREA HARVESTED')
  GROUP BY state_alpha, year
), national AS (
  SELECT year, avg(value) AS yield_bu_acre, avg(value) * 0.0272155422 / 0.40468564224 AS yield_t_ha
  FROM records
  WHERE agg_level_desc = 'NATIONAL' AND commodity_desc = 'SOYBEANS' AND statisticcat_desc = 'YIELD'
    AND unit_desc = 'BU / ACRE' AND reference_period_desc = 'YEAR' AND year BETWEEN 1988 AND 2024
  GROUP BY year
), metrics AS (
  SELECT agg_level_desc, state_alpha, county_ansi, commodity_desc, year,
    avg(value) FILTER (WHERE statisticcat_desc = 'YIELD') AS yield,
    min(unit_desc) FILTER (WHERE statisticcat_desc = 'YIELD') AS yield_unit,
    coalesce(sum(value) FILTER (WHERE statisticcat_desc = 'AREA HARVESTED'), 0) AS acres_harvested
  FROM records WHERE statisticcat_desc IN ('YIELD', 'AREA HARVESTED') AND year IS NOT NULL
  GROUP BY agg_level_desc, state_alpha, county_ansi, commodity_desc, year
), cj AS (
  SELECT w.state_alpha, w.county_ansi, m.commodity_desc, w.year, m.yield, w.temp_JA, w.prec_JA, w.prec_JA_sq, m.acres_harvested
  FROM cweather w JOIN metrics m ON m.state_alpha = w.state_alpha AND m.county_ansi = w.county_ansi AND m.year = w.year
  WHERE m.agg_level_desc = 'COUNTY' AND m.yield_unit = 'BU / ACRE'
), cpanel AS (
  SELECT state_alpha, county_ansi, commodity_desc, year, yield AS yield_bu_acre, CAST(year - 1987 AS DOUBLE) AS trend, jun_shortfall,
    temp_JA, prec_JA, prec_JA_sq, CAST(year = 2003 AS DOUBLE) AS dummy_2003, acres_harvested, acres_harvested * 0.40468564224 AS harvest_ha
  FROM (SELECT *,
    CASE WHEN count(yield) OVER g < count(*) OVER g THEN 0.0
         WHEN yield <= quantile_cont(yield, 0.1) OVER g THEN avg(yield) OVER g - yield ELSE 0.0 END AS jun_shortfall
  FROM cj WINDOW g AS (PARTITION BY state_alpha, county_ansi, commodity_desc))
)
SELECT * FROM cpanel
