-- National panel of ratings with yield and area, years with a yield.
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
weather_w AS (
  SELECT state_alpha, year,
    bool_or(source = 'climate-temp-monthly-v2') AS has_t, bool_or(source = 'climate-prec-monthly-v2') AS has_p,
    avg(value) FILTER (WHERE source = 'climate-temp-monthly-v2' AND month = 7) AS t7,
    avg(value) FILTER (WHERE source = 'climate-temp-monthly-v2' AND month = 8) AS t8,
    avg(value) FILTER (WHERE source = 'climate-prec-monthly-v2' AND month = 6) AS p6,
    avg(value) FILTER (WHERE source = 'climate-prec-monthly-v2' AND month = 7) AS p7,
    avg(value) FILTER (WHERE source = 'climate-prec-monthly-v2' AND month = 8) AS p8
  FROM (SELECT *, NULL AS _x FROM parsed WHERE true) GROUP BY state_alpha, year
), weather AS (
  SELECT state_alpha, year, temp_JA, prec_JA, prec_JA * prec_JA AS prec_JA_sq, p6 AS prec_jun FROM (
    SELECT *,
      CASE WHEN t7 IS NULL AND t8 IS NULL THEN NULL ELSE (coalesce(t7, 0) + coalesce(t8, 0)) / ((t7 IS NOT NULL)::INT + (t8 IS NOT NULL)::INT) END AS temp_JA,
      CASE WHEN p7 IS NULL AND p8 IS NULL THEN NULL ELSE (coalesce(p7, 0) + coalesce(p8, 0)) / ((p7 IS NOT NULL)::INT + (p8 IS NOT NULL)::INT) END AS prec_JA
    FROM weather_w WHERE has_t AND has_p)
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
),
ew AS (
  SELECT w.state_alpha AS state, w.year, w.temp_JA, w.prec_JA, w.prec_JA_sq, a.yield_bu_acre, a.acres_harvested
  FROM weather w LEFT JOIN sya a ON a.state = w.state_alpha AND a.year = w.year
  WHERE w.state_alpha IN ('IA', 'IL', 'IN', 'OH', 'MO', 'MN', 'NE') AND w.year BETWEEN 1988 AND 2024
), detail AS (
  SELECT state, year, yield_bu_acre, CAST(year - 1987 AS DOUBLE) AS trend, jun_shortfall, temp_JA, prec_JA, prec_JA_sq,
    CAST(year = 2003 AS DOUBLE) AS dummy_2003, CAST(acres_harvested AS DOUBLE) AS acres_harvested,
    acres_harvested * 0.40468564224 AS harvest_ha
  FROM (SELECT *,
    CASE WHEN count(yield_bu_acre) OVER g < count(*) OVER g THEN 0.0
         WHEN yield_bu_acre <= quantile_cont(yield_bu_acre, 0.1) OVER g THEN avg(yield_bu_acre) OVER g - yield_bu_acre ELSE 0.0 END AS jun_shortfall
  FROM ew WINDOW g AS (PARTITION BY state))
),
t AS (
  SELECT
    upper(regexp_replace(state_alpha, '\s', '', 'g')) AS state_alpha,
    county_ansi, commodity_desc,
    CASE WHEN regexp_full_match(trim(year), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              AND CAST(trim(year) AS DOUBLE) = floor(CAST(trim(year) AS DOUBLE))
         THEN CAST(CAST(trim(year) AS DOUBLE) AS INTEGER) END AS year,
    TRY_CAST(nullif(regexp_extract(reference_period_desc, '([0-9]+)', 1), '') AS INTEGER) AS week,
    regexp_replace(replace(unit_desc, 'PCT ', ''), '^\s+|\s+$', '', 'g') AS condition,
    CASE WHEN regexp_full_match(replace(regexp_replace(Value, '^\s+|\s+$', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(replace(regexp_replace(Value, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) END AS pct,
    record_id, loaded_at
  FROM condition_records
  WHERE statisticcat_desc = 'CONDITION'
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY state_alpha, county_ansi, commodity_desc, year, week, condition
    ORDER BY loaded_at DESC, record_id DESC) AS rn
  FROM t WHERE year IS NOT NULL AND week IS NOT NULL
), clean AS (
SELECT state_alpha, county_ansi, commodity_desc, year, week, condition, pct, record_id, loaded_at
FROM r WHERE rn = 1
), weekly AS (
  SELECT state_alpha, county_ansi, commodity_desc, year, week,
    coalesce(avg(pct) FILTER (WHERE condition IN ('EXCELLENT', 'GOOD')), 0) AS GE,
    coalesce(avg(pct) FILTER (WHERE condition = 'FAIR'), 0) AS FAIR,
    coalesce(avg(pct) FILTER (WHERE condition IN ('POOR', 'VERY POOR')), 0) AS PVP
  FROM clean WHERE condition IN ('EXCELLENT', 'GOOD', 'FAIR', 'POOR', 'VERY POOR')
  GROUP BY state_alpha, county_ansi, commodity_desc, year, week
), compact AS (
  SELECT *, (5 * GE + 3 * FAIR + PVP) / 100 AS cond_index FROM weekly
), annual AS (
  SELECT state_alpha, county_ansi, commodity_desc, year,
    avg(GE) FILTER (WHERE week BETWEEN 27 AND 35) AS gex_JA_mean,
    min(GE) FILTER (WHERE week BETWEEN 27 AND 35) AS gex_JA_min,
    avg(FAIR) FILTER (WHERE week BETWEEN 27 AND 35) AS fair_JA_mean,
    max(PVP) FILTER (WHERE week BETWEEN 27 AND 35) AS pvp_JA_max,
    avg(cond_index) FILTER (WHERE week BETWEEN 27 AND 35) AS cond_index_JA_mean,
    coalesce(avg(GE) FILTER (WHERE week = 31), 0) AS gex_week31,
    coalesce(avg(GE) FILTER (WHERE week = 35), 0) - coalesce(avg(GE) FILTER (WHERE week = 24), 0) AS gex_trend,
    count(*) FILTER (WHERE week BETWEEN 27 AND 35) AS season_weeks
  FROM compact GROUP BY state_alpha, county_ansi, commodity_desc, year
), sc AS (
  SELECT state_alpha AS state, year, gex_JA_mean, gex_JA_min, fair_JA_mean, pvp_JA_max, cond_index_JA_mean, gex_week31, gex_trend FROM annual
  WHERE season_weeks > 0 AND county_ansi = '' AND commodity_desc = 'SOYBEANS'
), ej AS (
  SELECT sc.*, d.yield_bu_acre, d.harvest_ha, d.acres_harvested FROM sc LEFT JOIN detail d ON d.state = sc.state AND d.year = sc.year
  WHERE sc.year BETWEEN 1987 AND 2024
), epanel AS (
  SELECT year, CASE WHEN count(yield_bu_acre) = count(*) AND sum(coalesce(harvest_ha, 0)) > 0 THEN sum(coalesce(harvest_ha, 0) * yield_bu_acre) / sum(coalesce(harvest_ha, 0)) END AS yield_bu_acre, CASE WHEN count(gex_JA_mean) = count(*) AND sum(coalesce(harvest_ha, 0)) > 0 THEN sum(coalesce(harvest_ha, 0) * gex_JA_mean) / sum(coalesce(harvest_ha, 0)) END AS gex_JA_mean, CASE WHEN count(gex_JA_min) = count(*) AND sum(coalesce(harvest_ha, 0)) > 0 THEN sum(coalesce(harvest_ha, 0) * gex_JA_min) / sum(coalesce(harvest_ha, 0)) END AS gex_JA_min, CASE WHEN count(fair_JA_mean) = count(*) AND sum(coalesce(harvest_ha, 0)) > 0 THEN sum(coalesce(harvest_ha, 0) * fair_JA_mean) / sum(coalesce(harvest_ha, 0)) END AS fair_JA_mean, CASE WHEN count(pvp_JA_max) = count(*) AND sum(coalesce(harvest_ha, 0)) > 0 THEN sum(coalesce(harvest_ha, 0) * pvp_JA_max) / sum(coalesce(harvest_ha, 0)) END AS pvp_JA_max, CASE WHEN count(cond_index_JA_mean) = count(*) AND sum(coalesce(harvest_ha, 0)) > 0 THEN sum(coalesce(harvest_ha, 0) * cond_index_JA_mean) / sum(coalesce(harvest_ha, 0)) END AS cond_index_JA_mean, CASE WHEN count(gex_week31) = count(*) AND sum(coalesce(harvest_ha, 0)) > 0 THEN sum(coalesce(harvest_ha, 0) * gex_week31) / sum(coalesce(harvest_ha, 0)) END AS gex_week31, CASE WHEN count(gex_trend) = count(*) AND sum(coalesce(harvest_ha, 0)) > 0 THEN sum(coalesce(harvest_ha, 0) * gex_trend) / sum(coalesce(harvest_ha, 0)) END AS gex_trend,
    coalesce(sum(harvest_ha), 0) AS harvest_ha, coalesce(sum(acres_harvested), 0) AS acres_harvested
  FROM ej GROUP BY year
)
SELECT * FROM epanel WHERE yield_bu_acre IS NOT NULL
