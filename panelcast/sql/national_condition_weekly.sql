-- Weekly national shares weighted by state harvested acres.
WITH s_p AS (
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
), nj AS (
  SELECT c.*, m.acres_harvested AS w FROM compact c
  LEFT JOIN metrics m ON m.agg_level_desc = 'STATE' AND m.state_alpha = c.state_alpha AND m.commodity_desc = c.commodity_desc AND m.year = c.year
  WHERE c.county_ansi = ''
)
SELECT commodity_desc, year, week, CASE WHEN count(GE) = count(*) AND sum(coalesce(w, 0)) > 0 THEN sum(coalesce(w, 0) * GE) / sum(coalesce(w, 0)) END AS GE, CASE WHEN count(FAIR) = count(*) AND sum(coalesce(w, 0)) > 0 THEN sum(coalesce(w, 0) * FAIR) / sum(coalesce(w, 0)) END AS FAIR, CASE WHEN count(PVP) = count(*) AND sum(coalesce(w, 0)) > 0 THEN sum(coalesce(w, 0) * PVP) / sum(coalesce(w, 0)) END AS PVP, CASE WHEN count(cond_index) = count(*) AND sum(coalesce(w, 0)) > 0 THEN sum(coalesce(w, 0) * cond_index) / sum(coalesce(w, 0)) END AS cond_index, count(*) AS states
FROM nj GROUP BY commodity_desc, year, week
