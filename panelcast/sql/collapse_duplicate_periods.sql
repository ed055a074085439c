-- Soybean annual features of all counties of a state-year, averaged.
WITH t AS (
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
)
SELECT state_alpha, year, avg(gex_JA_mean) AS gex_JA_mean, avg(gex_JA_min) AS gex_JA_min,
  avg(fair_JA_mean) AS fair_JA_mean, avg(pvp_JA_max) AS pvp_JA_max, avg(cond_index_JA_mean) AS cond_index_JA_mean,
  avg(gex_week31) AS gex_week31, avg(gex_trend) AS gex_trend, count(*) AS rows
FROM annual WHERE season_weeks > 0 AND commodity_desc = 'SOYBEANS'
GROUP BY state_alpha, year
