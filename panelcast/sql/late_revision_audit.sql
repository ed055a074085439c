-- Rating values changed after their first load.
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
), o AS (
  SELECT *,
    row_number() OVER (PARTITION BY state_alpha, county_ansi, commodity_desc, year, week, condition ORDER BY loaded_at, record_id) AS rf,
    row_number() OVER (PARTITION BY state_alpha, county_ansi, commodity_desc, year, week, condition ORDER BY loaded_at DESC, record_id DESC) AS rl,
    count(*) OVER (PARTITION BY state_alpha, county_ansi, commodity_desc, year, week, condition) AS versions
  FROM t WHERE year IS NOT NULL AND week IS NOT NULL
), f AS (SELECT * FROM o WHERE rf = 1), l AS (SELECT * FROM o WHERE rl = 1)
SELECT f.state_alpha, f.county_ansi, f.commodity_desc, f.year, f.week, f.condition,
  f.pct AS first_pct, l.pct AS last_pct, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
  CAST(floor(date_diff('microsecond', f.loaded_at, l.loaded_at) / 86400000000.0) AS INTEGER) AS days_late,
  f.versions
FROM f JOIN l USING (state_alpha, county_ansi, commodity_desc, year, week, condition)
WHERE f.pct IS DISTINCT FROM l.pct
