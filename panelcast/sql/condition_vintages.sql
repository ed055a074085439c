-- Every value of each rating key with the time in which it was the latest known.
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
), loads AS (
  -- Of loads at one time the largest record counts.
  SELECT * FROM t WHERE year IS NOT NULL AND week IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY state_alpha, county_ansi, commodity_desc, year, week, condition, loaded_at ORDER BY record_id DESC) = 1
), opened AS (
  SELECT * FROM loads
  WINDOW k AS (PARTITION BY state_alpha, county_ansi, commodity_desc, year, week, condition ORDER BY loaded_at)
  QUALIFY lag(record_id) OVER k IS NULL OR lag(pct) OVER k IS DISTINCT FROM pct
)
SELECT state_alpha, county_ansi, commodity_desc, year, week, condition,
  row_number() OVER k AS version, pct, record_id, loaded_at AS valid_from, lead(loaded_at) OVER k AS valid_to
FROM opened
WINDOW k AS (PARTITION BY state_alpha, county_ansi, commodity_desc, year, week, condition ORDER BY loaded_at)
