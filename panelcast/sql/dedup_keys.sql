-- First landed condition record per normalised key.
WITH n AS (
  SELECT record_id, loaded_at, commodity_desc, unit_desc,
    upper(regexp_replace(state_alpha, '\s', '', 'g')) AS state_alpha, county_ansi,
    CASE WHEN regexp_full_match(trim(year), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              AND CAST(trim(year) AS DOUBLE) = floor(CAST(trim(year) AS DOUBLE))
         THEN CAST(CAST(trim(year) AS DOUBLE) AS INTEGER) END AS year,
    reference_period_desc, Value
  FROM condition_records WHERE statisticcat_desc = 'CONDITION'
)
SELECT record_id, loaded_at, commodity_desc, unit_desc, state_alpha, county_ansi, year, reference_period_desc, Value
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY state_alpha, county_ansi, commodity_desc, year, reference_period_desc, unit_desc
    ORDER BY record_id) AS rn
  FROM n
) WHERE rn = 1
