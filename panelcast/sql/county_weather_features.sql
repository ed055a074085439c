-- Summer weather per climate division (county) and year.
WITH s AS (
  SELECT source, regexp_replace(line, '^\s+|\s+$', '', 'g') AS ls FROM climate_lines
), k AS (
  SELECT *,
    regexp_full_match(substring(ls, 1, 3), '\s*[+-]?[0-9]+\s*') AND regexp_full_match(substring(ls, 7, 4), '\s*[+-]?[0-9]+\s*') AS key_ok,
    regexp_replace(substring(ls, 11), '^\s+|\s+$', '', 'g') AS rest
  FROM s
), t AS (
  SELECT *,
    CASE WHEN key_ok THEN CAST(trim(substring(ls, 1, 3)) AS INTEGER) END AS code,
    CASE WHEN rest = '' THEN []::VARCHAR[] ELSE string_split_regex(rest, '\s+') END AS toks
  FROM k
), ok AS (
  SELECT source, code AS state_code,
         TRY_CAST(trim(substring(ls, 4, 3)) AS INTEGER) AS division,
         CAST(trim(substring(ls, 7, 4)) AS INTEGER) AS year,
         toks[1:12] AS vals
  FROM t
  WHERE ls <> '' AND key_ok AND NOT (code > 50 AND code <> 110) AND len(toks) >= 12
    AND len(list_filter(toks[1:12], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) = 0
)
, parsed AS (
  SELECT source, state_code, state_alpha, division, year,
         CAST(month AS INTEGER) AS month, CAST(vals[month] AS DOUBLE) AS value
  FROM (
    SELECT ok.*, c.state_alpha, unnest(range(1, 13)) AS month
    FROM ok JOIN state_codes c ON c.code = ok.state_code
  )
)
, w AS (
  SELECT state_alpha, county_ansi, year,
    bool_or(source = 'climate-temp-monthly-v2') AS has_t,
    bool_or(source = 'climate-prec-monthly-v2') AS has_p,
    avg(value) FILTER (WHERE source = 'climate-temp-monthly-v2' AND month = 7) AS t7,
    avg(value) FILTER (WHERE source = 'climate-temp-monthly-v2' AND month = 8) AS t8,
    avg(value) FILTER (WHERE source = 'climate-prec-monthly-v2' AND month = 6) AS p6,
    avg(value) FILTER (WHERE source = 'climate-prec-monthly-v2' AND month = 7) AS p7,
    avg(value) FILTER (WHERE source = 'climate-prec-monthly-v2' AND month = 8) AS p8
  FROM (SELECT *, lpad(CAST(division AS VARCHAR), 3, '0') AS county_ansi FROM parsed WHERE division > 0)
  GROUP BY state_alpha, county_ansi, year
), f AS (
  SELECT *,
    CASE WHEN t7 IS NULL AND t8 IS NULL THEN NULL ELSE (coalesce(t7, 0) + coalesce(t8, 0)) / ((t7 IS NOT NULL)::INT + (t8 IS NOT NULL)::INT) END AS temp_JA,
    CASE WHEN p7 IS NULL AND p8 IS NULL THEN NULL ELSE (coalesce(p7, 0) + coalesce(p8, 0)) / ((p7 IS NOT NULL)::INT + (p8 IS NOT NULL)::INT) END AS prec_JA
  FROM w WHERE has_t AND has_p
)
SELECT state_alpha, county_ansi, year, temp_JA, prec_JA, prec_JA * prec_JA AS prec_JA_sq, p6 AS prec_jun FROM f
