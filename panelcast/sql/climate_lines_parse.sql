-- Accepted climate lines, one row per line and month.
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
SELECT source, state_code, state_alpha, division, year,
       CAST(month AS INTEGER) AS month, CAST(vals[month] AS DOUBLE) AS value
FROM (
  SELECT ok.*, c.state_alpha, unnest(range(1, 13)) AS month
  FROM ok JOIN state_codes c ON c.code = ok.state_code
)
