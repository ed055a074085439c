-- Every rejected climate line with the first rule it breaks.
WITH s AS (
  SELECT source, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS ls FROM climate_lines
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
)
SELECT source, line,
  CASE WHEN ls = '' THEN 'blank'
       WHEN NOT key_ok THEN 'bad_key'
       WHEN code > 50 AND code <> 110 THEN 'code_out_of_range'
       WHEN len(toks) < 12 THEN 'short'
       WHEN len(list_filter(toks[1:12], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) > 0 THEN 'bad_value'
  END AS reason
FROM t
WHERE ls = '' OR NOT key_ok OR (code > 50 AND code <> 110) OR len(toks) < 12
   OR len(list_filter(toks[1:12], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) > 0
