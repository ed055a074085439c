import re

from panelcast.sources.climate import climate_line_rejects, parse_climate_lines

CODES = [(1, "FL"), (8, "IA"), (110, "US")]

# Made-up fixed-width lines covering every acceptance rule.
LINES = [
    "0080011999   1.00   1.10   2.00   3.00   4.00   5.00   4.50   3.50   3.00   2.00   1.50   1.20",
    "  0080001998   1.00   1.10   2.00   3.00   4.00   5.00   4.50   3.50   3.00   2.00   1.50   1.20\t",
    "1100002001   1.0   2.0   3.0   4.0   5.0   6.0   7.0   8.0   9.0  10.0  11.0  12.0  13.0",
    "",
    "   \t ",
    "0510011999   1.00   1.10   2.00   3.00   4.00   5.00   4.50   3.50   3.00   2.00   1.50   1.20",
    "0080011999   1.00   1.10   2.00   3.00   4.00   5.00   4.50   3.50   3.00   2.00   1.50",
    "0080011999   1.00      M   2.00   3.00   4.00   5.00   4.50   3.50   3.00   2.00   1.50   1.20",
    "0080011999   1,00   1.10   2.00   3.00   4.00   5.00   4.50   3.50   3.00   2.00   1.50   1.20",
    "X080011999   1.00   1.10   2.00   3.00   4.00   5.00   4.50   3.50   3.00   2.00   1.50   1.20",
    "0080012025   1.00   1.10   2.00   3.00   4.00   5.00   4.50   3.50   3.00 -99.90 -99.90 -99.90",
    "0020011999   1.00   1.10   2.00   3.00   4.00   5.00   4.50   3.50   3.00   2.00   1.50   1.20",
]


def brute_force(line):
    s = line.strip()
    if not s:
        return "blank", None
    try:
        code, div, year = int(s[0:3]), s[3:6], int(s[6:10])
    except ValueError:
        return "bad_key", None
    if code > 50 and code != 110:
        return "code_out_of_range", None
    toks = s[10:].split()
    if len(toks) < 12:
        return "short", None
    if not all(re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t) for t in toks[:12]):
        return "bad_value", None
    return None, (code, int(div), year, [float(t) for t in toks[:12]])


def test_rejects_match_brute_force(spark):
    lines = spark.createDataFrame([("t", x) for x in LINES], "source string, line string")
    got = sorted((r["line"], r["reason"]) for r in climate_line_rejects(lines).collect())
    want = sorted((x, brute_force(x)[0]) for x in LINES if brute_force(x)[0] is not None)
    assert got == want


def test_parse_matches_brute_force(spark):
    lines = spark.createDataFrame([("t", x) for x in LINES], "source string, line string")
    codes = spark.createDataFrame(CODES, "code int, state_alpha string")
    got = sorted(
        (r["state_code"], r["state_alpha"], r["division"], r["year"], r["month"], r["value"])
        for r in parse_climate_lines(lines, codes).collect()
    )
    names = dict(CODES)
    want = []
    for x in LINES:
        reason, parsed = brute_force(x)
        if reason is None and parsed[0] in names:
            code, div, year, vals = parsed
            want += [(code, names[code], div, year, m + 1, v) for m, v in enumerate(vals)]
    assert got == sorted(want)
    # Accepted and rejected lines together make up the input; code 2 has no state.
    assert len({(w[0], w[3], w[2]) for w in want}) == 4
