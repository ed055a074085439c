import hashlib
import re

from pyspark.sql import functions as F

from panelcast.llm.infilling import fill_in_middle, original_text, parts
from tests.llm.rows import frame, odd_rows, prose, row

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text, percent, first):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", text, None, None
    if h[3] % 100 < first:
        return doc_id, len(units), "spm", f"<S>{s}<P>{p}<M>{m}", p, m
    return doc_id, len(units), "psm", f"<P>{p}<S>{s}<M>{m}", p, m


def test_same_parts_as_a_plain_loop_and_exact_texts_back(spark):
    rows = odd_rows() + [row(100 + i, prose(i, 1 + i % 50) + " " * (i % 3)) for i in range(200)]
    rows += [row(400, "has a <S> mark"), row(401, "ends with <"), row(402, "$1 \\1 {3} <P"), row(403, "<" * 50), row(404, "a b \x85c \n")]
    rows += [row(500 + i, "word " * 60_000) for i in range(5)]
    for percent, first in ((50, 80), (100, 50)):
        made = fill_in_middle(frame(spark, rows), percent, first)
        prefix, middle, _ = parts(F.col("output"), F.col("form"))
        got = made.select("doc_id", "n", "form", "output", prefix.alias("p"), middle.alias("m"), original_text(F.col("output"), F.col("form")).alias("back"))
        got = sorted(map(tuple, got.collect()), key=repr)
        want = sorted(((*by_hand(r[0], r[1], percent, first), r[1] or "") for r in rows), key=repr)
        assert got == want
    assert fill_in_middle(frame(spark, [])).count() == 0
