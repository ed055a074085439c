import random
import re
from collections import Counter

import pytest

from panelcast.llm.host_rules import beta_prior, judge_documents
from panelcast.llm.lines import drop_boilerplate_lines
from panelcast.llm.toxicity import train_toxicity
from tests.llm.rows import frame, odd_rows, prose, row


def base_measures(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    times = Counter(windows)
    repeat = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 5)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat)


def test_measures_and_verdicts(spark):
    rows = odd_rows()
    rows += [row(100 + i, prose(i, 40) + "\n" + prose(i % 3, 12) * 2 + " a | <b> $5 #x", f"host{i % 4}") for i in range(40)]
    rows += [row(200 + i, "too short", "junk.example") for i in range(30)] + [row(300, prose(300, 60), "junk.example")]
    rows += [row(400 + i, prose(400 + i, 60), f"good{i % 20}") for i in range(200)]
    rows += [row(301, prose(301, 60), "new.example"), row(302, "short", "new.example")]
    got = judge_documents(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    want = Counter((r[0], *base_measures(r[1])) for r in rows)
    assert want == Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)
    kept = {r.doc_id: r.kept for r in got}
    assert not kept[300] and kept[301]  # a bad host takes its good page with it; one bad page does not condemn a small host


def test_prior_follows_the_spread_of_hosts(spark):
    schema = "n long, failed long"
    alike = spark.createDataFrame([(1000, 100)] * 20, schema)
    apart = spark.createDataFrame([(1000, 0)] * 18 + [(1000, 1000)] * 2, schema)
    a, b = beta_prior(alike)
    c, d = beta_prior(apart)
    assert a / (a + b) == pytest.approx(0.1) and c / (c + d) == pytest.approx(0.1)
    assert a + b > 100 * (c + d) / 10
    assert beta_prior(spark.createDataFrame([], schema)) == (1.0, 1.0)


def test_lines_of_many_sites_go_and_all_else_stays(spark):
    footer, rare, copied = "All rights reserved.", "seen on nine sites", prose(500, 60)
    rows = [row(i, f"{prose(i, 20)}\n  {footer}\n\n{rare if i < 9 else i}", f"site{i}") for i in range(14)]
    rows += [row(100 + i, copied, f"site{i}") for i in range(14)]  # copies of one text are no boilerplate
    rows += [row(200, footer, "site1"), row(201, None, "site2")]
    got = {r.doc_id: r for r in drop_boilerplate_lines(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for r in rows:
        want = r[1]
        if want and footer in want and r[0] != 0:
            want = "\n".join(x for x in want.split("\n") if x.strip() != footer)
        assert tuple(got[r[0]]) == (r[0], want, *r[2:])


def test_exact_counts_decide_near_the_threshold(spark):
    rows = [row(1000 * n + i, f"{prose(1000 * n + i, 12)}\nline of {n}", f"site{i}") for n in range(8, 13) for i in range(n)]
    got = drop_boilerplate_lines(frame(spark, rows), min_sites=10).collect()
    left = Counter(x for r in got for x in r.text.split("\n") if x.startswith("line of"))
    assert left == {"line of 8": 8, "line of 9": 9, "line of 10": 1, "line of 11": 1, "line of 12": 1}


def test_texts_copied_on_one_site_still_count_for_their_own(spark):
    texts = [f"{prose(i, 12)}\nShare this page" for i in range(12)]
    rows = [row(i, t, f"site{i}") for i, t in enumerate(texts)] + [row(100 + i, t, "archive") for i, t in enumerate(texts)]
    got = drop_boilerplate_lines(frame(spark, rows), min_sites=10).collect()
    assert [r.doc_id for r in got if "Share this page" in r.text] == [0]


def test_odd_rows_pass_line_removal(spark):
    rows = odd_rows()
    df = frame(spark, rows)
    got = drop_boilerplate_lines(df)
    assert got.columns == df.columns and Counter(map(tuple, got.collect())) == Counter(rows)
    assert drop_boilerplate_lines(frame(spark, [])).count() == 0


def test_toxicity_on_held_out_texts(spark):
    """Insults made up for the test mark the toxic texts; a fifth of the unlabelled texts hold them too."""
    r = random.Random(0)

    def text(i, toxic):
        words = prose(i, r.randint(30, 200)).split()
        for _ in range(r.randint(1, 4) if toxic else 0):
            words.insert(r.randrange(len(words)), r.choice(["Zonk,", "blarg", "FRELL!"]))
        return " ".join(words)

    known = frame(spark, [row(i, text(i, True)) for i in range(300)])
    unlabelled = frame(spark, [row(1000 + i, text(1000 + i, i % 5 == 0)) for i in range(1500)] + odd_rows())
    model = train_toxicity(known, unlabelled, prior=0.2)
    test = [(i % 2 == 0, row(5000 + i, text(5000 + i, i % 2 == 0))) for i in range(300)]
    df = frame(spark, [x for _, x in test] + odd_rows())
    got = {x.doc_id: x.s for x in df.select("doc_id", model.score(df.text).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    right = sum((got[x[0]] >= 0.7) == toxic for toxic, x in test)
    assert right >= 0.9 * len(test)


def test_toxicity_without_examples_gives_the_prior(spark):
    none = frame(spark, [])
    df = frame(spark, [row(1, "some words"), row(2, None)])
    model = train_toxicity(none, df, prior=0.1)
    assert [round(x.s, 6) for x in df.select(model.score(df.text).alias("s")).collect()] == [0.1, 0.1]
