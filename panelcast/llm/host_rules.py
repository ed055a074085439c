"""Quality rules judged per document and per host.

Every document is measured by simple rules.  Failures are then counted by
host, and each host's failure rate is shrunk towards the rate of all hosts by
a beta prior fitted to the hosts themselves, so that a host with few documents
is not condemned by them.  Documents of a failing host are dropped with it.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import values
from panelcast.session import Stage

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text has zeros.

    ``n_words`` and ``word_chars``: words between ASCII blanks and their
    characters; ``n_symbols``: characters of ``SYMBOLS``; ``n_dup_lines``: lines
    with a word that equal an earlier line; ``n_repeat_words``: words inside
    windows of five words that come twice or more.
    """

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        rows = [_measure(t or "") for t in values(texts)]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(MEASURES), MEASURES)

    return measure(text)


def _measure(text: str) -> tuple[int, ...]:
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, BLANKS)) if words else 0
    lines = text.split("\n")
    repeated = 0
    if len(set(lines)) < len(lines):
        repeated = sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.strip(BLANKS))
    return len(words), chars, sum(map(text.count, SYMBOLS)), repeated, _repeat_words(words)


def _repeat_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, reach = 0, 0
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered += i + WINDOW - max(i, reach)
            reach = i + WINDOW
    return covered


def judge_documents(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_host_failures: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """(doc_id, host, the measures, base_failed, host_rate, kept) for every row.

    A document fails with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them repeated.  It is kept if it passes and its
    host's shrunk failure rate is at most ``max_host_failures``.

    Documents without a host are judged by their own rules alone.  Repeated
    rows each count; null ids are kept; other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "host-rules")
    few = F.col("m.n_words") < min_words
    repetitive = 100 * F.col("m.n_repeat_words") > max_repeat_percent * F.col("m.n_words")
    measured = stage.write(
        docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m")).select(
            "doc_id", "host", "m.*", (few | repetitive).alias("base_failed")
        ),
        "measured",
    )
    # As a written table its size is known, and Spark sends it to the documents unless it is too large.
    counts = F.count("*").alias("n"), F.count_if("base_failed").alias("failed")
    hosts = stage.write(measured.where("host is not null").groupBy("host").agg(*counts), "hosts")
    a, b = beta_prior(hosts)
    rate = (F.col("failed") + a) / (F.col("n") + a + b)
    judged = measured.join(hosts.select("host", rate.alias("host_rate")), "host", "left")
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_failures)
    return judged.select("doc_id", "host", *MEASURES, "base_failed", "host_rate", kept.alias("kept"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of failure rates over ``hosts`` (n, failed), by moments.

    The spread expected from counting alone is taken off the observed spread.
    Hosts that differ by no more than that give a firm prior at the common
    rate; no hosts at all give a flat one.
    """
    p = F.col("failed") / F.col("n")
    r = hosts.agg(
        F.count("*").alias("hosts"),
        (F.sum("failed") / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * p * p) / F.sum("n")).alias("square"),
        (F.count("*") / F.sum("n")).alias("per_row"),
    ).first()
    if not r["hosts"]:
        return 1.0, 1.0
    mean = min(max(r["mean"], 1e-6), 1 - 1e-6)
    room = mean * (1 - mean)
    between = r["square"] - r["mean"] ** 2 - room * r["per_row"]
    strength = min(max(room / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
    return mean * strength, (1 - mean) * strength
