"""Small made-up tables for the corpus operators, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, ids string, words int, f string, lines int, doc long, unwanted int, spans string, cut int, _id long, _spans int"
SYLLABLES = "ra lo mi ten gus per ola vin dor eck sum tal".split()


def prose(seed: int, n: int) -> str:
    """``n`` invented words in lines of about twelve."""
    r = random.Random(seed)
    words = ["".join(r.choice(SYLLABLES) for _ in range(r.randint(1, 4))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def row(doc_id, text, source="src0"):
    """A document with further columns whose names the operators also use inside."""
    return doc_id, text, None, source, None if text is None else len(text), 7, "x", 1, None, 2, 3, 4, "y", 5, 6, 7


ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Ünï cödé 字 🙂 ́x \x1c\x1d y z <|endoftext|> it's WE'RE",
    "la " * 9000,
    "x" * 30_000,
    " " * 20_000 + "end",
    prose(99, 9000),
]


def odd_rows():
    """Null ids, repeated rows, empty and very long texts."""
    rows = [row(i, t) for i, t in enumerate(ODD_TEXTS)]
    return [*rows, rows[4], rows[4], row(None, "no id here"), row(None, None, None), row(70, prose(5, 80), None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
