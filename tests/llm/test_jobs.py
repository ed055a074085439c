"""The corpus jobs over whole tables, and each stage of the pipeline on odd rows."""

import base64
import hashlib
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from panelcast.llm import byte_bpe, jobs
from tests.llm.rows import ODD_TEXTS, SCHEMA, frame, odd_rows, prose, row


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def marked(i, toxic):
    """Prose in which insults made up for the test mark the toxic texts."""
    r, words = random.Random(i), prose(i, 60).split()
    for _ in range(4 if toxic else 0):
        words.insert(r.randrange(len(words)), r.choice(["Zonk,", "blarg", "FRELL!"]))
    return " ".join(words)


DOCUMENTS = [*[row(i, t) for i, t in enumerate(ODD_TEXTS)], *[row(100 + i, marked(100 + i, i % 4 == 0)) for i in range(600)]]
TOXIC = {100 + i for i in range(0, 600, 4)}


def write_tables(spark, toxic, documents=DOCUMENTS):
    folder = tempfile.mkdtemp(prefix="panelcast-tables-")
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(d[0], 0.5, int(d[0] in toxic)) for d in documents]
    spark.createDataFrame(labels, "doc_id long, quality double, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, TOXIC)


@pytest.fixture(scope="module")
def ids_of():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    t.encode_special_tokens = True
    return {d[0]: t.encode(d[1] or "", add_special_tokens=False).ids for d in DOCUMENTS}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_pieces_have_the_checksums_of_their_ids(spark, folder, ids_of):
    covered = Counter()
    for r in jobs.packed_sequences(spark, folder).collect():
        ids = [*ids_of[r.doc_id], 2]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == checksum(ids[r.start : r.start + r.length])
        covered[r.doc_id] += r.length
    assert covered == {d: len(ids) + 1 for d, ids in ids_of.items()}


def test_stored_tokens_have_the_checksums_of_their_ids(spark, folder, ids_of):
    start = 0
    for r in sorted(jobs.stored_tokens(spark, folder).collect(), key=lambda r: r.doc_id):
        ids = [*ids_of[r.doc_id], 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)
    assert start == sum(len(ids) + 1 for ids in ids_of.values())


def test_byte_bpe_digests(spark, folder):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in jobs.byte_bpe_round_trip(spark, folder).collect()}
    assert len(got) == len(DOCUMENTS)
    for d in DOCUMENTS:
        text = d[1] or ""
        ids = whole.encode_ordinary(text)
        digests = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), text.encode())]
        assert [got[d[0]].n_tokens, got[d[0]].ids_sha256, got[d[0]].decoded_sha256] == [len(ids), *digests]


def test_toxicity_learns_nothing_from_held_out_labels(spark, folder):
    got = {r.doc_id: r for r in jobs.toxicity_scores(spark, folder).collect()}
    assert {d: r.held_out for d, r in got.items()} == {d[0]: held_out(d[0]) for d in DOCUMENTS}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    tested = [d for d in got if d >= 100 and held_out(d)]
    assert sum(got[d].predicted == (d in TOXIC) for d in tested) >= 0.9 * len(tested)
    # With the held-out labels turned round, every score stays.
    turned = write_tables(spark, {d[0] for d in DOCUMENTS if (d[0] in TOXIC) != held_out(d[0])})
    for r in jobs.toxicity_scores(spark, turned).collect():
        assert r.score == pytest.approx(got[r.doc_id].score, abs=1e-6)


def test_every_stage_takes_odd_rows_and_empty_tables(spark, folder):
    rows = odd_rows()
    copies = {r[0] for r in rows if r[0] is not None and (r[1] or "").split() == []}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, []), folder).count() == 0
        out = stage(spark, frame(spark, rows), folder)
        got = out.collect()
        if name == "packing":
            assert Counter(r.doc_id for r in got if r.start == 0) == Counter(r[0] for r in rows)
            continue
        assert out.columns == frame(spark, []).columns
        lost = Counter(rows) - Counter(map(tuple, got))
        # Texts without words are alike, so that one of them stands for all; nothing else is lost.
        assert {r[0] for r in lost} <= (copies if name == "near-duplicate removal" else set()), name
        assert not Counter(map(tuple, got)) - Counter(rows)


def test_each_stage_takes_effect(spark):
    """Toxic texts, a footer of many sites, a near copy and a repeated passage, all made up for the test."""
    passage, footer = " ".join(prose(9000, 70).split()), "All rights reserved by the makers."
    docs = [row(1000 + i, f"{marked(1000 + i, False)}\n{footer}", f"site{i}") for i in range(20)]
    docs += [row(2000, f"{prose(1, 200)} {passage}"), row(2001, f"{passage} {prose(2, 200)}")]
    docs += [row(3000, prose(3, 400)), row(3001, prose(3, 400) + " more")]
    folder = write_tables(spark, TOXIC, DOCUMENTS[len(ODD_TEXTS) :] + docs)
    found = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = spark.createDataFrame(stage(spark, found, folder).collect(), found.schema)
        kept.append({r.doc_id: r.text for r in found.collect()})
    clean, lines, near, cut = kept
    everything = {d[0] for d in DOCUMENTS[len(ODD_TEXTS) :] + docs}
    assert len(TOXIC - set(clean)) >= 0.9 * len(TOXIC) and len(everything - set(clean) - TOXIC) <= 0.02 * len(everything)
    assert sum(footer in t for t in lines.values()) == 1 and set(lines) == set(clean)
    assert set(lines) - set(near) == {3001}
    assert passage in near[2001] and passage in cut[2000] and cut[2001].split() == prose(2, 200).split()
    assert {d for d in near if near[d] != cut.get(d)} == {2001}
    packed = corpus_pipeline.run(spark, folder).where("start = 0").select("doc_id").collect()
    assert {r.doc_id for r in packed} == set(cut)
