import heapq
import os
import zlib

import numpy as np
import pytest

from panelcast.llm import byte_bpe, token_store
from panelcast.llm.packing import pack_examples
from tests.llm.rows import frame, odd_rows, prose, row


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer_path)
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def rows_to_use():
    return [*odd_rows(), *[row(100 + i, prose(i, 30 * i)) for i in range(60)]]


def test_token_store_round_trip(spark, tokenizer_path, encode, out_dir, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_TOKENS", 1000)
    rows = rows_to_use()
    token_store.write_token_store(frame(spark, rows).repartition(7), tokenizer_path, f"{out_dir}/store")
    got = sorted(token_store.read_token_store(spark, f"{out_dir}/store").collect(), key=lambda r: r.start)
    assert [(r.doc_id is not None, r.doc_id or 0) for r in got] == sorted((r[0] is not None, r[0] or 0) for r in rows)
    want = {}
    for r in rows:
        want.setdefault(r[0], []).append([*encode(r[1]), 1])
    start = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and r.n_tokens == len(ids)
        want[r.doc_id].remove(ids)
        start += len(ids)
    assert not any(want.values())


def test_empty_token_store(spark, tokenizer_path, out_dir):
    token_store.write_token_store(frame(spark, []), tokenizer_path, f"{out_dir}/empty")
    assert token_store.read_token_store(spark, f"{out_dir}/empty").count() == 0


@pytest.mark.parametrize("counts", [[5], [1, 1], [2**i for i in range(40)], list(range(1, 900))])
def test_code_is_short_and_complete(counts):
    counts = np.array(counts)
    n = token_store.code_lengths(counts, 12)
    assert n.max() <= 12 and (len(n) == 1 or (0.5**n).sum() == 1)
    if len(counts) == 899:
        n = token_store.code_lengths(counts, 24)  # no limit in the way: as short as the greedy code
        heap = counts.tolist()
        heapq.heapify(heap)
        total = 0
        while len(heap) > 1:
            pair = heapq.heappop(heap) + heapq.heappop(heap)
            total += pair
            heapq.heappush(heap, pair)
        assert (n * counts).sum() == total


def check_pieces(got, ids_of, limits):
    pieces, sequences = {}, {}
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) > 0 and zlib.crc32(r.ids)
        pieces.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    for s in sequences.values():
        at = 0
        for offset, n in sorted(s):
            assert offset == at
            at += n
        assert at <= limits[0] and len(s) <= limits[1]
    for name, parts in pieces.items():
        whole = [x for _, ids, _ in sorted(parts) for x in ids]
        assert sorted(whole) == sorted(x for ids in ids_of[name] for x in ids)
        if len(ids_of[name]) == 1:
            assert whole == ids_of[name][0] and {t for *_, t in parts} == {len(whole)}
    assert set(pieces) == set(ids_of)
    return [sum(n for _, n in s) for s in sequences.values()]


def test_packing_covers_every_id_once_without_padding(spark, tokenizer_path, encode):
    rows = rows_to_use()
    got = pack_examples(frame(spark, rows).repartition(3), tokenizer_path, max_tokens=512).collect()
    ids_of = {}
    for r in rows:
        ids_of.setdefault(r[0], []).append([*encode(r[1]), 2])
    lengths = check_pieces(got, ids_of, (512, 512))
    assert all(n & (n - 1) == 0 for n in lengths)


def test_packing_keeps_limits_of_segments_and_loss(spark, tokenizer_path, encode):
    rows = [(i, prose(i, 5 + i % 40), prose(i + 1000, 3 + i % 17)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, prompt string, text string").coalesce(1)
    got = pack_examples(df, tokenizer_path, max_tokens=256, max_segments=6, max_loss_tokens=100, prompt_col="prompt").collect()
    check_pieces(got, {i: [[*encode(p), *encode(t), 2]] for i, p, t in rows}, (256, 6))
    prompt = {i: len(encode(p)) for i, p, _ in rows}
    loss = {}
    for r in got:
        loss[r.sequence_id] = loss.get(r.sequence_id, 0) + max(0, r.start + r.length - max(r.start, prompt[r.doc_id]))
    assert max(loss.values()) <= 100


def test_pack_nothing(spark, tokenizer_path):
    assert pack_examples(frame(spark, []), tokenizer_path).count() == 0


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "STRETCH", 50)
    ranks = byte_bpe.RankFile(spark.sparkContext, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    df = frame(spark, rows_to_use())
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks), ranks).collect()
    whole = ranks.encoding()
    want = [(r[0], whole.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows_to_use()]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.ids, bytes(r.decoded))) for r in got)


@pytest.mark.parametrize("text", ["a  b   c\n\n d", "x" * 200, "one two  three \x1c four 's it's", "  " * 60 + "a" + " " * 70])
def test_stretches_give_the_ids_of_the_whole_text(spark, text):
    ranks = byte_bpe.RankFile(spark.sparkContext, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encoding()
    for size in (1, 7, 40):
        parts = list(byte_bpe.stretches(text, size))
        assert "".join(parts) == text
        assert [i for p in parts for i in ranks.encode_ordinary(p)] == ranks.encode_ordinary(text)
