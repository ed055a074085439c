"""Conversation repair against trying every series of edits.  All messages are made up for the test."""

import hashlib
import random
import re

import pytest

from panelcast.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, at long, kind string, fault int"
TEXTS = ["Fine.", "Yes?", "So then", "", " \t", "a.b", "Well! \n", None]


def faults(messages):
    """The first fault of each message, and the other counts."""
    seen, found = set(), []
    for _, role, text in messages:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    turns = [t for t, _, _ in messages if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [role[:1] for _, role, _ in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return found, gaps, illegal


def cheapest(messages, found):
    """(cost, audit, lines) of the cheapest edits, by trying all of them."""
    best = (10**9, "", [])

    def go(i, cost, audit, roles, lines, inserted):
        nonlocal best
        if cost > best[0]:
            return
        due = "assistant" if roles[-1:] == "u" else "user"
        if i == len(messages):
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, audit, lines))
        else:
            _, role, text = messages[i]
            extra = 5 if found[i] == "truncated" else 0
            go(i + 1, cost + 2, audit + "D", roles, lines, 0)
            if found[i] not in ("blank", "duplicate"):
                if role[:1] == due[0] or role[:1] == "s" and not roles:
                    go(i + 1, cost + extra, audit + "K", roles + role[0], [*lines, f"{role}:{text}"], 0)
                go(i + 1, cost + extra + 1, audit + "R", roles + due[0], [*lines, f"{due}:{text}"], 0)
        if inserted < 2:
            go(i, cost + 5, audit + "I", roles + due[0], [*lines, f"{due}:"], inserted + 1)

    go(0, 0, "", "", [], 0)
    return best


@pytest.mark.parametrize("block", [1, 2, 1024])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, block):
    r = random.Random(block)
    rows = []
    for conv in range(40):
        turn = 0
        for _ in range(r.randint(1, 5)):
            turn += r.choice([0, 1, 1, 1, 2])
            rows.append((conv, None if r.random() < 0.1 else turn, r.choice(["system", "user", "user", "assistant", "tool", "", None]), r.choice(TEXTS), 1, "x", 2))
    monkeypatch.setattr(C, "BLOCK", block)
    solved = list(C._rows(C._solve(_coded(rows))))
    assert {s[0] for s in solved} == {row[0] for row in rows}
    got = {x.conv_id: x for x in C.repair_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()}
    for conv in range(40):
        own = sorted(((t, role or "", text or "") for c, t, role, text, *_ in rows if c == conv), key=lambda m: (m[0] is not None, m[0] or 0))
        found, gaps, illegal = faults(own)
        cost, audit, lines = cheapest(own, found)
        x = got[conv]
        assert (x.gaps, x.illegal) == (gaps, illegal)
        assert (x.blank, x.duplicate, x.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert (x.cost, x.audit) == (cost, audit)
        assert x.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert cost == next(s[-1] for s in solved if s[0] == conv and s[-1] is not None)


def _coded(rows):
    """The rows as the solver gets them: each conversation from its end, in one batch."""
    import pyarrow as pa

    out = []
    for conv in sorted({row[0] for row in rows}):
        own = sorted(((t, role or "", text or "") for c, t, role, text, *_ in rows if c == conv), key=lambda m: (m[0] is not None, m[0] or 0))
        kinds = {None: C.SOUND, "truncated": C.CUT_OFF, "blank": C.BLANK, "duplicate": C.REPEATED}
        coded = [(conv, t, i, "sua".find(role[:1]) + 1 if role else 0, kinds[f]) for i, ((t, role, _), f) in enumerate(zip(own, faults(own)[0]))]
        out += reversed(coded)
    return iter([pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["conv_id", "turn", "at", "initial", "fault"])])


def test_odd_rows(spark):
    long = [(7, i, ["user", "assistant"][i % 2], f"Message {i}.", 0, "", 0) for i in range(3000)]
    rows = [(None, 1, "user", "No conversation.", 0, "", 0), (1, None, None, None, 0, "", 0), (2, 5, "user", "x" * 300_000 + ".", 0, "", 0), *long]
    got = {x.conv_id: x for x in C.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {1, 2, 7}
    assert (got[1].audit, got[1].gaps, got[1].blank, got[1].cost) == ("D", 0, 1, 2)
    assert got[7].audit == "K" * 3000 and got[7].cost == 0
    assert C.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
