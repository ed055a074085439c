"""Repair of conversations that break the turn-taking of their roles.

A well-formed conversation is an optional system message and then user and
assistant in turn, ending with the assistant.  Its cheapest repair is a
shortest path through a lattice: one column for each message, one node for each
state of the turn-taking, and an arc for every edit, with whole-number costs.

The path is found by auction.  Every node has a price, a lower bound of what is
left to pay from there.  A path grows along the arc that is cheapest with the
price at its end, and where that is dearer than the node's own price, the price
is raised and the path drawn back.  Prices that no longer rise are exact: an arc
is tight if it costs just the difference of its ends, and the tight arcs are
those of all cheapest repairs.  Following the first letter among them gives the
least of these repairs in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import values
from panelcast.session import Stage

BLANKS = r"\x20\x09-\x0D"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
# Messages solved at once; prices are carried from one block to the one before it.
BLOCK = 1024

# States of the turn-taking: nothing yet, after a system, a user and an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
SOUND, CUT_OFF, BLANK, REPEATED = range(4)

SOLVED = (
    "conv_id long, turn long, at long, audits array<string>, exits array<int>, "
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
)
REPAIRED = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_conversations(
    messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired messages.

    Messages are taken by turn, null turns first, and those of one turn in the
    order in which they are read.  ``gaps`` counts the turns missing between the
    first and the last; ``blank``, ``duplicate`` (role and text came before) and
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end) the messages by their first
    fault; ``illegal`` the neighbours whose roles may not follow each other.

    ``audit`` has a letter for each edit: K keeps a message, R gives it the role
    that is due, D deletes it and I inserts an empty one.  Blank and duplicate
    messages must go, and a truncated one that stays costs ``TRUNCATED`` more.
    ``repaired_sha256`` is the SHA-256 of the lines ``role:text``.

    A null role or text counts as empty.  Messages without a conversation id
    belong to none and are left out, other columns are ignored, and an empty
    table gives an empty result.  Texts may have any length.  A conversation
    passes through a task as a stream, because its digest depends on the order
    of all its messages; only its audit is held whole.
    """
    stage = Stage(messages.sparkSession, "conversations")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    end = F.regexp_extract(text, rf"([^{BLANKS}])[{BLANKS}]*+\z", 1)
    read = stage.write(
        messages.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
            F.monotonically_increasing_id().alias("at"), role.alias("role"), text.alias("text"),
            F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("said"),
            F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(CUT_OFF).alias("fault"),
        ),
        "read",
    )
    place = F.struct(F.col("turn").isNotNull().alias("timed"), "turn", "at")
    again = read.groupBy("conv_id", "said").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    known = read.join(again.drop("times"), ["conv_id", "said"], "left").select(
        "conv_id", "turn", "at", (F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) * F.length("role").cast("boolean").cast("int")).alias("initial"),
        F.when((F.col("fault") != BLANK) & (place != F.col("first")), REPEATED).otherwise(F.col("fault")).alias("fault"),
    )
    # Prices are found from the end of a conversation to its start.
    backwards = known.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").desc_nulls_last(), F.desc("at"))
    solved = stage.write(backwards.mapInArrow(_solve, SOLVED), "solved")
    blocks = solved.select("conv_id", "turn", "at", F.lit(0).alias("kind"), F.lit("").alias("role"), F.lit("").alias("text"), *solved.columns[3:])
    lines = read.select("conv_id", "turn", "at", F.lit(1).alias("kind"), "role", "text")
    both = blocks.unionByName(lines, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "at", "kind").mapInArrow(_apply, REPAIRED)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values, batch.columns))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's cheapest edits from every state; the first block of a conversation has its figures."""
    out: list[tuple] = []
    conv, after = None, None
    kinds = bytearray()
    faults, turns, illegal, last = [0] * 4, [None, None, 0], 0, 0
    where = (None, None)

    def close(first: bool) -> None:
        nonlocal after
        audits, exits, after = cheapest_edits(bytes(reversed(kinds)), after)
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
        figures = (gaps, faults[BLANK], faults[REPEATED], faults[CUT_OFF], illegal, after[START]) if first else (None,) * 6
        out.append((conv, *where, audits, exits, *figures))
        kinds.clear()

    for name, turn, at, initial, fault in _rows(batches):
        if name != conv:
            if conv is not None:
                close(True)
            if len(out) >= 10_000:
                yield _batch(out, SOLVED)
                out = []
            conv, after = name, None
            faults, turns, illegal, last = [0] * 4, [None, None, 0], 0, None
        elif len(kinds) == BLOCK:
            close(False)
        if last is not None:
            illegal += (initial, last) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
        if turn is not None and turn != turns[0]:
            turns = [turn, turn if turns[1] is None else turns[1], turns[2] + 1]
        faults[fault] += 1
        kinds.append(4 * initial + fault)
        last, where = initial, (turn, at)
    if conv is not None:
        close(True)
    yield _batch(out, SOLVED)


@lru_cache(maxsize=5000)
def cheapest_edits(kinds: bytes, after: tuple[int, ...] | None) -> tuple[list[str], list[int], tuple[int, ...]]:
    """For each state before the messages: the letters of the cheapest edits, the state after them, and their price.

    A message's kind is four times the state that its role leads to (0 for other
    roles) plus its fault.  ``after`` has the prices of what follows, by state;
    None stands for the end of the conversation.
    """
    n = len(kinds)
    # Nodes are numbered by column and state; the last is the goal.
    goal = 4 * (n + 1)
    price = [0] * (goal + 1)
    exact = [False] * goal + [True]
    if after is not None:
        price[4 * n : goal], exact[4 * n : goal] = after, [True] * 4

    def arcs(node: int) -> list[tuple[str, int, int]]:
        """Edits by letter, each with its cost and the node that it leads to."""
        column, state = divmod(node, 4)
        due = DUE[state]
        insert = ("I", INSERT, node - state + due)
        if column == n:
            return [insert, ("", 0, goal)] if state in (START, ASSISTANT) else [insert]
        initial, fault = divmod(kinds[column], 4)
        found = [("D", DELETE, node + 4), insert]
        if fault < BLANK:
            extra = TRUNCATED if fault == CUT_OFF else 0
            if initial == due or initial == SYSTEM and state == START:
                found.append(("K", extra, node + 4 - state + initial))
            found.append(("R", REROLE + extra, node + 4 - state + due))
        return found

    for origin in range(goal - 1, -1, -1):
        path = [] if exact[origin] else [origin]
        while path:
            node = path[-1]
            best, to = min((cost + price[to], to) for _, cost, to in arcs(node))
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            elif exact[to]:
                for node in path:
                    exact[node] = True
                break
            else:
                path.append(to)

    audits, exits = [], []
    for node in range(4):
        letters = []
        while node < 4 * n or after is None and node < goal:
            letter, _, node = next(a for a in arcs(node) if price[node] == a[1] + price[a[2]])
            letters.append(letter)
        audits.append("".join(letters))
        exits.append(node % 4)
    return audits, exits, tuple(price[:4])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired conversations, from blocks of edits followed by the messages that they are for."""
    out: list[tuple] = []
    conv, figures = None, None
    audit: list[str] = []
    letters, at, state, entry = "", 0, START, START
    digest, lines = hashlib.sha256(), 0

    def write(role: str, text: str) -> None:
        nonlocal lines
        digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
        lines += 1

    def insert() -> None:
        """The messages to be added before the next one that is there."""
        nonlocal at, state
        while letters[at : at + 1] == "I":
            state = DUE[state]
            write(ROLES[state], "")
            at += 1

    def close() -> None:
        insert()
        out.append((conv, *figures, "".join(audit), digest.hexdigest()))

    for name, _, _, kind, role, text, audits, exits, *found in _rows(batches):
        if name != conv:
            if conv is not None:
                close()
            if len(out) >= 10_000:
                yield _batch(out, REPAIRED)
                out = []
            conv, figures, audit = name, found, []
            letters, at, state, entry = "", 0, START, START
            digest, lines = hashlib.sha256(), 0
        if kind == 0:
            letters, at = audits[entry], 0
            audit.append(letters)
            entry = exits[entry]
            continue
        insert()
        edit = letters[at]
        at += 1
        if edit == "K":
            state = INITIALS.index(role[0]) + 1
            write(role, text)
        elif edit == "R":
            state = DUE[state]
            write(ROLES[state], text)
    if conv is not None:
        close()
    yield _batch(out, REPAIRED)


_TYPES = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string()), "array<int>": pa.list_(pa.int32())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, t in zip(columns, types)], list(names))
