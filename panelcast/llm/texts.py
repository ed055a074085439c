"""Reading of Arrow columns in Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

AT_ONCE = 256


def values(column: pa.Array, kind: pa.DataType | None = None) -> Iterator:
    """The values of a column, cast to ``kind``, of which few are held at a time."""
    for at in range(0, len(column), AT_ONCE):
        part = column.slice(at, AT_ONCE)
        yield from (part.cast(kind) if kind else part).to_pylist()
