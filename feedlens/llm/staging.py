"""Grouped streams of rows and broadcasts, with the intermediate tables and components that the operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.textbytes import release_memory
from feedlens.operators.similar_sets import components
from feedlens.session import staged

__all__ = ["broadcast_if_small", "components", "staged", "whole_groups"]


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df``, a table of short rows, for broadcasting if it has few of them; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From rows sorted by an integer ``key``, yield tables of whole groups and where each group begins, the end included."""
    rest: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        keys = table[key].to_numpy()
        return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(values, values[-1], "left"))
        if last or (rest and rest[-1].column(batch.schema.get_field_index(key))[-1].as_py() != values[0]):
            rest.append(batch.slice(0, last))
            table = pa.Table.from_batches(rest)
            yield table, cut(table)
            rest = []
        rest.append(batch.slice(last))
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, cut(table)
        del table, rest
    release_memory()
