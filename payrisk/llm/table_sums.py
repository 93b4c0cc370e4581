"""Sum fixed-size numeric tables that tasks produce, without gathering them in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK = 4096
SHARES = 64
SCHEMA = "block long, share int, sums binary"


def blocks_of(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's table, cut into blocks; its length is padded with zeros. Blocks of zeros are left out."""
    flat = np.zeros(-(-table.size // BLOCK) * BLOCK)
    flat[: table.size] = table.ravel()
    blocks = flat.reshape(-1, BLOCK)
    used = np.flatnonzero(blocks.any(axis=1))
    share = pa.array([TaskContext.get().partitionId() % SHARES] * len(used), pa.int32())
    rows = pa.array([blocks[i].tobytes() for i in used], pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), share, rows], names=["block", "share", "sums"])


def _add(table: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK)
    for sums in table["sums"]:
        total += np.frombuffer(sums.as_py())
    return pa.table({"block": table["block"][:1], "share": table["share"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


def total_table(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of all tasks' tables: first within 64 shares of the tasks, then over the shares."""
    parts = parts.groupBy("block", "share").applyInArrow(_add, SCHEMA).groupBy("block").applyInArrow(_add, SCHEMA)
    size = int(np.prod(shape))
    total = np.zeros((-(-size // BLOCK), BLOCK))
    for row in parts.toLocalIterator():
        total[row["block"]] = np.frombuffer(row["sums"])
    return total.ravel()[:size].reshape(shape)
