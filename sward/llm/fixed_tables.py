"""Tables of a fixed size that every task may hold: counts summed over all tasks, and flags."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 64
#: Bounds of a flag table, which takes one bit for each flag (16 MB at most).
LEAST_FLAGS, MOST_FLAGS = 1 << 22, 1 << 27
FLAGS_PER_VALUE = 8


def flag_table(values: DataFrame) -> np.ndarray:
    """Flags, one bit each, set for the low bits of every value of the one column of 64-bit hashes.

    ``has_flag`` is true for all these values and rarely for others, so it can
    thin rows out before a join. The table grows with the number of values up to
    MOST_FLAGS; beyond, it thins out less, but never drops one of the values.
    """
    wanted = FLAGS_PER_VALUE * values.count()
    size = min(max(LEAST_FLAGS, 1 << wanted.bit_length()), MOST_FLAGS)
    slot = F.col(values.columns[0]).bitwiseAND(F.lit(size - 1))
    words = values.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(63).cast("int").alias("bit")).groupBy(
        "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    flags = np.zeros(size >> 6, np.uint64)
    flags[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return flags


def has_flag(flags: np.ndarray, values: np.ndarray) -> np.ndarray:
    slots = values.view(np.uint64) & np.uint64(64 * len(flags) - 1)
    return (flags[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def summed_counts(rows: DataFrame, size: int, count: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> np.ndarray:
    """Sum over all batches of the arrays (``size`` whole numbers each) that ``count`` makes.

    Every task sends one table, cut into parts; each part is summed in a task
    of its own. What returns to the driver has the fixed size of one table.
    """
    width = -(-size // PARTS)

    def total(batches):
        table = np.zeros(width * PARTS, np.int64)
        for batch in batches:
            for counts in count(batch):
                table[:size] += counts
        parts = table.reshape(PARTS, width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            ["part", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                more = np.frombuffer(counts.as_buffer(), np.int64)
                sums[part] = sums[part] + more if part in sums else more
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                ["part", "counts"])

    parts = (rows.mapInArrow(total, "part int, counts binary").repartition(PARTS, "part")
             .mapInArrow(add, "part int, counts binary").collect())
    table = np.zeros((PARTS, width), np.int64)
    for row in parts:
        table[row.part] = np.frombuffer(row.counts, np.int64)
    return table.ravel()[:size]
