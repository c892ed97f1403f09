"""Running totals inside groups that may be larger than any one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sward.session import stored


def running_totals(rows: DataFrame, group: str, order: list, values: list[str]) -> DataFrame:
    """``rows`` with ``before_<v>`` and ``upto_<v>`` for each of ``values`` (whole numbers, not null).

    They are the sums over the earlier rows of the group (not null), without and
    with the row itself, in the order given, which must leave no ties that
    matter. Sums wrap around at 64 bits. The table is cut into ranges of
    (group, order), so a large group spreads over many tasks; each range adds up
    its own rows, then the totals of earlier ranges, of which there is one for
    each range, are added.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sums = [f"{side}_{v}" for v in values for side in ("before", "upto")]
    schema = T.StructType([*rows.schema.fields, *[T.StructField(s, T.LongType()) for s in sums]])
    placed = T.StructType([*schema.fields, T.StructField("__row", T.LongType())])

    def add_up(batches):
        last, carried, seen = None, np.zeros(len(values), np.uint64), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group)
            new = np.ones(batch.num_rows, bool)
            new[1:] = pc.not_equal(groups[1:], groups[:-1]).to_numpy(zero_copy_only=False)
            new[0] = last is None or groups[0].as_py() != last
            run = np.cumsum(new) - new[0]
            starts = np.flatnonzero(new)
            columns = []
            for i, v in enumerate(values):
                own = batch.column(v).to_numpy().astype(np.int64).view(np.uint64)
                total = np.cumsum(own, dtype=np.uint64)
                base = (total - own)[starts]
                if not new[0]:
                    base = np.concatenate([np.uint64([0]) - carried[i:i + 1], base])
                upto = total - base[run]
                carried[i] = upto[-1]
                columns += [(upto - own).view(np.int64), upto.view(np.int64)]
            columns.append(np.arange(seen, seen + batch.num_rows))
            last, seen = groups[-1].as_py(), seen + batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], placed.names)

    ranged = stored(rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
                    .mapInArrow(add_up, placed).withColumn("__part", F.spark_partition_id()))
    ends = ranged.groupBy("__part").agg(
        F.min(group).alias("first"), F.max(group).alias("last"),
        F.max_by(F.array(*[f"upto_{v}" for v in values]), "__row").alias("totals"))
    earlier, open_group, carried = {}, None, [0] * len(values)
    for end in ends.orderBy("__part").collect():
        if end["first"] == open_group:
            earlier[end["__part"]] = (open_group, [c % 2**64 for c in carried])
        if end["last"] != open_group:
            open_group, carried = end["last"], [0] * len(values)
        carried = [c + t for c, t in zip(carried, end["totals"])]

    def add_earlier(batches):
        for batch in batches:
            columns = {name: batch.column(name) for name in schema.names}
            parts_here = batch.column("__part").to_numpy()
            for part in np.unique(parts_here):
                if int(part) in earlier:
                    value, totals = earlier[int(part)]
                    same = (pc.equal(batch.column(group), pa.scalar(value, batch.column(group).type))
                            .to_numpy(zero_copy_only=False) & (parts_here == part)).astype(np.uint64)
                    for v, total in zip(values, totals):
                        for name in (f"before_{v}", f"upto_{v}"):
                            sums_here = columns[name].to_numpy().view(np.uint64) + same * np.uint64(total)
                            columns[name] = pa.array(sums_here.view(np.int64))
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema.names)

    return ranged.mapInArrow(add_earlier, schema) if earlier else ranged.drop("__part", "__row")
