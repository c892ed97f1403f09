"""Exact similarity join of texts on word shingles, through a token-group matrix.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold; the result gives every text the number of its links and the smallest
id it can reach by them.

1. Equal sets collapse to their smallest id.
2. A linked set may lack only a tolerated share of its shingles. So of its
   rarest ones, that share and a few more, the few more at least must be in the
   other set's rarest too. Each set names them. How common a shingle is comes
   from a count table of fixed size over all texts.
3. Sets that share too few named shingles with sets of compatible size are
   alone. The others fall into one neighbourhood when they name the same. Neighbourhoods are cut into blocks of bounded weight and
   every pair of blocks is compared in its own task.
4. There, similar sets form groups. A matrix keeps the union of each group's
   shingles; it bounds a set's overlap with all members at once, and only
   groups whose bound reaches the threshold are opened and compared exactly.
   Links are counted there, so their number may grow with the square of a
   group of near copies, but not the rows that leave the task.

Nothing is dropped: steps 2 to 4 only leave out pairs that cannot link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.llm.components import connected_components
from sward.llm.fixed_tables import flag_table, has_flag, summed_counts
from sward.llm.words import shingles, text_slices, text_words
from sward.session import sorted_side, stored
from sward.sources.tables import table_path

#: Counters of the shingle frequency table; its size does not depend on the data.
COUNTERS = 1 << 21
#: Shingles (plus SET_WEIGHT for each set) that one block of a neighbourhood holds.
BLOCK_WEIGHT = 2_000_000
SET_WEIGHT = 1_000
GROUP_SETS = 32
#: Shingles of a set for each one that it must share beyond the first.
SHINGLES_PER_HIT = 20


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - int(math.log2(COUNTERS)))).astype(np.int64)


def _batch_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of every text, in row order."""
    for _, _, data, offsets in text_slices(column):
        tokens, first = shingles(*text_words(data, offsets), size)
        for i in range(len(offsets) - 1):
            yield np.unique(tokens[first[i]:first[i + 1]])


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """Order of magnitude of how often the shingles of each counter occur, over all texts."""

    def count(batch):
        for _, _, data, offsets in text_slices(batch.column(0)):
            tokens, _ = shingles(*text_words(data, offsets), size)
            yield np.bincount(_slots(tokens), minlength=COUNTERS)

    return np.frexp(summed_counts(texts, COUNTERS, count).astype(float))[1].astype(np.uint8)


def set_profiles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Per (id, text): set size, a 128-bit key of the set, its size band and its rarest shingles."""
    levels = texts.sparkSession.sparkContext.broadcast(shingle_frequencies(texts.select("text"), size))
    band_width = math.log(100 / percent) + 1e-9

    def profile(batches):
        for batch in batches:
            counts, keys, bands, rare = [], [], [], []
            for tokens in _batch_sets(batch.column(1), size):
                n = len(tokens)
                named = min(n, n + (-percent * n // 100) + 1 + n // SHINGLES_PER_HIT)
                ranked = ((levels.value[_slots(tokens)].astype(np.uint64) << np.uint64(57))
                          | (tokens >> np.uint64(7)))
                counts.append(n)
                keys.append((tokens.sum().tobytes() + (tokens * tokens).sum().tobytes()) if n else b"")
                bands.append(int(math.log(n) / band_width) if n else -1)
                rare.append(np.partition(ranked, named - 1)[:named].astype(np.int64) if n
                            else np.zeros(0, np.int64))
            lengths = np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.int32()),
                 pa.ListArray.from_arrays(lengths, np.concatenate([*rare, np.zeros(0, np.int64)]))],
                ["id", "n", "set_key", "band", "rare"])

    return texts.mapInArrow(profile, "id long, n long, set_key binary, band int, rare array<long>")


def _flagged_tokens(profiles: DataFrame, flags: np.ndarray) -> DataFrame:
    """The profiles (id, n, band, rare) with only those shingles that have a flag."""
    shared = profiles.sparkSession.sparkContext.broadcast(flags)

    def thin(batches):
        for batch in batches:
            rare = batch.column(3)
            tokens = rare.flatten().to_numpy()
            kept = has_flag(shared.value, tokens)
            before = np.concatenate([[0], np.cumsum(kept)])
            ends = np.concatenate([[0], np.cumsum(rare.value_lengths().to_numpy())])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.ListArray.from_arrays(before[ends].astype(np.int32), tokens[kept])],
                batch.schema.names)

    return profiles.mapInArrow(thin, profiles.schema)


def _by_flag(rows: DataFrame, shared: Broadcast, flagged: bool) -> DataFrame:
    """The rows (id, ...) whose id has a flag in the broadcast table, or those whose id has none."""
    names = rows.columns

    def thin(batches):
        for batch in batches:
            kept = has_flag(shared.value, batch.column(0).to_numpy()) == flagged
            yield batch.select(names).filter(pa.array(kept))

    return rows.select(F.xxhash64("id").alias("hash"), *names).mapInArrow(thin, rows.schema)


def _first_of_each(filled: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rows of ``filled`` that stand for their set; only rows that may be copies move to find out."""
    copies = (filled.select("id", "set_key", "n").join(sorted_side(firsts.where("copies > 1")), ["set_key", "n"])
              .where("id <> first").select(F.xxhash64("id")))
    flags = filled.sparkSession.sparkContext.broadcast(flag_table(copies))
    rows = filled.select("id", "n", "band", "rare")
    unsure = _by_flag(rows, flags, True).join(sorted_side(firsts.select(F.col("first").alias("id"))), "id", "left_semi")
    return _by_flag(rows, flags, False).union(unsure)


def neighbourhoods(profiles: DataFrame, percent: int) -> DataFrame:
    """(id, hood, block, native, other): the places where each set is compared.

    Sets whose sizes differ by more than the threshold allows are at least two
    bands apart, so each set appears in its own band, where it is native, and
    visits the next one. Two sets meet exactly once with one of them native.
    """
    shared = stored(profiles.select(F.explode("rare").alias("token")).groupBy("token")
                        .agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("token"))
    named = (_flagged_tokens(profiles.select("id", "n", "band", "rare"), flag_table(shared))
             .select("id", "n", "band", F.explode("rare").alias("token")))
    places = stored(
        named.join(sorted_side(shared), "token")
        .select("id", "n", "token", F.explode(F.array("band", F.col("band") + 1)).alias("place"),
                F.col("band").alias("own"))
        .withColumn("node", F.xxhash64("id", "place")))

    def stars(rows: DataFrame) -> DataFrame:
        centres = (rows.groupBy("token", "place").agg(F.min("node").alias("b"), F.max("node").alias("top"))
                   .where("b <> top").drop("top"))
        return rows.join(sorted_side(centres), ["token", "place"])

    least_partner = F.ceil(F.col("n") * percent / 100)
    near = (stars(places).groupBy("node", "n").agg(F.count(F.lit(1)).alias("hits"))
            .where(F.col("hits") >= 1 + F.floor(least_partner / SHINGLES_PER_HIT)).select("node"))
    places = stored(places.join(sorted_side(near), "node"))
    hoods = connected_components(stars(places).select(F.col("node").alias("a"), "b"))
    members = (places.groupBy("node", "id", "n").agg(F.max(F.col("own") == F.col("place")).alias("native"))
               .join(sorted_side(hoods.withColumnRenamed("id", "node")), "node"))
    blocks = (members.groupBy("component")
              .agg(F.ceil(F.sum(F.col("n") + SET_WEIGHT) / BLOCK_WEIGHT).alias("blocks"),
                   F.max("native").alias("native"))
              .where("native").drop("native"))
    return (members.join(sorted_side(blocks), "component")
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
            .select("id", F.col("component").alias("hood"), "block", "native",
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))


def group_matrix_links(sets: list[np.ndarray], sides: np.ndarray, native: np.ndarray, copies: np.ndarray,
                       percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """(joins, links) of one block pair.

    ``joins`` are pairs (i, j) that join the linked sets into their components,
    ``links`` the number of texts that each set links with, where a set stands
    for as many texts as it has ``copies``. With two sides only sets of
    different sides are compared, and two sets that are both not native never.
    """
    sizes = np.array([len(s) for s in sets])
    _, local, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    renumber = np.cumsum(counts > 1) - 1
    ends = np.cumsum(sizes)
    tokens = [renumber[t[counts[t] > 1]] for t in (local[e - n:e] for e, n in zip(ends, sizes))]
    order = np.lexsort((sizes, [t.min() if len(t) else -1 for t in tokens]))
    n_groups = -(-len(sets) // GROUP_SETS)
    matrix = np.zeros((renumber[-1] + 1, n_groups), bool)
    groups = [order[g * GROUP_SETS:(g + 1) * GROUP_SETS] for g in range(n_groups)]
    for g, members in enumerate(groups):
        for i in members:
            matrix[tokens[i], g] = True
    smallest = np.array([sizes[members].min() for members in groups])
    two_sided = sides.min() != sides.max()
    flat = [np.concatenate([tokens[j] for j in members]) for members in groups]
    bounds = [np.cumsum([0, *(len(tokens[j]) for j in members)]) for members in groups]
    root = np.arange(len(sets))
    joins, links = [], np.zeros(len(sets), np.int64)
    seen = np.zeros(len(matrix), bool)
    for place, i in enumerate(order):
        own = place // GROUP_SETS
        bound = matrix[tokens[i], :own + 1].sum(0)
        open_groups = np.flatnonzero(bound * (100 + percent) >= percent * (sizes[i] + smallest[:own + 1]))
        seen[tokens[i]] = True
        for g in open_groups:
            members = groups[g] if g < own else groups[g][:place - own * GROUP_SETS]
            common = np.diff(np.concatenate([[0], np.cumsum(seen[flat[g]])])[bounds[g][:len(members) + 1]])
            linked = 100 * common >= percent * (sizes[i] + sizes[members] - common)
            linked &= native[i] | native[members]
            if two_sided:
                linked &= sides[members] != sides[i]
            partners = members[linked]
            links[i] += copies[partners].sum()
            links[partners] += copies[i]
            for j in partners[root[partners] != root[i]]:
                if root[i] != root[j]:
                    root[root == root[i]] = root[j]
                    joins.append((int(i), int(j)))
        seen[tokens[i]] = False
    return joins, links


def compare_blocks(placed: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b, links) from rows (hood, low, high, side, native, copies, id, text) that are sorted by block pair.

    Rows with different ids join components; those with a = b hold the number
    of links that this text has in one block pair.
    """

    def compare(batches):
        key, ids, rest, sets = None, [], [], []

        def found():
            joins, links = (group_matrix_links(sets, *(np.array(x) for x in zip(*rest)), percent) if len(sets) > 1
                            else ([], np.zeros(len(sets), np.int64)))
            some = np.flatnonzero(links)
            own = [ids[i] for i in some]
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i, _ in joins] + own, pa.int64()),
                 pa.array([ids[j] for _, j in joins] + own, pa.int64()),
                 pa.array([0] * len(joins) + links[some].tolist(), pa.int64())], ["a", "b", "links"])

        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in range(7)), _batch_sets(batch.column(7), size))
            for hood, low, high, side, native, copies, row_id, tokens in rows:
                if key != (hood, low, high):
                    if ids:
                        yield found()
                    key, ids, rest, sets = (hood, low, high), [], [], []
                ids.append(row_id)
                rest.append((side, native, copies))
                sets.append(tokens)
        if ids:
            yield found()

    return placed.mapInArrow(compare, "a long, b long, links long")


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id_col, n_shingles, component_id, n_links) for every row of ``docs``.

    Texts are lower-cased (A-Z) and split at ASCII white space; a text with
    fewer than ``shingle_words`` words is one shingle. Two texts link when
    100 * shared shingles >= ``percent`` * all their shingles; ``n_links`` is the
    number of other ids that a text links with, equal texts included. Null, empty and
    blank texts have no shingle and link with nothing. Ids are integers; rows
    that repeat an id are returned as often as they come, rows without an id
    get no component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = stored(set_profiles(texts, shingle_words, percent))
    filled = profiles.where("n > 0 and id is not null")
    firsts = filled.groupBy("set_key", "n").agg(F.min("id").alias("first"), F.count_distinct("id").alias("copies"))
    distinct = stored(_first_of_each(filled, firsts))
    hoods = stored(neighbourhoods(distinct, percent))
    flags = docs.sparkSession.sparkContext.broadcast(flag_table(hoods.select(F.xxhash64("id"))))
    hoods = hoods.join(sorted_side(firsts.select(F.col("first").alias("id"), "copies")), "id")
    placed = (_by_flag(texts, flags, True).join(sorted_side(hoods), "id")
              .select("hood", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      F.col("block").alias("side"), "native", "copies", "id", "text")
              .repartition("hood", "low", "high").sortWithinPartitions("hood", "low", "high"))
    found = stored(compare_blocks(placed, shingle_words, percent))
    links = found.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("id", "first")
    classes = (firsts.join(sorted_side(components.join(sorted_side(links), "first")), "first", "left")
               .select("set_key", "n", F.coalesce("component", "first").alias("component"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    return (profiles.join(sorted_side(classes), ["set_key", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).alias("n_links")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes and numbers of near copies among all documents: four-word shingles, 85 percent in common."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_copy_classes(documents, shingle_words=4, percent=85)
