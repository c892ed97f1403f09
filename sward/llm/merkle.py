"""Merkle manifest of a document table, with leaf places from bitmap ranks.

Every document is a leaf: the SHA-256 of its fields. Within a group (language)
leaves ascend by id; runs of eight nodes become their hash until one is left,
and the groups' tops are joined in the same way into one root. A document can
then be checked against the root with its siblings on the way up.

Documents are never sorted. Ids of a group set bits in 64-bit words, which are
merged by OR before they are shuffled; only words that hold an id exist. A
directory keeps the popcount before every word of a chunk of 65,536 ids, and
running totals over chunks the count before each chunk. A leaf's place is the
sum of both and of the lower bits in its word.

Places cut a group into blocks of 8 ** 4 nodes. Each block fills an array by slot
and reduces four levels at once, so n documents take log(n) / log(4096) rounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sward.llm.running_totals import running_totals
from sward.session import stored

FAN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES = "grp string, place long, hash string"
_PATHS = "grp string, place long, hash string, left array<string>, right array<string>, subroot string"
_PROOFS = "id long, copies long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def _field(value: Column) -> Column:
    """A value as text behind its length in bytes, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _keyed(docs: DataFrame, id_col: str, group_col: str, columns: tuple[str, ...]) -> DataFrame:
    """(grp, id, hash): groups as text without nulls, in an order with null first."""
    return docs.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("grp"),
                       F.col(id_col).cast("long").alias("id"),
                       F.sha2(F.concat(*[_field(F.col(c)) for c in columns]), 256).alias("hash"))


def bitmap_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (grp, id, ...) with ``place``, the number of smaller ids in the group."""
    word, chunk = F.shiftright("id", 6).alias("word"), F.shiftright("word", 10).alias("chunk")
    words = stored(leaves.groupBy("grp", word).agg(F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("bits"))
                   .withColumn("ids", F.bit_count("bits").cast("long")).withColumn("chunk", chunk))
    chunks = running_totals(words.groupBy("grp", "chunk").agg(F.sum("ids").alias("ids")), "grp", ["chunk"], ["ids"])
    directory = words.withColumn("before", F.expr(
        "sum(ids) over (partition by grp, chunk order by word rows unbounded preceding) - ids"))
    ranks = directory.join(chunks.select("grp", "chunk", "before_ids"), ["grp", "chunk"]).select(
        "grp", "word", "bits", (F.col("before") + F.col("before_ids")).alias("before"))
    lower = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    return (leaves.withColumn("word", word).join(ranks, ["grp", "word"])
            .withColumn("place", F.col("before") + lower).drop("word", "bits", "before"))


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _block_levels(table: pa.Table, height: int) -> tuple[int, list[list[str]]]:
    """(block, levels) of one block's nodes: its slots filled by place, then each level up to its top."""
    places = table["place"].to_pylist()
    block = places[0] // FAN ** height
    nodes: list[str] = [""] * (max(places) - block * FAN ** height + 1)
    for place, digest in zip(places, table["hash"].to_pylist()):
        nodes[place - block * FAN ** height] = digest
    levels = [nodes]
    # Only a group's last block may be short. If that is also its first one, its top is the group's top.
    while len(levels[-1]) > 1 or (block > 0 and len(levels) <= height):
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
    return block, levels


def _siblings(levels: list[list[str]], slot: int) -> tuple[list[str], list[str]]:
    """Joined hashes left and right of a node's ancestors (itself first) within their runs."""
    left, right = [], []
    for nodes in levels[:-1]:
        run = slot - slot % FAN
        left.append("".join(nodes[run:slot]))
        right.append("".join(nodes[slot + 1:run + FAN]))
        slot //= FAN
    return left, right


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN ** height))


def _reduce(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of every round, from the given ones up to one for each group."""

    def top(table: pa.Table) -> pa.Table:
        block, levels = _block_levels(table, height)
        return pa.table({"grp": table["grp"][:1], "place": [block], "hash": levels[-1]})

    rounds = [nodes]
    while (rounds[-1].agg(F.max("place")).first()[0] or 0) > 0:
        rounds.append(stored(_in_blocks(rounds[-1].select("grp", "place", "hash"), height)
                             .groupBy("grp", "block").applyInArrow(top, _NODES)))
    return rounds


def _expand(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Paths of the nodes of one round from the paths of their blocks' tops."""

    def extend(table: pa.Table, tops: pa.Table) -> pa.Table:
        block, levels = _block_levels(table, height)
        top = tops.to_pylist()[0]
        own = [_siblings(levels, slot) for slot in range(len(levels[0]))]
        n = len(own)
        return pa.table({"grp": [top["grp"]] * n, "place": range(block * FAN ** height, block * FAN ** height + n),
                         "hash": levels[0], "left": [left + top["left"] for left, _ in own],
                         "right": [right + top["right"] for _, right in own], "subroot": [top["subroot"]] * n})

    return stored(_in_blocks(nodes.select("grp", "place", "hash"), height).groupBy("grp", "block")
                  .cogroup(above.withColumnRenamed("place", "block").groupBy("grp", "block"))
                  .applyInArrow(extend, _PATHS))


@dataclass
class Manifest:
    """Leaves (grp, id, hash, place), the path from each block of leaves to the root, and the root."""

    leaves: DataFrame
    paths: DataFrame
    root: str | None
    id_col: str
    group_col: str
    columns: tuple[str, ...]
    height: int


def build_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang",
                   columns: tuple[str, ...] = FIELDS, height: int = 4) -> Manifest:
    """Hash every document into the manifest; one task reduces ``height`` levels of a block at once.

    Null fields and null groups are values of their own. Rows without an id are
    not in the manifest. Rows that repeat an id within a group are one leaf, the
    one with the smallest hash. A table without ids has no root (None).
    """
    keyed = stored(_keyed(docs, id_col, group_col, columns).where("id is not null")
                   .groupBy("grp", "id").agg(F.min("hash").alias("hash")))
    leaves = stored(bitmap_places(keyed))
    rounds = _reduce(leaves, height)
    tops = running_totals(rounds[-1].where("place = 0").select(F.lit("").alias("all"), F.col("grp").alias("name"),
                                                               "hash", F.lit(1).cast("long").alias("one")),
                          "all", ["name"], ["one"])
    tops = stored(tops.select(F.col("all").alias("grp"), F.col("before_one").alias("place"), "hash", "name"))
    group_rounds = _reduce(tops, height)
    found = group_rounds[-1].first()
    none = F.array().cast("array<string>")
    paths = group_rounds[-1].select("grp", "place", "hash", none.alias("left"), none.alias("right"),
                                    F.lit("").alias("subroot"))
    for nodes in reversed(group_rounds[:-1]):
        paths = _expand(nodes, paths, height)
    paths = (paths.select("place", "hash", "left", "right").join(tops.select("place", "name"), "place")
             .select(F.col("name").alias("grp"), F.lit(0).cast("long").alias("place"), "hash", "left", "right",
                     F.col("hash").alias("subroot")))
    for nodes in reversed(rounds[1:-1]):
        paths = _expand(nodes, paths, height)
    return Manifest(leaves, stored(paths), found and found["hash"], id_col, group_col, columns, height)


def check_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check documents, as they are now, against the manifest's root.

    Returns every row's id with, from the manifest, its ``leaf``, its group's
    ``subroot``, the ``root`` and ``proof_sha256`` (hash of all siblings on the
    way up), then ``folded_root``, computed from the row's present fields and
    those siblings, and ``verified``, whether that is the root. Rows that are
    not in the manifest, by their id and group, have nulls and are not verified.
    """
    root, height = manifest.root, manifest.height
    now = (_keyed(docs, manifest.id_col, manifest.group_col, manifest.columns).withColumnRenamed("hash", "now")
           .groupBy("grp", "id", "now").agg(F.count(F.lit(1)).alias("copies")))
    met = stored(manifest.leaves.join(now, ["grp", "id"], "full"))

    def fold(table: pa.Table, tops: pa.Table) -> pa.Table:
        block, levels = _block_levels(table, height)
        top = tops.to_pylist()[0]
        above = list(zip(top["left"], top["right"]))
        rest = "".join(left + right for left, right in above)
        rows = []
        for row in table.select(["id", "place", "hash", "now", "copies"]).to_pylist():
            if row["now"] is None:
                continue
            own = list(zip(*_siblings(levels, row["place"] - block * FAN ** height)))
            folded = row["now"]
            for left, right in own + above:
                folded = _hash(left + folded + right)
            rows.append((row["id"], row["copies"], row["hash"], top["subroot"], root,
                         _hash("".join(left + right for left, right in own) + rest), folded))
        columns = [pa.array(c) for c in zip(*rows)] if rows else [[]] * len(proofs.names)
        return pa.table(columns, proofs.names).cast(proofs)

    proofs = pa.schema([("id", pa.int64()), ("copies", pa.int64()),
                        *[(c, pa.string()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]])
    found = (_in_blocks(met.where("place is not null"), height).groupBy("grp", "block")
             .cogroup(manifest.paths.withColumnRenamed("place", "block").groupBy("grp", "block"))
             .applyInArrow(fold, _PROOFS))
    rows = found.unionByName(met.where("place is null").select("id", "copies"), allowMissingColumns=True)
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(F.col("id").alias(manifest.id_col), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))
