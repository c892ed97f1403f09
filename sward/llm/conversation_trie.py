"""Prefix trie of conversations, with subtree totals by parallel tree contraction.

A node stands for a sequence of first turns that at least one conversation starts
with. It is found without comparing texts: every turn is hashed with its place,
and the running total of these hashes (128 bits) names the sequence up to it.

Subtree totals come from rounds of joins. Each round rakes the leaves, adding
their totals to their parents, and compresses chains: of nodes with one child
left, those whose depth has a certain bit set and whose parent's has not are
taken out, and the child is linked to the grandparent. No two neighbours leave
at once, and each round takes another bit, so a long chain halves every time.
Afterwards the rounds are walked back and every node taken out gets the total of
the child that it waited for.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward.llm.running_totals import running_totals
from sward.session import stored

NODE = ["conv", "depth"]
PARENT = ["up_conv", "up_depth"]
#: Ids that one piece of a node's list of ended conversations holds.
PIECE_IDS = 4096


def ordered_turns(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """(conv, place, turn_hash, words): the turns of every conversation, numbered from 1.

    Turns ascend, null first; rows with the same turn follow by role, then text.
    A null role or text counts as empty. Rows that repeat are turns of their own.
    """
    turns = rows.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((role_col, "role"), (text_col, "text"))])
    # Texts only move where they decide the order; everywhere else their hash and number of words do.
    shared = (turns.groupBy("conv", "turn").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("conv", F.coalesce("turn", F.lit(-1)).alias("turn_key"), F.col("turn").isNull().alias("no_turn")))
    hashed = (turns.withColumn("no_turn", F.col("turn").isNull())
              .withColumn("turn_key", F.coalesce("turn", F.lit(-1)))
              .join(shared.withColumn("tied", F.lit(True)), ["conv", "turn_key", "no_turn"], "left")
              .select("conv", "turn", F.when(F.col("tied"), F.col("role")).alias("role"),
                      F.when(F.col("tied"), F.col("text")).alias("text"),
                      F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")))
                      .alias("turn_hash"),
                      F.regexp_count("text", F.lit(r"[^ \t-\r]+")).cast("long").alias("words"),
                      F.lit(1).cast("long").alias("one")))
    return (running_totals(hashed, "conv", [F.asc_nulls_first("turn"), "role", "text"], ["one"])
            .select("conv", F.col("upto_one").alias("place"), "turn_hash", "words"))


def _trie_nodes(turns: DataFrame, convs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends): every node with its smallest member and its parent, and where conversations end."""
    keyed = turns.select("conv", "place", "words", F.xxhash64("turn_hash", "place").alias("a"),
                         F.xxhash64("place", "turn_hash").alias("b"))
    rows = stored(running_totals(keyed, "conv", ["place"], ["a", "b"])
                  .select("conv", F.col("place").alias("depth"), "words",
                          *[f"{s}_{v}" for v in "ab" for s in ("before", "upto")]))
    prefixes = stored(rows.groupBy("depth", "upto_a", "upto_b").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"),
        F.min("before_a").alias("before_a"), F.min("before_b").alias("before_b"))
        .unionByName(convs.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
                     .select("*", *[F.lit(0).cast("long").alias(c) for c in
                                    ("depth", "upto_a", "upto_b", "words", "before_a", "before_b")])))
    above = prefixes.select((F.col("depth") + 1).alias("depth"), F.col("upto_a").alias("before_a"),
                            F.col("upto_b").alias("before_b"), F.col("conv").alias("up_conv"))
    nodes = stored(prefixes.join(above, ["depth", "before_a", "before_b"], "left")
                   .select("conv", "depth", "up_conv", (F.col("depth") - 1).alias("up_depth"), "n_convs", "words",
                           "upto_a", "upto_b"))
    last = rows.groupBy("conv").agg(F.max(F.struct("depth", "upto_a", "upto_b")).alias("last"))
    ends = (convs.join(last, "conv", "left")
            .select(F.col("conv").alias("member"), *[F.coalesce(f"last.{c}", F.lit(0)).alias(c)
                                                     for c in ("depth", "upto_a", "upto_b")]))
    return nodes, ends


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(conv, depth, values): each value summed over every node's subtree, itself included.

    ``nodes`` has conv and depth, which name a node, up_conv and up_depth, which
    name its parent (null for the root), and the values (whole numbers). Every
    parent must be a node of smaller depth.
    """
    lifts = [f"lift_{v}" for v in values]
    children = nodes.groupBy(*PARENT).agg(F.count(F.lit(1)).alias("kids")).toDF(*NODE, "kids")
    nothing = [F.lit(None).cast("long").alias(c) for c in ("out_conv", "out_depth", *(f"out_{v}" for v in values))]
    live = stored(nodes.select(*NODE, *PARENT, *values, *[F.lit(0).cast("long").alias(c) for c in lifts])
                  .join(children, NODE, "left").fillna(0, ["kids"]).select("*", *nothing))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    bits = max(1, int(deepest).bit_length())
    rounds = []
    while not live.isEmpty():
        rounds.append(live)
        pending = F.col("kids") > 0
        below = (live.where("up_conv is not null").groupBy(*PARENT)
                 .agg(F.count_if(pending).alias("left"), F.min(F.when(pending, F.struct(*NODE))).alias("child"),
                      *[F.sum(F.when(~pending, F.col(v) + F.col(f"lift_{v}")).otherwise(0)).alias(f"got_{v}")
                        for v in values])
                 .toDF(*NODE, "left", "child", *[f"got_{v}" for v in values]))
        rest = live.where(pending).join(below, NODE).select(
            *NODE, *PARENT, *[(F.col(v) + F.col(f"got_{v}")).alias(v) for v in values], *lifts,
            F.col("left").alias("kids"), "child")
        bit = 1 << (len(rounds) - 1) % bits
        chained = F.coalesce((F.col("kids") == 1) & (F.col("depth").bitwiseAND(bit) > 0)
                             & (F.col("up_depth").bitwiseAND(bit) == 0), F.lit(False))
        # Joined by the child, which is one row on both sides, however many children a parent has.
        out = rest.where(chained).select(
            "child.*", *[F.col(c).alias(n) for c, n in zip(NODE, ("via_conv", "via_depth"))],
            *[F.col(c).alias(f"far_{c}") for c in (*PARENT, *lifts)], *[F.col(v).alias(f"own_{v}") for v in values])
        was_out = F.col("far_up_depth").isNotNull()
        live = stored(rest.where(~chained).join(out, NODE, "left").select(
            *NODE, *[F.when(was_out, F.col(f"far_{c}")).otherwise(F.col(c)).alias(c) for c in PARENT], *values,
            *[F.when(was_out, F.col(c) + F.col(f"own_{v}") + F.col(f"far_{c}")).otherwise(F.col(c)).alias(c)
              for v, c in zip(values, lifts)], "kids",
            F.col("via_conv").alias("out_conv"), F.col("via_depth").alias("out_depth"),
            *[F.when(was_out, F.col(f"lift_{v}") + F.col(f"own_{v}")).alias(f"out_{v}") for v in values]))
    known = [r.where("kids = 0").select(*NODE, *values) for r in rounds]
    for number in range(len(rounds) - 1, 0, -1):
        waiting = rounds[number].where("out_conv is not null").select(
            *NODE, "out_conv", "out_depth", *[f"out_{v}" for v in values])
        totals = reduce(DataFrame.union, known[number:])
        known.append(stored(waiting.join(totals, NODE).select(
            F.col("out_conv").alias("conv"), F.col("out_depth").alias("depth"),
            *[(F.col(v) + F.col(f"out_{v}")).alias(v) for v in values])))
    return reduce(DataFrame.union, known) if known else nodes.select(*NODE, *values)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(depth, upto_a, upto_b, ends_sha256): hash of the ascending ids that end at a node.

    Ids are first joined into pieces, by ranges, so that a node where very many
    conversations end gives few rows; its pieces then stream through one hash.
    """
    key = ["depth", "upto_a", "upto_b"]
    ranged = (running_totals(ends.withColumn("key", F.concat_ws(",", *key)).withColumn("one", F.lit(1).cast("long")),
                             "key", ["member"], ["one"])
              .withColumn("piece", F.floor(F.col("before_one") / PIECE_IDS)))
    pieces = ranged.groupBy(*key, "piece").agg(
        F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        names = [*key, "ends_sha256"]
        last, running = None, None
        for batch in batches:
            rows = []
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*key, "ids"))):
                if node == last:
                    running.update(b"," + ids.encode())
                else:
                    if last:
                        rows.append((*last, running.hexdigest()))
                    last, running = node, sha256(ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*last, running.hexdigest())], names)

    return (pieces.repartition(*key).sortWithinPartitions(*key, "piece").select(*key, "ids")
            .mapInArrow(digest, "depth long, upto_a long, upto_b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """One row for each node of the trie of all conversations.

    ``turns`` is as ``ordered_turns`` returns it, with places from 1 without
    gaps; ``convs`` (conv) names every conversation once, those without turns
    included. A node is named by conv_id, the smallest conversation that starts
    with it, and depth. Also returned: parent_conv_id (null for the root),
    n_convs, n_children, n_leaves, saved_tokens (words that need not be encoded
    again when the subtree's shared turns are encoded once) and ends_sha256, the
    hash of the ids that end there. Without conversations there is no node.
    """
    nodes, ends = _trie_nodes(turns, convs)
    kids = nodes.groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children")).toDF(*NODE, "n_children")
    nodes = stored(nodes.join(kids, NODE, "left").fillna(0, ["n_children"]))
    weighed = nodes.select(*NODE, "up_conv", "up_depth",
                           (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                           ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(weighed, ["n_leaves", "saved_tokens"])
    return (nodes.join(totals, NODE).join(_end_digests(ends), ["depth", "upto_a", "upto_b"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.col("up_conv").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
