"""Rules on text measures whose cutoffs come with a guarantee.

A rule rejects a document when a rate (symbols, marks or repeated lines)
exceeds a cutoff. Cutoffs are picked separately for each stratum (language) on
labelled documents. Every choice of rules is a chain of cutoffs that is walked
from the loosest on, for as long as the exact binomial bound on the share of
good documents that its rules reject together stays below the tolerated share.
Cutoffs that reject no further bad document are passed over; as only bad
documents decide on that, the order of the tests does not depend on the good
ones, and the risk is split over the chains alone. Of all proven cutoffs those
that reject most bad documents are taken.

Strata with too few good labelled documents to prove anything take the cutoffs
proven on all strata together. For them the guarantee is weaker: it bounds the
rejected share of all good documents, not that of their own. Everything is
DataFrame expressions.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sward.session import checkpoint
from sward.sources.tables import table_path

SPACES = "[ \\t\\n\\x0B\\f\\r]+"
REPEAT_WORDS = 5
#: Tolerated share of good documents that all rules together may reject in a stratum, and the risk of exceeding it.
TOLERATED = 0.02
RISK = 0.05
CUTOFFS = [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8, 1.2]
RATES = {
    "symbols": ("n_symbols", "n_words"),
    "marks": ("n_marks", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
#: Every choice of rules.
CHAINS = [list(rules) for n in range(1, len(RATES) + 1) for rules in combinations(RATES, n)]
#: Good labelled documents from which a stratum can prove a cutoff that rejects none of them.
LEAST_GOOD = math.ceil(math.log(RISK / len(CHAINS)) / math.log1p(-TOLERATED))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside runs of REPEAT_WORDS words that occur twice or more."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get(places, k + 1) - p, F.lit(REPEAT_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_places(runs: Column) -> Column:
        marked = F.transform(runs, lambda run, k: F.when(
            (run["hash"] == F.get(runs, k - 1)["hash"]) | (run["hash"] == F.get(runs, k + 1)["hash"]), run["place"]))
        return F.sort_array(F.filter(marked, lambda place: place.isNotNull()))

    def of_runs(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, k: F.struct(run.alias("hash"), k.alias("place"))))
        return (F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0))
                .otherwise(_let(placed, lambda p: _let(repeated_places(p), covered))))

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - REPEAT_WORDS)
        return _let(F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(REPEAT_WORDS)))),
                    of_runs)

    return F.when(F.size(words) > REPEAT_WORDS, _let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)).otherwise(F.lit(0))


def text_measures(text: Column) -> Column:
    """Struct of counts over a whole text; a null text counts as empty.

    n_words (split at ASCII white space), word_chars, n_symbols (of #*$%&|<>),
    n_marks (of !?), n_lines with a word, n_dup_lines equal to an earlier line,
    n_repeat_words inside five-word runs found twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0)
    return F.struct(
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[!?]")).cast("long").alias("n_marks"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        _let(words, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                       _repeated_words(x).cast("long").alias("repeat"))).alias("words"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """(id_col, stratum, measures, base_failed) for every row; a missing stratum is the empty string."""
    rows = docs.select(id_col, F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                       text_measures(F.col(text_col)).alias("m"))
    return rows.select(
        id_col, "stratum", F.col("m.words.n").alias("n_words"), "m.word_chars", "m.n_symbols",
        F.col("m.lines.dup").alias("n_dup_lines"), F.col("m.words.repeat").alias("n_repeat_words"),
        "m.n_marks", F.col("m.lines.n").alias("n_lines"),
    ).withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def log_binomial_tail(n: Column, k: Column, share: float) -> Column:
    """ln P(X <= k) for X binomial over n trials with chance ``share``, for k up to the mean and any n.

    Walks up from P(X = 0), keeping the logarithm of the last term and the sum
    of all terms as a multiple of it, so nothing underflows.
    """
    odds = share / (1 - share)
    start = F.struct((n * math.log1p(-share)).alias("last"), F.lit(1.0).alias("sum"))

    def step(state: Column, i: Column) -> Column:
        ratio = (n - i + 1) / i * odds
        return F.struct((state["last"] + F.ln(ratio)).alias("last"), (state["sum"] / ratio + 1).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, step, lambda state: state["last"] + F.ln(state["sum"]))


def _proven_cutoffs(levels: DataFrame) -> DataFrame:
    """(stratum, cutoffs) from counts n by stratum, good and the highest cutoff that each rate exceeds."""
    trials = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (F.col(rule) >= c).alias("out"))
                                 for rule in RATES for c in CUTOFFS)))
    alone = (levels.where("not good").select("stratum", "n", trials.alias("t")).where("t.out")
             .groupBy("stratum", "t.rule", "t.cutoff").agg(F.sum("n").alias("bad_out")))
    loosest = F.max("cutoff").over(Window.partitionBy("stratum", "rule", "bad_out"))
    steps = (alone.withColumn("used", loosest).groupBy("stratum", F.col("cutoff").alias("step"))
             .agg(F.map_from_entries(F.collect_list(F.struct("rule", "used"))).alias("used")))
    chains = (steps.withColumn("chain", F.explode(F.lit(CHAINS)))
              .withColumn("cutoffs", F.map_filter("used", lambda rule, _: F.array_contains("chain", rule))))
    out = F.array_contains(F.array(*(F.coalesce(F.col(rule) >= F.col("cutoffs")[rule], F.lit(False)) for rule in RATES)), True)
    total = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0))
    tested = (levels.join(chains, "stratum").groupBy("stratum", "chain", "step")
              .agg(F.first("cutoffs").alias("cutoffs"), total(F.col("good")).alias("good"),
                   total(F.col("good") & out).alias("good_out"), total(~F.col("good") & out).alias("bad_out")))
    safe = F.when(F.col("good_out") < TOLERATED * F.col("good"),
                  log_binomial_tail(F.col("good"), F.col("good_out"), TOLERATED) <= math.log(RISK / len(CHAINS))).otherwise(False)
    so_far = Window.partitionBy("stratum", "chain").orderBy(F.desc("step"))
    return (tested.withColumn("safe", safe).withColumn("safe", F.min("safe").over(so_far))
            .where(F.col("safe") & (F.col("bad_out") > 0)).groupBy("stratum")
            .agg(F.max_by("cutoffs", F.struct("bad_out", -F.col("good_out"), "step", -F.size("chain"), "chain")).alias("cutoffs")))


def safe_cutoffs(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 label_col: str = "quality") -> DataFrame:
    """One row (own, pooled) of cutoffs by rule, from labelled rows that pass the base rules.

    ``own`` maps every stratum with LEAST_GOOD good labelled documents or more
    to its cutoffs; ``pooled`` has those of all strata together, for all others.
    Where no safe cutoff rejects a bad document they are null: the rules stay off.
    """
    labelled = (measured.where(~F.col("base_failed"))
                .join(labels.where(F.col(label_col).isNotNull()).select(id_col, (F.col(label_col) == 1).alias("good"))
                      .dropDuplicates([id_col]), id_col))
    exceeded = [F.greatest(*(F.when(F.try_divide(*rate) > c, c) for c in CUTOFFS)).alias(rule)
                for rule, rate in RATES.items()]
    levels = checkpoint(labelled.select("stratum", "good", *exceeded).groupBy("stratum", "good", *RATES)
                        .agg(F.count(F.lit(1)).alias("n")))
    pooled = _proven_cutoffs(levels.withColumn("stratum", F.lit(""))).agg(F.first("cutoffs").alias("pooled"))
    large = levels.where("good").groupBy("stratum").agg(F.sum("n").alias("n_good")).where(F.col("n_good") >= LEAST_GOOD)
    own = (large.join(_proven_cutoffs(levels), "stratum", "left")
           .agg(F.map_from_entries(F.collect_list(F.struct("stratum", "cutoffs"))).alias("own")))
    return own.crossJoin(pooled)


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang") -> DataFrame:
    """All measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    Empty texts fail the base rules. Repeated rows are judged alike; a label
    whose id is missing or repeated is used once at most. ``guarantee`` tells
    whether the bound on rejected good documents holds for the row's own
    ``stratum`` or for all strata ``pooled``.
    """
    measured = checkpoint(measure(docs, id_col, text_col, stratum_col))
    own = F.map_contains_key("own", F.col("stratum"))
    judged = (measured.crossJoin(F.broadcast(safe_cutoffs(measured, labels, id_col)))  # one row, so that no stratum is a join key
              .withColumn("guarantee", F.when(own, "stratum").otherwise("pooled"))
              .withColumn("cutoffs", F.when(own, F.col("own")[F.col("stratum")]).otherwise(F.col("pooled"))))
    broken = [F.coalesce(F.try_divide(*rate) > F.col("cutoffs")[rule], F.lit(False)) for rule, rate in RATES.items()]
    rejected = F.array_contains(F.array(*broken), True)
    return judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected)).drop("cutoffs", "own", "pooled")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = judge(spark.read.parquet(table_path(tables_dir, "documents")),
                   spark.read.parquet(table_path(tables_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "stratum", "guarantee", "n_marks", "n_lines")
