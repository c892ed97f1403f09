"""Training corpus from raw documents: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept and returns those
that it keeps; the last one returns their token ids. ``run`` writes every
stage's result as a table before the next one reads it, so a lost executor or a
failed stage costs that stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.llm.byte_network import fit_quality, score_quality
from sward.llm.near_copies import near_copy_classes
from sward.llm.pieces import encode_pieces, read_model
from sward.llm.quality_rules import judge
from sward.llm.winnowing import find_benchmark_text
from sward.session import new_run_dir
from sward.sources.tables import table_path

LEAST_QUALITY = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the byte network, trained on the labels, scores LEAST_QUALITY or more."""
    network = fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return score_quality(docs, network, score_col="__score").where(F.col("__score") >= LEAST_QUALITY).select(docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the risk-controlled cutoffs of their language."""
    return _without(docs, judge(docs, spark.read.parquet(table_path(tables_dir, "labels"))).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of every class of near copies (five-word shingles, 80 percent in common)."""
    copies = near_copy_classes(docs, shingle_words=5, percent=80).where("component_id <> doc_id")
    return _without(docs, copies).dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without any ten-word window of a benchmark item."""
    found = find_benchmark_text(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return _without(docs, found.where("n_hit > 0"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids): SentencePiece ids of every document, closed by the end id."""
    return encode_pieces(docs, read_model())


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("quality rules", drop_rule_breakers),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded corpus."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
