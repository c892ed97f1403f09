"""Token counts of a byte-level BPE tokenizer, with huge texts encoded in pieces.

Such a tokenizer reads a text from left to right in pre-tokens; where one
starts, what follows depends only on the text ahead. So two encodings of
overlapping chunks that both start a pre-token at the same place agree from
there on. Texts beyond CHUNK characters are cut into overlapping chunks that
are encoded in tasks of their own with the offsets of their pre-tokens. At each
seam the first common start is the splice; where an overlap has none, the text
is cut again with a wider overlap, at last as one chunk.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sward.session import checkpoint
from sward.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK = 32_768
OVERLAP = 512
WIDEN = 8
#: Characters before a chunk's end whose pre-tokens may still change with the text behind it.
AHEAD = 32
REMEMBERED_WORDS = 300_000
#: Pre-tokens of byte-level BPE: English contractions, then runs of letters, digits, others and white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenCounter:
    """Counts tokens by pre-token, as the library does for the tokenizer given as JSON text."""

    def __init__(self, definition: str):
        self.lib = Tokenizer.from_str(definition)
        self.special = sorted((t.content for t in self.lib.get_added_tokens_decoder().values()),
                              key=len, reverse=True)
        self.split = regex.compile(PRE_TOKEN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, int] = {s: 1 for s in self.special}

    def _parts(self, text: str) -> list[str]:
        """Pre-tokens in order; the strings of special tokens stand alone."""
        if self.cut is None or not any(s in text for s in self.special):
            return self.split.findall(text)
        return [p for piece in self.cut.split(text)
                for p in ([piece] if piece in self.special else self.split.findall(piece))]

    def sizes(self, texts: list[str]) -> list[tuple[list[str], list[int]]]:
        """(pre-tokens, their token counts) of each text."""
        parts = [self._parts(t) for t in texts]
        new = list({p for ps in parts for p in ps if p not in self.known})
        fresh = dict(zip(new, map(len, self.lib.encode_batch_fast(new, add_special_tokens=False))))
        if len(self.known) < REMEMBERED_WORDS:
            self.known.update(fresh)
        known = self.known
        if all(p in known for p in new[:1]):
            return [(ps, [known[p] for p in ps]) for ps in parts]
        return [(ps, [known.get(p) or fresh[p] for p in ps]) for ps in parts]


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(definition)


def _chunks(texts: DataFrame, step: int, overlap: int) -> DataFrame:
    """(row, chunk, last, text): pieces of ``step`` characters, each with the overlap behind it."""

    def cut(batches):
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1).to_pylist()):
                total = max(1, -(-(len(text) - overlap) // step))
                for i in range(total):
                    piece = text[i * step:] if i == total - 1 else text[i * step:(i + 1) * step + overlap]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row.as_py()], pa.int64()), pa.array([i], pa.int64()),
                         pa.array([i == total - 1]), pa.array([piece])], ["row", "chunk", "last", "text"])

    return texts.mapInArrow(cut, "row long, chunk long, last boolean, text string")


def _encode_chunks(chunks: DataFrame, definition, step: int, overlap: int) -> DataFrame:
    """(row, seam, place, before, behind): tokens on either side's chunk before each start near a seam.

    Seam i lies between chunks i - 1 and i, places count from chunk i's start.
    The last chunk's total is given as a seam of its own behind the text.
    """

    def encode(batches):
        counter = _counter(definition.value)
        for batch in batches:
            for row, chunk, last, text in zip(*(batch.column(c).to_pylist() for c in range(4))):
                (parts, sizes), = counter.sizes([text])
                rows, place, tokens = [], 0, 0
                for part, size in zip(parts, sizes):
                    if chunk and place <= overlap:
                        rows.append((row, chunk, place, None, tokens))
                    if not last and step <= place <= len(text) - AHEAD:
                        rows.append((row, chunk + 1, place - step, tokens, None))
                    place, tokens = place + len(part), tokens + size
                if last:
                    rows.append((row, chunk + 1, 0, tokens, 0))
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["row", "seam", "place", "before", "behind"])

    return chunks.mapInArrow(encode, "row long, seam long, place long, before long, behind long")


def _splice(starts: DataFrame) -> DataFrame:
    """(row, n_tokens): summed over the seams; null where a seam has no common start."""
    common = starts.groupBy("row", "seam", "place").agg(F.max("before").alias("before"), F.max("behind").alias("behind"))
    seams = common.groupBy("row", "seam").agg(
        F.min_by(F.col("before") - F.col("behind"),
                 F.when(F.col("before").isNotNull() & F.col("behind").isNotNull(), F.col("place"))).alias("tokens"))
    return seams.groupBy("row").agg(F.when(F.count("tokens") == F.count(F.lit(1)), F.sum("tokens")).alias("n_tokens"))


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(id_col, n_bytes, n_tokens) for every row, no begin or end tokens added.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Strings of
    special tokens inside a text count as the library's default has them: one
    token each. A null text counts as empty. Repeated rows are counted each.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    fits = F.length("text") <= chunk
    key = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}"

    def count(batches):
        counter = _counter(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [sum(sizes) for _, sizes in counter.sizes(part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.int64())],
                                                 [id_col, "n_bytes", "n_tokens"])

    size = F.octet_length("text").cast("long").alias("n_bytes")
    small = texts.where(fits).select(id_col, size, "text").mapInArrow(count, f"{key}, n_bytes long, n_tokens long")
    huge = checkpoint(texts.where(~fits).withColumn("row", F.monotonically_increasing_id()))
    open_, counted = huge.select("row", "text"), None
    while not open_.isEmpty():
        step = max(chunk, 2 * overlap)
        chunks = _chunks(open_, step, overlap).repartition("row", "chunk")
        spliced = checkpoint(_splice(_encode_chunks(chunks, shared, step, overlap)))
        done = spliced.where("n_tokens is not null")
        counted = done if counted is None else counted.union(done)
        open_ = open_.join(spliced.where("n_tokens is null"), "row", "left_semi")
        overlap *= WIDEN
    if counted is None:
        return small
    return small.union(huge.join(counted, "row").select(id_col, size, "n_tokens"))


def read_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer; without a path, of TOKENIZER_FILE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = count_tokens(spark.read.parquet(table_path(tables_dir, "documents")), read_definition())
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
