"""Document quality from raw bytes: a small convolutional network in NumPy.

A text is cut into overlapping chunks that cover it whole. Learned filters run
over the bytes of every chunk, the strongest answer of each filter in a chunk
is kept, a hidden layer reads these, and the mean over all chunks gives one
probability. A filter over bytes is a table lookup per offset, so scoring is
array work; the weights are a few kilobytes and go to the tasks as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.llm.words import text_slices
from sward.sources.tables import table_path

CHUNK = 512
STRIDE = 448
FILTERS = 16
WIDTH = 5
HIDDEN = 16
#: Labelled documents that training takes at most, and its number of steps with BATCH documents each.
TRAINING_DOCS = 4_000
STEPS = 1_250
BATCH = 32
_AT_ONCE = 256


@dataclass
class ByteNetwork:
    """Weights: filters (offset, byte, filter), hidden layer and output."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def start(cls, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        make = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(make(WIDTH, 256, FILTERS, scale=0.3), np.zeros(FILTERS, np.float32),
                   make(FILTERS, HIDDEN, scale=0.3), np.zeros(HIDDEN, np.float32),
                   make(HIDDEN, scale=0.3), np.zeros(1, np.float32))

    def answers(self, chunks: np.ndarray) -> np.ndarray:
        """Filter answers (chunk, place, filter) for chunks of bytes."""
        places = chunks.shape[1] - WIDTH + 1
        total = self.filters[0].take(chunks[:, :places], axis=0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(chunks[:, k:k + places], axis=0)
        return total

    def chunk_features(self, chunks: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self.answers(chunks[i:i + _AT_ONCE]).max(1)
                                 for i in range(0, len(chunks), _AT_ONCE)])
        return np.maximum(np.tanh(pooled + self.filter_bias) @ self.hidden + self.hidden_bias, 0)

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places, answers) of each filter's strongest answer in every chunk."""
        places, best = [], []
        for i in range(0, len(chunks), _AT_ONCE):
            answers = self.answers(chunks[i:i + _AT_ONCE])
            places.append(answers.argmax(1))
            best.append(np.take_along_axis(answers, places[-1][:, None], 1)[:, 0])
        return np.concatenate(places), np.concatenate(best)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability for each text of a byte buffer."""
        chunks, first = cut_chunks(data, offsets)
        means = np.add.reduceat(self.chunk_features(chunks), first[:-1]) / np.diff(first)[:, None]
        return 1 / (1 + np.exp(-np.clip(means @ self.out + self.out_bias, -30, 30)))


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chunks, first): overlapping chunks of all texts, zero-padded; an empty text has one of zeros."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-(lengths - (CHUNK - STRIDE)) // STRIDE))
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(lengths)), counts)
    start = offsets[:-1][text] + (np.arange(first[-1]) - first[:-1][text]) * STRIDE
    padded = np.concatenate([data, np.zeros(CHUNK, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[start]
    left = offsets[1:][text] - start
    for i in np.flatnonzero(left < CHUNK):
        chunks[i, max(0, left[i]):] = 0
    return chunks, first


def train(chunks: np.ndarray, first: np.ndarray, labels: np.ndarray, seed: int = 7) -> ByteNetwork:
    """Fit the network to documents given as chunks, by mini-batches with adaptive steps."""
    net = ByteNetwork.start(seed)
    weights = [net.filters, net.filter_bias, net.hidden, net.hidden_bias, net.out, net.out_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    share = float(np.clip(labels.mean(), 0.02, 0.98)) if len(labels) else 0.5
    net.out_bias[:] = np.log(share / (1 - share))
    rng, step = np.random.default_rng(seed), 0
    while len(labels) and step < STEPS:
        order = rng.permutation(len(labels))
        for docs in np.array_split(order, max(1, len(order) // BATCH)):
            counts = first[docs + 1] - first[docs]
            at = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
            group, x = np.repeat(np.arange(len(docs)), counts), chunks[at]
            top, best = net.strongest(x)
            pooled = np.tanh(best + net.filter_bias)
            hidden = np.maximum(pooled @ net.hidden + net.hidden_bias, 0)
            means = np.zeros((len(docs), HIDDEN), np.float32)
            np.add.at(means, group, hidden / counts[group, None])
            score = 1 / (1 + np.exp(-np.clip(means @ net.out + net.out_bias, -30, 30)))
            error = ((score - labels[docs]) / len(docs)).astype(np.float32)
            back = (error[group, None] * net.out / counts[group, None]) * (hidden > 0)
            back_pooled = (back @ net.hidden.T) * (1 - pooled ** 2)
            filters = np.zeros_like(net.filters)
            for k in range(WIDTH):
                seen = np.take_along_axis(x, top + k, 1)
                np.add.at(filters[k], (seen, np.arange(FILTERS)[None, :]), back_pooled)
            gradients = [filters, back_pooled.sum(0), pooled.T @ back, back.sum(0), means.T @ error,
                         error.sum(keepdims=True)]
            step += 1
            for w, g, (m, v) in zip(weights, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def held_out(id_col: str) -> F.Column:
    """True for the fifth of all ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> ByteNetwork:
    """Train on labelled documents outside the held-out fifth.

    At most TRAINING_DOCS documents are taken, chosen by a hash of the id, each
    with its whole text. Rows without a label, an id or a text are left out.
    Without any labelled row every score is one half.
    """
    picked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
              .select(id_col, F.col(label_col).cast("float").alias("label")).dropDuplicates([id_col])
              .orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_DOCS))

    texts = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).cast("string").alias("__text"))
    rows = texts.join(picked, id_col).select("label", F.encode("__text", "UTF-8").alias("data")).collect()
    rows.sort(key=lambda r: (r.label, bytes(r.data)))
    offsets = np.concatenate([[0], np.cumsum([len(r.data) for r in rows])]).astype(int)
    chunks, first = cut_chunks(np.frombuffer(b"".join(r.data for r in rows), np.uint8), offsets)
    return train(chunks, first, np.array([r.label for r in rows], np.float32))


def score_quality(docs: DataFrame, network: ByteNetwork, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text (null counts as empty)."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [network.score(data, offsets) for _, _, data, offsets in text_slices(column, 1 << 20)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]).astype(float))

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; label 1 is predicted from a score of 0.3."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    network = fit_quality(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = score_quality(documents.select("doc_id", "text"), network)
    return (scored.select("doc_id", held_out("doc_id").alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
