"""Class-based bigram model of text, with word classes found by exchange.

Words move between classes for as long as that raises the likelihood of the
class bigrams. The most frequent words move first, one at a time. All others
that occur often enough to have a class then move in rounds: tasks hold each
word's neighbours and pick the class that raises the likelihood most, given the
classes of the round before. Rarer words share one class. A text's probability
is the product of class transitions and of each word's share of its class.
Words are compared without case and split at ASCII white space; every text ends
with one end token.

Counts cover every training text. The tasks hold the list of words with a class,
which grows far slower than the texts: new words are mostly rare ones. Counts of
rarer words are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.llm.fixed_tables import summed_counts
from sward.llm.words import text_slices, text_words
from sward.session import small_batches, sorted_side, stored
from sward.sources.tables import table_path

CLASSES = 32
WIDTH = CLASSES + 1
#: Words that move one at a time, before all others move in rounds.
LEADING_WORDS = 1_024
#: A word has a class if it occurs this often, however many texts there are.
LEAST_COUNT = 5
SWEEPS = 8
ROUNDS = 8
#: Tokens whose neighbours one group holds, and neighbours that a task gathers before it passes them on.
GROUP_TOKENS = 1 << 18
GATHERED = 1 << 19
SLICE_BYTES = 1 << 20
ADDED = 0.1
END = np.uint64(0x0123456789ABCDEF)


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, first) of all texts, each with its end token."""
    words, first = text_words(data, offsets)
    first = first + np.arange(len(first))
    tokens = np.full(first[-1], END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[first[1:] - 1] = False
    tokens[inside] = words
    return tokens, first


@dataclass
class WordList:
    """Words that have a class: sorted hashes, and the rank by frequency of each."""

    words: np.ndarray
    ranks: np.ndarray

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Rank of every token; the number of words for tokens that are not listed."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.ranks[at], len(self.words)).astype(np.int64)

    def neighbours(self, texts: pa.Array):
        """(left, right) ranks of all neighbouring tokens, by runs of texts; texts begin after an end token."""
        end = self.find(np.array([END]))[0]
        for _, _, data, offsets in text_slices(texts, SLICE_BYTES):
            tokens, first = text_tokens(data, offsets)
            right = self.find(tokens)
            left = np.roll(right, 1)
            left[first[:-1]] = end
            yield left, right


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts; words are 64-bit hashes."""

    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words, n = np.unique(text_tokens(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of every word but the last, from a table of neighbour counts.

    The last row and column stand for all other words, which keep a class of
    their own (number ``classes``). Words start by frequency in turn.
    """
    n_words = len(pairs) - 1
    own = np.append(np.arange(n_words) % classes, classes)
    member = np.eye(classes + 1)[own]
    table = member.T @ pairs @ member
    f = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for w in range(n_words):
            after, before, twice = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            after[own[w]] -= twice
            before[own[w]] -= twice
            k = own[w]
            table[k] -= after
            table[:, k] -= before
            table[k, k] -= twice
            left, right = table.sum(1), table.sum(0)
            diagonal = table.diagonal()
            gain = ((f(table + after) - f(table)).sum(1) + (f(table.T + before) - f(table.T)).sum(1)
                    - f(diagonal + after) - f(diagonal + before) + f(diagonal)
                    + f(diagonal + after + before + twice)
                    - f(left + after.sum() + twice) + f(left) - f(right + before.sum() + twice) + f(right))
            best = int(gain[:classes].argmax())
            table[best] += after
            table[:, best] += before
            table[best, best] += twice
            if best != k:
                own[w], member[w] = best, np.eye(classes + 1)[best]
                moved += 1
        if not moved:
            break
    return own[:-1]


def likelihood(table: np.ndarray) -> float:
    """Log likelihood of the class bigrams in ``table``, less the part that no exchange changes."""
    entropy = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    return entropy(table) - entropy(table.sum(0)) - entropy(table.sum(1))


def _numbers(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.int32) for value in column]


def _binary(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([a.astype(np.int32).tobytes()], pa.binary()) for a in arrays]


def word_neighbours(texts: DataFrame, listed, counts: np.ndarray, leading: int) -> DataFrame:
    """(words, near, n): neighbours of all listed words from rank ``leading`` on, in groups of whole words.

    ``listed`` is the broadcast word list and ``counts`` has its counts by rank.
    Each row holds three arrays of 32-bit numbers: the rank of the word, twice
    the rank of the neighbour (one more if it follows), and how often they meet.
    Groups cover about GROUP_TOKENS tokens each.
    """
    load = np.cumsum(counts[leading:])
    bounds = leading + np.unique(np.searchsorted(load, np.arange(0, load[-1], GROUP_TOKENS), "right"))

    def merge(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[first], np.add.reduceat(n[order], first)

    def by_group(parts: list[np.ndarray]):
        keys = np.concatenate(parts)
        if not len(keys):
            return
        keys, n = merge(keys, np.ones(len(keys), np.int64))
        cuts = np.append(np.searchsorted(keys, bounds << 32), len(keys))
        for group in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[group], cuts[group + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([group], pa.int32()), *_binary(keys[own] >> 32, keys[own] & 0xFFFFFFFF, n[own])],
                ["part", "words", "near", "n"])

    def gather(batches):
        words, parts = listed.value, []
        for batch in batches:
            for left, right in words.neighbours(batch.column(0)):
                for word, near in ((right, 2 * left), (left, 2 * right + 1)):
                    held = (word >= leading) & (word < len(words.words))
                    parts.append(word[held] << 32 | near[held])
                if sum(map(len, parts)) > GATHERED:
                    yield from by_group(parts)
                    parts = []
        if parts:
            yield from by_group(parts)

    def join(group: pa.Table) -> pa.Table:
        words, near, n = (np.concatenate(_numbers(group.column(c).combine_chunks())).astype(np.int64)
                          for c in ("words", "near", "n"))
        keys, n = merge(words << 32 | near, n)
        return pa.Table.from_arrays(_binary(keys >> 32, keys & 0xFFFFFFFF, n), ["words", "near", "n"])

    columns = "words binary, near binary, n binary"
    return stored(texts.mapInArrow(gather, f"part int, {columns}").groupBy("part").applyInArrow(join, columns))


def moved_words(near: DataFrame, classes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``classes`` by rank after every word of ``near`` took the class that raises the likelihood most."""
    table = table + ADDED  # an empty class must not draw every word
    gains = np.concatenate([np.log(table / table.sum(0)), np.log(table.T / table.sum(1))])[:, :CLASSES]
    shared = near.sparkSession.sparkContext.broadcast(classes)

    def move(batches):
        for batch in batches:
            for word, other, n in zip(*map(_numbers, batch.columns)):
                words, row = np.unique(word, return_inverse=True)
                cell = row * 2 * WIDTH + (other & 1) * WIDTH + shared.value[other >> 1]
                met = np.bincount(cell, n, len(words) * 2 * WIDTH).reshape(-1, 2 * WIDTH)
                yield pa.RecordBatch.from_arrays(_binary(words, (met @ gains).argmax(1)), ["words", "classes"])

    moved = classes.copy()
    for row in near.mapInArrow(move, "words binary, classes binary").collect():
        moved[np.frombuffer(row.words, np.int32)] = np.frombuffer(row.classes, np.int32)
    shared.destroy()  # else executors keep the classes of every round
    return moved


def class_pairs(near: DataFrame, classes: np.ndarray, leading: int) -> np.ndarray:
    """Class bigrams of all neighbouring tokens of which one or both are words of ``near``."""
    shared = near.sparkSession.sparkContext.broadcast(classes)

    def count(batch):
        classes = shared.value
        for word, other, n in zip(*map(_numbers, batch.columns)):
            follows, other = (other & 1).astype(bool), other >> 1
            # A pair of two such words is in the lists of both: it counts where the right one is the word.
            once = ~follows | (other < leading) | (other == len(classes) - 1)
            own, met = classes[word], classes[other]
            cell = np.where(follows, own * WIDTH + met, met * WIDTH + own)
            yield np.bincount(cell[once], n[once], WIDTH * WIDTH).astype(np.int64)

    pairs = summed_counts(near, WIDTH * WIDTH, count).reshape(WIDTH, WIDTH)
    shared.destroy()
    return pairs


@dataclass
class ClassModel:
    """Everything a task needs to score a text; arrays go by rank, with all unlisted words last."""

    listed: WordList
    classes: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray
    base: np.ndarray
    total: int
    types: int
    rare_total: float


def fit_classes(texts: DataFrame, counts: DataFrame, leading_words: int = LEADING_WORDS) -> ClassModel:
    """Learn classes and probabilities from all ``texts`` and their word ``counts``."""
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("types")).first()
    top = counts.where(F.col("n") >= LEAST_COUNT).toArrow()
    words, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.lexsort((words, -n))
    words, n = words[order], n[order]
    ranks = np.argsort(words).astype(np.int32)
    size, leading = len(words), min(leading_words, len(words))
    listed = WordList(words[ranks], ranks)
    shared = texts.sparkSession.sparkContext.broadcast(listed)

    def leading_pairs(batch):
        kind = lambda rank: np.where(rank < size, np.minimum(rank, leading), leading + 1)
        for left, right in shared.value.neighbours(batch.column(0)):
            yield np.bincount(kind(left) * (leading + 2) + kind(right), minlength=(leading + 2) ** 2)

    # The last two rows and columns stand for words that move in rounds and for words without a class.
    pairs = summed_counts(texts, (leading + 2) ** 2, leading_pairs).reshape(leading + 2, leading + 2).astype(float)
    others = np.eye(leading + 2, leading + 1)
    others[-1, -1] = 1
    own = exchange_classes(others.T @ pairs @ others)
    classes = np.full(size + 1, CLASSES, np.int32)
    classes[:leading] = own
    member = np.eye(WIDTH)[np.append(own, [CLASSES, CLASSES])]
    table = member.T @ pairs @ member

    if size > leading:
        near = word_neighbours(texts, shared, n, leading)
        pairs[leading], pairs[:, leading] = 0, 0
        settled = member.T @ pairs @ member
        reached = -np.inf
        trial = table
        for _ in range(ROUNDS):
            moved = moved_words(near, classes, trial)
            trial = settled + class_pairs(near, moved, leading)
            if likelihood(trial) <= reached:
                break
            classes, table, reached = moved, trial, likelihood(trial)
    shared.destroy()

    in_class = np.bincount(classes[:-1], n, WIDTH)
    table = table + ADDED
    return ClassModel(
        listed, classes, np.log10(table / table.sum(1, keepdims=True)),
        np.append(np.log10(n / in_class[classes[:-1]]), 0),
        np.append(np.log10((n + ADDED) / (sums.total + ADDED * (sums.types + 1))), 0),
        int(sums.total), int(sums.types), float(sums.total - n.sum() + ADDED * (sums.types - size + 1)))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens, n_known, train_tokens, base_score, score, perplexity) for every row of ``docs``.

    The model is learnt from all rows of ``training`` (same text column).
    ``base_score`` is the log10 probability by single words, ``score`` by the
    class model, ``perplexity`` per token of the latter. Null and empty texts
    have the end token only; repeated rows are scored each. Without training
    texts no token is known and both scores stay finite.
    """
    texts = training.select(F.col(text_col).cast("string").alias("text"))
    with small_batches(docs.sparkSession):
        counts = stored(count_words(texts))
        model = fit_classes(texts, counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col), F.col(text_col).cast("string"))

    def score(batches):
        model = shared.value
        end_class = model.classes[model.listed.find(np.array([END]))[0]]
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(2), SLICE_BYTES):
                tokens, first = text_tokens(data, offsets)
                ranks = model.listed.find(tokens)
                unlisted = ranks == len(model.listed.words)
                classes = model.classes[ranks]
                before = np.roll(classes, 1)
                before[first[:-1]] = end_class
                own = model.emissions[ranks] + model.transitions[before, classes]
                sums = [np.add.reduceat(x, first[:-1]) for x in (model.base[ranks], own, (~unlisted).astype(np.int64))]
                ends = np.concatenate([[0], np.cumsum(np.add.reduceat(unlisted.astype(np.int64), first[:-1]))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], batch.column(1)[row:end], pa.array(np.diff(first), pa.int64()),
                     pa.array(sums[2]), pa.array(sums[0]), pa.array(sums[1]),
                     pa.ListArray.from_arrays(ends.astype(np.int32), tokens[unlisted].view(np.int64))],
                    ["row", id_col, "n_tokens", "known", "base", "own", "rare"])

    with small_batches(docs.sparkSession):
        scored = stored(rows.mapInArrow(
            score, f"row long, `{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, known long, "
                   "base double, own double, rare array<long>"))
    shared.destroy()
    seen = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(sorted_side(counts), "word", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"),
                                F.sum(F.log10((seen + ADDED) / (model.total + ADDED * (model.types + 1)))).alias("more_base"),
                                F.sum(F.log10((seen + ADDED) / model.rare_total)).alias("more_own")))
    or_zero = lambda c: F.coalesce(c, F.lit(0))
    return (scored.drop("rare").join(rare, "row", "left")
            .select(id_col, "n_tokens", (F.col("known") + or_zero("more_known")).alias("n_known"),
                    F.lit(model.total).cast("long").alias("train_tokens"),
                    (F.col("base") + or_zero("more_base")).alias("base_score"),
                    (F.col("own") + or_zero("more_own")).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learnt from nine tenths of them."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "perplexity")
