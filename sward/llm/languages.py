"""Label the language of every span of mixed-language text.

The script of a word leaves only the languages written in it. Byte trigrams
score the word in each of these, and the best path through all words, with a
penalty for every switch, labels the spans. The document's language is the one
that covers most letters. Tables have a fixed size and are learnt from a bounded
sample of labelled texts of each language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.llm.words import text_slices, word_bounds
from sward.sources.tables import table_path

#: Labelled texts that training takes of each language, and tasks that count their trigrams.
LANGUAGE_DOCS = 2_500
TRAINING_TASKS = 16
TRIGRAMS = 1 << 16
SWITCH_PENALTY = 8.0
UNDETERMINED = "und"
#: First and last code points of the scripts that are told apart; anything else is script 0.
SCRIPTS = [
    (0x0041, 0x024F), (0x0370, 0x03FF), (0x0400, 0x052F), (0x0530, 0x058F), (0x0590, 0x05FF), (0x0600, 0x06FF),
    (0x0900, 0x097F), (0x0980, 0x09FF), (0x0B80, 0x0BFF), (0x0E00, 0x0E7F), (0x1E00, 0x1EFF), (0x3040, 0x30FF),
    (0x4E00, 0x9FFF), (0xAC00, 0xD7AF),
]
#: Share of a language's training words that a script needs to count as one of its own.
SCRIPT_SHARE = 0.005
_LETTERS = np.array([chr(b).isalpha() or b >= 0x80 for b in range(256)])
_LOWER = np.array([ord(chr(b).lower()) if b < 0x80 else b for b in range(256)], np.uint32)


def word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Script number of each word's first character (Latin 1, others by their place in SCRIPTS)."""
    ahead = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
    a, b, c = (ahead[starts + k] for k in range(3))
    point = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 0x1F) << 6 | b & 0x3F,
                                           (a & 0x0F) << 12 | (b & 0x3F) << 6 | c & 0x3F))
    point = np.where(a >= 0xF0, 0, point)
    script = np.zeros(len(starts), np.int64)
    for number, (low, high) in enumerate(SCRIPTS, 1):
        script[(point >= low) & (point <= high)] = number
    return script


def trigram_slots(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slots, first): a table slot for the trigram around every byte of every word."""
    lengths = ends - starts
    first = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(first[-1]) + np.repeat(starts - first[:-1], lengths)
    low = _LOWER[data[at]]
    before, after = np.roll(low, 1), np.roll(low, -1)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return ((before << 16 | low << 8 | after) * np.uint32(2654435761)) >> np.uint32(16), first


@dataclass
class LanguageModel:
    """Trigram log-probabilities, log-priors and own scripts of the learnt languages."""

    names: list[str]
    trigrams: np.ndarray
    priors: np.ndarray
    scripts: np.ndarray

    def label(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, first, labels) of the words of all texts."""
        starts, ends, first = word_bounds(data, offsets, _LETTERS)
        if not len(starts):
            return starts, ends, first, np.zeros(0, np.int64)
        slots, place = trigram_slots(data, starts, ends)
        scores = np.add.reduceat(self.trigrams[slots], place[:-1], axis=0)
        possible = self.scripts[word_scripts(data, starts)]
        possible |= ~possible.any(1, keepdims=True)
        scores[~possible] -= 1e4
        return starts, ends, first, best_path(scores, first, self.priors)


def best_path(scores: np.ndarray, first: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Best label of every word of all texts at once; a change of label costs SWITCH_PENALTY."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    starts, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0]), "left") if len(counts) else []
    own = np.arange(scores.shape[1], dtype=np.min_scalar_type(scores.shape[1]))
    came_from = np.empty(scores.shape, own.dtype)
    total = np.repeat(priors[None, :], len(counts), 0)
    for t, n in enumerate(active):
        reached = total[:n]
        switched = reached.max(1, keepdims=True) - SWITCH_PENALTY
        came_from[starts[:n] + t] = np.where(reached >= switched, own, reached.argmax(1)[:, None])
        total[:n] = np.maximum(reached, switched) + scores[starts[:n] + t]
    labels = np.zeros(len(scores), np.int64)
    current = total.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        at = starts[:active[t]] + t
        labels[at] = current[:active[t]]
        current[:active[t]] = came_from[at, labels[at]]
    return labels


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id") -> LanguageModel:
    """Learn from about LANGUAGE_DOCS rows of each language, drawn by a hash of the id.

    Rows without a text, a language or an id are left out. How common a language
    is comes from all labelled rows.
    """
    usable = (docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                      F.pmod(F.xxhash64(id_col), F.lit(1 << 31)).alias("draw")))
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    limits = docs.sparkSession.createDataFrame(
        [(lang, math.ceil((1 << 31) * min(1.0, LANGUAGE_DOCS / n))) for lang, n in counts.items()],
        "lang string, draws long")
    sample = (usable.join(F.broadcast(limits), "lang").where("draw < draws").select("lang", "text")
              .repartition(TRAINING_TASKS))

    def count(batches):
        found: dict[str, list] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            for row, _, data, offsets in text_slices(batch.column(1)):
                starts, ends, first = word_bounds(data, offsets, _LETTERS)
                slots, place = trigram_slots(data, starts, ends) if len(starts) else (starts, np.zeros(1, np.int64))
                scripts = word_scripts(data, starts)
                for i in range(len(offsets) - 1):
                    total = found.setdefault(names[row + i], [np.zeros(TRIGRAMS, np.int64),
                                                              np.zeros(len(SCRIPTS) + 1, np.int64)])
                    mine = slots[place[first[i]]:place[first[i + 1]]]
                    np.add.at(total[0], mine, 1)
                    total[1] += np.bincount(scripts[first[i]:first[i + 1]], minlength=len(SCRIPTS) + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([t.tobytes() for t, _ in found.values()], pa.binary()),
             pa.array([s.tobytes() for _, s in found.values()], pa.binary())],
            ["lang", "trigrams", "scripts"])

    counted: dict[str, list] = {}
    for row in sample.mapInArrow(count, "lang string, trigrams binary, scripts binary").collect():
        total = counted.setdefault(row.lang, [0, 0])
        total[0] = total[0] + np.frombuffer(row.trigrams, np.int64)
        total[1] = total[1] + np.frombuffer(row.scripts, np.int64)
    names = sorted(counted)
    if not names:
        return LanguageModel([], np.zeros((TRIGRAMS, 0), np.float32), np.zeros(0), np.zeros((len(SCRIPTS) + 1, 0), bool))
    trigrams, scripts = (np.array([counted[n][k] for n in names]) for k in range(2))
    docs_of = np.array([counts[n] for n in names])
    logs = np.log((trigrams + 0.5) / (trigrams.sum(1, keepdims=True) + 0.5 * TRIGRAMS))
    return LanguageModel(names, np.ascontiguousarray(logs.T, np.float32), np.log(docs_of / docs_of.sum()),
                         (scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(1, keepdims=True))).T)


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score, spans) for every whole text.

    ``spans`` lists (lang, start, end) in bytes of the UTF-8 text, ``score`` is
    the share of letters in spans of ``lang_pred``. Texts that are null or hold
    no letter are "und" with score 0 and no span, and so is every text when no
    language was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def label(batches):
        model = shared.value
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                starts, ends, first, labels = (model.label(data, offsets) if model.names else
                                               (*word_bounds(data, offsets, np.zeros(256, bool)), np.zeros(0, np.int64)))
                found, scores, places = [], [], []
                for i in range(end - row):
                    a, b = first[i], first[i + 1]
                    text = data[offsets[i]:offsets[i + 1]]
                    lettered = b > a and (_LETTERS[text] & (text < 0x80)).any() or b > a and any(
                        map(str.isalpha, text.tobytes().decode()))
                    if not lettered:
                        found.append(UNDETERMINED), scores.append(0.0), places.append([])
                        continue
                    letters = np.bincount(labels[a:b], ends[a:b] - starts[a:b], len(model.names))
                    found.append(model.names[letters.argmax()])
                    scores.append(float(letters.max() / letters.sum()))
                    cuts = np.concatenate([[a], a + 1 + np.flatnonzero(np.diff(labels[a:b])), [b]])
                    places.append([{"lang": model.names[labels[x]], "start": int(starts[x] - offsets[i]),
                                    "end": int(ends[y - 1] - offsets[i])} for x, y in zip(cuts[:-1], cuts[1:])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(places, spans)], [id_col, "lang_pred", "score", "spans"])

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        label, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, "
               "spans array<struct<lang:string,start:long,end:long>>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt outside a held-out fifth."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = label_languages(documents, learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
