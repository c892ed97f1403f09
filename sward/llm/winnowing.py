"""Find benchmark text in documents by winnowed fingerprints.

Words are compared. Every WINDOW consecutive words keep the smallest hash among
their runs of GRAM words. Equal windows keep the same run, so any shared span
of WINDOW words or more leaves a fingerprint common to both texts. Fingerprints
are joined, then each common run is extended word by word to both sides; it
counts when it reaches WINDOW words. A benchmark item with fewer words is one
window of its own length, and its whole hash is its fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.llm.fixed_tables import flag_table, has_flag
from sward.llm.words import PLAIN_WORDS, shingles, text_slices, text_words
from sward.session import checkpoint
from sward.sources.tables import table_path

WINDOW = 10
GRAM = 5
REACH = WINDOW - GRAM
_PRINTS = "array<struct<print:long,size:int,start:int,words:binary>>"


def winnow(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, prints): the runs of GRAM words that some window of their text keeps."""
    n = len(hashes) - GRAM + 1
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams, _ = shingles(hashes, np.array([0, len(hashes)]), GRAM)
    windows = n - REACH
    least = grams[:windows].copy()
    for k in range(1, REACH + 1):
        np.minimum(least, grams[k:k + windows], out=least)
    ends = np.repeat(first[1:], np.diff(first))
    valid = np.arange(windows) + WINDOW <= ends[:windows]
    kept = np.zeros(n, bool)
    for k in range(REACH + 1):
        kept[k:k + windows] |= valid & (grams[k:k + windows] == least)
    places = np.flatnonzero(kept)
    return places, grams[places]


def _surroundings(hashes: np.ndarray, first: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The word hashes from REACH before each place to REACH behind its run; 0 beyond the text."""
    at = places[:, None] + np.arange(-REACH, GRAM + REACH)
    text = np.searchsorted(first, places, "right") - 1
    inside = (at >= first[text][:, None]) & (at < first[text + 1][:, None])
    return np.where(inside, hashes[np.clip(at, 0, len(hashes) - 1)], np.uint64(0))


def _rows_of_prints(hashes, first, sizes, wanted=None):
    """Per text its fingerprints (print, size, start, words): windows kept, then whole short items."""
    n_texts = len(first) - 1
    found: list[list] = [[] for _ in range(n_texts)]
    for size in sizes:
        if size == WINDOW:
            places, prints = winnow(hashes, first)
        else:
            whole = np.diff(first) >= size
            prints, runs = shingles(hashes, first, size)
            counts = np.diff(runs)
            places = np.arange(len(prints)) + np.repeat(first[:-1] - runs[:-1], counts)
            full = np.repeat(whole, counts)
            places, prints = places[full], prints[full]
        if wanted is not None:
            hit = has_flag(wanted, prints)
            places, prints = places[hit], prints[hit]
        if not len(places):
            continue
        words = (_surroundings(hashes, first, places) if size == WINDOW
                 else hashes[places[:, None] + np.arange(size)])
        text = np.searchsorted(first, places, "right") - 1
        for t, p, start, w in zip(text.tolist(), prints.astype(np.int64).tolist(),
                                  (places - first[text]).tolist(), words):
            found[t].append({"print": p, "size": size, "start": start, "words": w.tobytes()})
    return found


def fingerprints(texts: DataFrame, id_cols: list[str], sizes: list[int] | None = None,
                 wanted: np.ndarray | None = None) -> DataFrame:
    """(id_cols, n_words, prints) for every row (id_cols, text).

    Without ``sizes`` every text is taken as a benchmark item: those with fewer
    than WINDOW words have one fingerprint, their whole sequence. ``wanted``
    flags leave out fingerprints that no item has.
    """
    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in id_cols)
    flags = texts.sparkSession.sparkContext.broadcast(wanted)
    kind = pa.list_(pa.struct([("print", pa.int64()), ("size", pa.int32()), ("start", pa.int32()),
                               ("words", pa.binary())]))

    def scan(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(len(id_cols))):
                hashes, first = text_words(data, offsets, PLAIN_WORDS)
                counts = np.diff(first)
                if sizes is None:
                    found = [_rows_of_prints(hashes[a:a + n], np.array([0, n]), [min(int(n), WINDOW)])[0] if n else []
                             for a, n in zip(first, counts)]
                else:
                    found = _rows_of_prints(hashes, first, sizes, flags.value)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[row:end] for c in range(len(id_cols))), pa.array(counts, pa.int64()),
                     pa.array(found, kind)], [*id_cols, "n_words", "prints"])

    return texts.select(*id_cols, F.col("text").cast("string")).mapInArrow(
        scan, f"{schema}, n_words long, prints {_PRINTS}")


def extend_hits(common: DataFrame) -> DataFrame:
    """(row, item_id, begin, end) of the equal spans around common fingerprints that are long enough."""

    def extend(batches):
        for batch in batches:
            size, start = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
            begin, end = start.copy(), start + size
            keep = np.zeros(len(size), bool)
            for i, (mine, theirs) in enumerate(zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())):
                if size[i] < WINDOW:
                    keep[i] = mine == theirs
                    continue
                mine, theirs = np.frombuffer(mine, np.uint64), np.frombuffer(theirs, np.uint64)
                differs = np.flatnonzero((mine != theirs) | (mine == 0))
                before, after = differs[differs < REACH], differs[differs >= REACH + GRAM]
                low = before[-1] + 1 if len(before) else 0
                high = after[0] if len(after) else GRAM + 2 * REACH
                inner = (differs >= REACH) & (differs < REACH + GRAM)
                keep[i] = not inner.any() and high - low >= WINDOW
                begin[i], end[i] = start[i] + low - REACH, start[i] + high - REACH
            rows = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
                ["row", "item_id", "begin", "end"])
            yield rows.filter(pa.array(keep))

    return common.select("row", "item_id", "size", "start", "words", "item_words").mapInArrow(
        extend, "row long, item_id string, begin int, end int")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """(id_col, n_words, n_hit, items) for every row of ``docs``.

    ``benchmark`` has (item_id, text). Words are runs of ASCII letters, digits
    and characters beyond ASCII, with A-Z lower-cased. ``n_hit`` counts the
    words inside any occurrence of an item's window, ``items`` lists the ids of
    those items as sorted strings. Texts that are null or without a word hit
    nothing; items without an id are not listed, and equal ids count once.
    Repeated documents each get their own row.
    """
    items = checkpoint(
        fingerprints(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"), ["item_id"])
        .where("item_id is not null").select("item_id", F.explode("prints").alias("p"))
        .select("item_id", "p.print", "p.size", F.col("p.words").alias("item_words")).distinct())
    sizes = sorted(r.size for r in items.select(F.col("size")).distinct().collect())
    flags = flag_table(items.select("print"))
    scanned = checkpoint(fingerprints(docs.select(id_col, F.col(text_col).alias("text")), [id_col], sizes, flags)
                         .withColumn("row", F.monotonically_increasing_id()))
    marks = scanned.select("row", F.explode("prints").alias("p")).select("row", "p.*")
    spans = extend_hits(marks.join(items, ["print", "size"]))
    hits = spans.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("begin", F.col("end") - 1))))).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    return (scanned.drop("prints").join(hits, "row", "left")
            .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, items as a digest of their ids."""
    found = find_benchmark_text(spark.read.parquet(table_path(tables_dir, "documents")),
                                spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
