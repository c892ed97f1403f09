"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

A text is cut before every run of spaces; no piece of the supported models
joins characters across such a cut, so the parts ("words") are encoded alone.
All words not seen before are encoded together: their symbols lie in one flat
array, each round finds every word's best-ranked pair, merges its leftmost
occurrence (all occurrences where no later merge could have come first),
compacts the array and drops finished words, until no word has a pair left.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.sources.tables import table_path

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words that a Python worker remembers between batches, and characters of text it encodes at once.
REMEMBERED_WORDS = 200_000
RUN_CHARS = 2_000_000
_NO_PAIR = np.iinfo(np.int32).max
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCoder:
    """Encoder and decoder for one BPE model with byte fallback, given as the bytes of its file."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = lib.get_piece_size()
        self.end_id = lib.eos_id()
        kinds = (lib.is_control, lib.is_unknown, lib.is_byte)
        self.pieces = [None if any(kind(i) for kind in kinds) else lib.id_to_piece(i) for i in range(self.size)]
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.bytes_of = {int(i): b for b, i in enumerate(self.byte_ids)}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces if p):
            raise ValueError("the model has pieces that join words across a space")
        self.spelled = [(p or "").replace(SPACE, " ") for p in self.pieces]
        self.id_text = [str(i) for i in range(self.size)]
        ids = {p: i for i, p in enumerate(self.pieces) if p}
        self.char_ids = {p: i for p, i in ids.items() if len(p) == 1}
        scores = np.array([lib.get_score(i) for i in range(self.size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        keys, made = [], []
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = (ids.get(x, self._unlisted(x)) for x in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    keys.append((left << 32) | right)
                    made.append(i)
        order = np.argsort(keys)
        self.pair_keys = np.append(-1, np.array(keys, np.int64)[order])
        self.pair_made = np.append(0, np.array(made, np.int64)[order])
        self.pair_rank = rank[self.pair_made].astype(np.int32)
        self.pair_rank[0] = _NO_PAIR
        # A piece is patient if every pair that holds it ranks behind it: then all its occurrences merge at once.
        self.patient = np.ones(self.size, bool)
        for part in (self.pair_keys[1:] >> 32, self.pair_keys[1:] & 0xFFFFFFFF):
            listed = part < self.size
            early = listed & (self.pair_rank[1:] <= rank[np.where(listed, part, 0)])
            self.patient[part[early]] = False
        self.known: dict[str, tuple[str, int, str]] = {}

    def _unlisted(self, text: str) -> int | None:
        """Symbol of a character without a piece of its own; None for longer texts."""
        return self.size + ord(text) if len(text) == 1 else None

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(symbols, first): the final symbols of all words and each word's place among them."""
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        chars, place = np.unique(points, return_inverse=True)
        symbols = np.array([self.char_ids.get(chr(c), self.size + c) for c in chars], np.int64)[place]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        pair = self._pairs(symbols[:-1], symbols[1:], word[:-1] == word[1:])
        while len(symbols):
            rank = self.pair_rank[pair]
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            least = np.minimum.reduceat(np.append(rank, _NO_PAIR), starts)
            open_ = np.repeat(least != _NO_PAIR, lengths)
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            hits = np.flatnonzero((rank == np.repeat(least, lengths)[:-1]) & open_[:-1])
            if not len(hits):
                break
            made = self.pair_made[pair[hits]]
            first = np.append(True, word[hits[1:]] != word[hits[:-1]])
            # Of overlapping occurrences (a a a) every second one merges, counted from the left.
            joined = np.append(False, hits[1:] == hits[:-1] + 1)
            run = np.maximum.accumulate(np.where(joined, 0, np.arange(len(hits))))
            merged = first | self.patient[made] & ((np.arange(len(hits)) - run) % 2 == 0)
            hits, made = hits[merged], made[merged]
            symbols[hits] = made
            changed = np.zeros(len(symbols), bool)
            changed[hits] = True
            open_[hits + 1] = False
            symbols, word, changed = symbols[open_], word[open_], changed[open_]
            pair = np.append(pair, 0)[open_][:-1]
            at = np.flatnonzero(changed[:-1] | changed[1:])
            pair[at] = self._pairs(symbols[at], symbols[at + 1], word[at] == word[at + 1])
        symbols = np.concatenate([*done_symbols, np.zeros(0, np.int64)])
        word = np.concatenate([*done_words, np.zeros(0, np.int64)])
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def _pairs(self, left: np.ndarray, right: np.ndarray, same_word: np.ndarray) -> np.ndarray:
        """Index of each pair in the pair table; 0, which holds no pair, where none fits."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(same_word & (self.pair_keys[at] == keys), at, 0)

    def _spell(self, symbols: list[int]) -> tuple[str, int, str]:
        """A word's ids as text, their number, and the text that they decode to."""
        try:
            return (" ".join([self.id_text[s] for s in symbols]), len(symbols),
                    "".join([self.spelled[s] for s in symbols]))
        except IndexError:  # a character without a piece is written as its bytes
            chars = [chr(s - self.size) if s >= self.size else None for s in symbols]
            ids = [i for s, c in zip(symbols, chars)
                   for i in ([s] if c is None else self.byte_ids[list(c.encode())].tolist())]
            return (" ".join(map(str, ids)), len(ids),
                    "".join([self.spelled[s] if c is None else c for s, c in zip(symbols, chars)]))

    def encode(self, texts: list[str | None]) -> list[list[tuple[str, int, str]]]:
        """Each text as its words' (ids as text, number of ids, decoded text)."""
        cut = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w for words in cut for w in words if w not in self.known})
        symbols, first = self.merge(new)
        symbols = symbols.tolist()
        fresh = {w: self._spell(symbols[a:b]) for w, a, b in zip(new, first[:-1].tolist(), first[1:].tolist())}
        if len(self.known) < REMEMBERED_WORDS:
            self.known.update(fresh)
            return [[self.known[w] for w in words] for words in cut]
        return [[self.known.get(w) or fresh[w] for w in words] for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids: pieces joined, byte runs read as UTF-8, the leading space removed."""
        out, pending = [], bytearray()
        for i in [*ids, None]:
            if i in self.bytes_of:
                pending.append(self.bytes_of[i])
                continue
            if pending:
                out.append(pending.decode("utf-8", "replace"))
                pending = bytearray()
            if i is not None and self.pieces[i]:
                out.append(self.pieces[i])
        text = "".join(out).replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def _runs(texts: list[str | None]):
    """Cut a list of texts into runs of about RUN_CHARS characters."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= RUN_CHARS:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; without a path, of MODEL_FILE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids array<int>): the ids of every whole text, then the model's end id.

    A null or empty text has the end id only. Repeated rows and rows without an
    id are encoded like any other; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        coder = _coder(shared.value)
        for batch in batches:
            row = 0
            for texts in _runs(batch.column(1).to_pylist()):
                ids = [[int(i) for part, _, _ in words for i in part.split()] + [coder.end_id]
                       for words in coder.encode(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:row + len(texts)],
                                                  pa.array(ids, pa.list_(pa.int32()))], [id_col, "ids"])
                row += len(texts)

    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    return source.mapInArrow(encode, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """(id_col, text) from (id_col, ids array<int>); null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches):
        coder = _coder(shared.value)
        for batch in batches:
            texts = [coder.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    return encoded.select(id_col, "ids").mapInArrow(
        decode, f"`{id_col}` {encoded.schema[id_col].dataType.simpleString()}, text string")


def piece_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens, ids_sha256, decoded_sha256): a check of what each text encodes and decodes to.

    The ids are those of ``encode_pieces``, written in decimal with one space
    between; only digests leave the task, so the table stays small.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def digest(batches):
        coder = _coder(shared.value)
        end = str(coder.end_id)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for texts in _runs(batch.column(1).to_pylist()):
                for words in coder.encode(texts):
                    written = " ".join([*[part for part, _, _ in words], end])
                    numbers = [int(i) for i in written.split(" ")]
                    counts.append(len(numbers))
                    ids.append(hashlib.sha256(written.encode()).hexdigest())
                    decoded.append(hashlib.sha256(coder.decode(numbers).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())], [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    return source.mapInArrow(digest, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, "
                                     "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return piece_digests(spark.read.parquet(table_path(tables_dir, "documents")), read_model())
