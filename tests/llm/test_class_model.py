"""Class bigrams against plain Python; the texts are made up here."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sward.llm import class_model
from sward.llm.class_model import (ADDED, CLASSES, END, LEAST_COUNT, count_words, fit_classes, likelihood, score_texts)
from sward.llm.words import text_slices, text_words
from sward.session import BATCH_BYTES_CONF


def word_hash(word):
    data = np.frombuffer(word.encode(), np.uint8)
    return text_words(data, np.array([0, len(data)]))[0][0]


@pytest.fixture(scope="module")
def texts():
    """Names and verbs take turns, so that a word's neighbours tell its kind; some words are rare."""
    rng = random.Random(3)
    names, verbs = [f"name{i}" for i in range(40)], [f"verb{i}" for i in range(40)]
    made = [" ".join(w for _ in range(rng.randint(1, 20)) for w in (rng.choice(names), rng.choice(verbs))) for _ in range(400)]
    return made + ["once only", "", "  ", "Name1 VERB1 " * 3_000, "name1 verb1", "name1 verb1"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").repartition(3)


def test_words_that_move_in_rounds_get_the_class_of_their_kind(docs, texts):
    rows = docs.where("length(text) < 10000").select("text")
    model = fit_classes(rows, count_words(rows), leading_words=9)
    of = lambda word: int(model.classes[model.listed.find(np.array([word_hash(word)]))[0]])
    names, verbs = ({of(f"{kind}{i}") for i in range(40)} for kind in ("name", "verb"))
    assert not names & verbs and CLASSES not in names | verbs
    assert of("once") == CLASSES


def test_a_word_keeps_its_class_when_the_texts_are_many(spark, docs):
    rows = docs.where("length(text) < 10000").select("text")
    often = spark.createDataFrame([(1, 10_000_000_000)], "word long, n long")  # as in a corpus of that many tokens
    counts = count_words(rows)
    few, many = (fit_classes(rows, c, leading_words=9) for c in (counts, counts.union(often)))
    listed = [set(model.listed.words.tolist()) for model in (few, many)]
    assert listed[1] - listed[0] == {1} and listed[0] < listed[1]


@pytest.mark.parametrize("leading", [9, 1_024])
def test_scores_equal_those_of_plain_python(docs, texts, leading):
    tokens = [(text or "").lower().split() + [None] for text in [*texts, None]]
    counts = Counter(word for text in tokens for word in text)
    rows = docs.select("text")
    model = fit_classes(rows, count_words(rows), leading_words=leading)
    code = {word: END if word is None else word_hash(word) for word in counts}
    classes = {word: int(model.classes[model.listed.find(np.array([code[word]]))[0]]) for word in counts}
    assert {word for word, own in classes.items() if own == CLASSES} == {w for w, n in counts.items() if n < LEAST_COUNT}

    pairs = Counter((classes[a], classes[b]) for text in tokens for a, b in zip([None, *text], text))
    in_class = Counter()
    for word, n in counts.items():
        in_class[classes[word]] += n
    total, rare = sum(counts.values()), sum(n < LEAST_COUNT for n in counts.values())
    leaving = Counter()
    for (a, _), n in pairs.items():
        leaving[a] += n

    def score(text):
        value = 0.0
        for a, b in zip([None, *text], text):
            k, c = classes[a], classes[b]
            value += math.log10((pairs[k, c] + ADDED) / (leaving[k] + ADDED * (CLASSES + 1)))
            value += math.log10(counts[b] / in_class[c] if c < CLASSES else
                                (counts[b] + ADDED) / (in_class[c] + ADDED * (rare + 1)))
        return value

    base = lambda text: sum(math.log10((counts[w] + ADDED) / (total + ADDED * (len(counts) + 1))) for w in text)
    if leading == 1_024:
        found = {r.doc_id: r for r in score_texts(docs, docs).collect()}
        for doc_id, text in zip([*range(len(texts)), None], tokens):
            row = found[doc_id]
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), len(text), total)
            assert row.base_score == pytest.approx(base(text))
            assert row.score == pytest.approx(score(text))
    table = np.zeros((CLASSES + 1, CLASSES + 1))
    for pair, n in pairs.items():
        table[pair] = n
    smooth = (table + ADDED) / (table + ADDED).sum(1, keepdims=True)
    assert model.transitions == pytest.approx(np.log10(smooth))
    assert likelihood(table) < 0


def test_tasks_hold_few_texts_at_once(spark, monkeypatch):
    def slices(column, *limit):
        assert column.nbytes < 6 << 20
        return text_slices(column, *limit)

    monkeypatch.setattr(class_model, "text_slices", slices)
    docs = spark.range(0, 64, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 50_000).alias("text"))
    before = spark.conf.get(BATCH_BYTES_CONF)
    assert {r.n_known for r in score_texts(docs, docs).collect()} == {50_001}
    assert spark.conf.get(BATCH_BYTES_CONF) == before
