"""Held-out accuracy and odd rows of the byte network; texts are made up here."""

import random

from sward.llm.byte_network import fit_quality, score_quality


def test_learns_and_covers_whole_texts(spark):
    rng = random.Random(2)
    text = lambda mark: " ".join(rng.choice(["sea", "sand", "wind", "gull"]) + mark for _ in range(rng.randint(3, 400)))
    rows = [(i, text("" if i % 3 else "!!"), "b") for i in range(600)]
    docs = spark.createDataFrame([*rows, (601, None, ""), (602, "", "")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 400)] + [(601, 1)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((scored[i] > 0.5) == (i % 3 > 0) for i in range(400, 600))
    assert all(0 <= s <= 1 for s in scored.values())


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    network = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert 0 <= score_quality(docs, network).first().score <= 1


def test_learns_from_a_mark_anywhere_in_a_long_text(spark):
    """Bad texts have one odd passage in the middle of many plain chunks."""
    rng = random.Random(4)
    plain = lambda n: " ".join(rng.choice(["sea", "sand", "wind", "gull"]) for _ in range(n))
    rows = [(i, plain(200) + (" " if i % 2 else " " + "#@" * 200 + " ") + plain(200)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((scored[i] > 0.5) == bool(i % 2) for i in range(200, 300))
