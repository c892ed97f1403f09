"""Near copies against a comparison of all pairs, on texts made up here."""

import random

from sward.llm.near_copies import near_copy_classes

SCHEMA = "doc_id long, text string, n long, component long"


def _shingles(text, size):
    words = (text or "").lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def _classes(rows, size, percent):
    sets = {i: _shingles(t, size) for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def _links(rows, size, percent):
    sets = {i: _shingles(t, size) for i, t, *_ in rows}
    return {a: sum(a != b and bool(sets[a] & sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                   for b in sets) for a in sets}


def test_matches_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = [(1000, None, 1, 1), (1001, "", 1, 1), (1002, " \n ", 1, 1), (1003, "One two", 1, 1), (1004, "one TWO", 1, 1)]
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 30, 200]))]
        for _ in range(12):
            text = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.04]) else w for w in base]
            rows.append((len(rows), " ".join(text), 2, 2))
    for size, percent in ((4, 85), (5, 80)):
        found = near_copy_classes(spark.createDataFrame(rows, SCHEMA), shingle_words=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _classes(rows, size, percent)
        assert {r.doc_id: r.n_links for r in found} == _links(rows, size, percent)


def test_links_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("sward.llm.near_copies.BLOCK_WEIGHT", 20_000)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:60 + i % 40], f"x{i // 2}"]), 1, 1) for i in range(120)]
    found = near_copy_classes(spark.createDataFrame(rows, SCHEMA), shingle_words=4, percent=85).collect()
    assert {r.doc_id: r.n_links for r in found} == _links(rows, 4, 85)


def test_no_side_of_a_join_passes_through_the_driver(spark, capsys):
    rows = [(i, f"one two three four five {i // 2}", 1, 1) for i in range(20)]
    near_copy_classes(spark.createDataFrame(rows, SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_table(spark):
    assert near_copy_classes(spark.createDataFrame([], SCHEMA)).collect() == []
