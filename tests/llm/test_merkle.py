"""The manifest against a plain version that sorts and folds in memory."""

from hashlib import sha256

from sward.llm.merkle import build_manifest, check_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, leaf string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels, place):
    for nodes in levels[:-1]:
        run = place - place % 8
        yield nodes[run:place], nodes[place + 1:run + 8]
        place //= 8


def _expected(stored, now):
    """{id: (leaf, subroot, root, proof, folded root)} for tables of unique ids."""
    groups = {}
    for row in stored:
        groups.setdefault(row[2], {})[row[0]] = _leaf(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _levels([groups[g][i] for i in sorted(groups[g])]) for g in names}
    tops = _levels([trees[g][-1][0] for g in names])
    out = {}
    for row in now:
        group, path = row[2], []
        path += _siblings(trees[group], sorted(groups[group]).index(row[0]))
        path += _siblings(tops, names.index(group))
        folded = _leaf(row)
        for left, right in path:
            folded = _hash(*left, folded, *right)
        out[row[0]] = (groups[group][row[0]], trees[group][-1][0], tops[-1][0],
                       _hash(*[s for left, right in path for s in left + right]), folded)
    return out


def _rows(count, langs, step=1, start=0):
    return [(start + i * step, None if i % 11 == 0 else f"Text é {i}", langs[i * i % len(langs)],
             None if i % 7 == 0 else "web", i, "clash") for i in range(count)]


def _check(spark, rows, now, height=4):
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA), height=height)
    found = check_documents(spark.createDataFrame(now, SCHEMA), manifest).collect()
    return {r.doc_id: tuple(r)[1:6] for r in found}, {r.doc_id for r in found if r.verified}


def test_equals_plain_version_over_many_rounds(spark):
    rows = _rows(150, ["en", None, "de", "é", "fr", "a", "b", "c", "d", "e"], step=70001, start=-900000)
    now = [(i, (text or "x") + "!" if n % 5 == 0 else text, *rest) for n, (i, text, *rest) in enumerate(rows)]
    found, verified = _check(spark, rows, now, height=1)
    assert found == _expected(rows, now)
    assert verified == {row[0] for n, row in enumerate(rows) if n % 5}


def test_equals_plain_version_in_one_round(spark):
    rows = _rows(700, ["en"])
    found, verified = _check(spark, rows, rows)
    assert found == _expected(rows, rows)
    assert len(verified) == 700


def test_one_document_is_its_own_root(spark):
    rows = _rows(1, ["en"])
    found, _ = _check(spark, rows, rows)
    leaf = _leaf(rows[0])
    assert found == {0: (leaf, leaf, leaf, _hash(), leaf)}


def test_empty_table_and_rows_outside_the_manifest(spark):
    rows = _rows(3, ["en"])
    assert _check(spark, [], rows) == ({i: (None,) * 5 for i in range(3)}, set())
    assert _check(spark, rows, []) == ({}, set())
    moved = [(0, "Text", "de", "web", 1, ""), (None, "Text", "en", "web", 1, "")]
    assert _check(spark, rows, moved) == ({0: (None,) * 5, None: (None,) * 5}, set())


def test_repeated_ids_are_one_leaf(spark):
    rows = [(1, "a", "en", None, 1, ""), (1, "a", "en", None, 1, ""), (1, "b", "en", None, 1, ""),
            (2, "x" * 3_000_000, "en", None, 1, "")]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    found = check_documents(spark.createDataFrame(rows, SCHEMA), manifest).collect()
    stored = min(_leaf(rows[0]), _leaf(rows[2]))
    assert sorted((r.doc_id, r.leaf, r.verified) for r in found) == sorted(
        [(1, stored, _leaf(r) == stored) for r in rows[:3]] + [(2, _leaf(rows[3]), True)])
