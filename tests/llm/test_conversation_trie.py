"""The trie of conversations against a plain version that keeps prefixes as tuples."""

import random
import re
from hashlib import sha256

from sward.llm.conversation_trie import ordered_turns, prefix_trie, subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string, words string"
WORD = re.compile(r"[^ \t-\r]+")


def _expected(rows, convs):
    turns = {c: [] for c in convs}
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple((r, t) for _, _, r, t in sorted(v)) for c, v in turns.items()}
    members, ends = {}, {}
    for conv, sequence in sorted(turns.items()):
        ends.setdefault(sequence, []).append(str(conv))
        for depth in range(len(sequence) + 1):
            members.setdefault(sequence[:depth], []).append(conv)
    kids = {n: 0 for n in members}
    for node in members:
        if node:
            kids[node[:-1]] += 1
    leaves = {n: int(not kids[n]) for n in members}
    saved = {n: (len(m) - 1) * len(WORD.findall(n[-1][1])) if n else 0 for n, m in members.items()}
    for node in sorted(members, key=len, reverse=True):
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), kids[n], leaves[n], saved[n],
                   sha256(",".join(ends.get(n, [])).encode()).hexdigest()) for n, m in members.items())


def _trie(spark, rows, convs):
    turns = ordered_turns(spark.createDataFrame(rows, SCHEMA))
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in convs], "conv long")).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *tuple(r)[3:])
                  for r in found)


def test_equals_plain_version_on_random_chats(spark):
    # Made-up chats with few different turns, so that many share their openings.
    rng = random.Random(7)
    rows = [(conv, rng.choice([None, turn, turn, turn]), rng.choice(["user", "bot", None]),
             rng.choice(["hi", "hi there", "", None, "a b\tc"]), "clash")
            for conv in range(3, 90) for turn in range(rng.randrange(1, 7))]
    rows += rows[:40]
    rows += [(200 + i, turn, "user", f"same {turn}", "") for i in range(30) for turn in range(45)]
    convs = sorted({r[0] for r in rows} | {0, 999})
    assert _trie(spark, rows, convs) == _expected(rows, convs)


def test_empty_table_and_very_long_text(spark):
    assert _trie(spark, [], []) == []
    rows = [(1, 0, "user", "w " * 400_000, ""), (2, 0, "user", "w " * 400_000, "")]
    assert _trie(spark, rows, [1, 2]) == _expected(rows, [1, 2])


def test_totals_of_random_trees(spark):
    rng = random.Random(3)
    parents = {0: None}
    for node in range(1, 300):
        parents[node] = node - 1 if rng.random() < 0.8 else rng.randrange(node)
    nodes = spark.createDataFrame([(n, n, p, p, n * n) for n, p in parents.items()],
                                  "conv long, depth long, up_conv long, up_depth long, size long")
    totals = {n: n * n for n in parents}
    for node in range(299, 0, -1):
        totals[parents[node]] += totals[node]
    assert {r.conv: r["size"] for r in subtree_totals(nodes, ["size"]).collect()} == totals
