"""Operators on single texts against brute force and the tokenizer libraries; texts are made up here."""

import hashlib
import math
import os
import random
import textwrap

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sward.llm.class_model import score_texts
from sward.llm.languages import best_path, label_languages, learn_languages
from sward.llm.licenses import HEADERS, NOTICES, find_licenses, license_templates
from sward.llm.pieces import MODEL_FILE, decode_pieces, encode_pieces, piece_digests, read_model
from sward.llm.quality_rules import judge, log_binomial_tail
from sward.llm.token_counts import count_tokens, read_definition
from sward.llm.winnowing import find_benchmark_text

ODD = [None, "", " ", "  a  b ", "\n\n", "日本語 テスト 😀", "a" * 700, " " * 600 + "x", "▁x", "=" * 99, "a<|endoftext|> b", "Ab ab AB"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = ["".join(rng.choice("aab  \n.'stré漢1") for _ in range(rng.randint(1, 500))) for _ in range(80)]
    return list(enumerate(ODD + made + ODD))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, n long, ids string")


def test_pieces_match_the_library(docs, texts):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    encoded = encode_pieces(docs, model)
    found = {r.doc_id: r.ids for r in encoded.collect()}
    wanted = {i: library.encode(t or "") + [library.eos_id()] for i, t in texts}
    assert found == wanted
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()}
    assert decoded == {i: library.decode(ids) for i, ids in wanted.items()}


def test_digests_are_those_of_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = {i: library.encode(t or "") + [library.eos_id()] for i, t in texts}
    assert {r.doc_id: tuple(r)[1:] for r in piece_digests(docs, read_model()).collect()} == {
        i: (len(n), digest(" ".join(map(str, n))), digest(library.decode(n))) for i, n in ids.items()}


def test_a_rare_language_and_very_many_languages(spark):
    rows = [(i, "das ist ein kleines haus am see", "de") for i in range(9_000)]
    rows += [(9_000 + i, "το σπίτι είναι μικρό", "el") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = label_languages(docs.where("doc_id > 8990"), learn_languages(docs)).collect()
    assert {r.lang_pred for r in found if r.doc_id >= 9_000} == {"el"}
    scores = np.full((40, 300), -9.0)
    scores[:20, 290], scores[20:, 7] = 0, 0
    assert best_path(scores, np.array([0, 40]), np.zeros(300)).tolist() == [290] * 20 + [7] * 20


def test_token_counts_match_the_library(docs, texts):
    definition = read_definition()
    library = Tokenizer.from_str(definition)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, definition, chunk=100, overlap=40).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                     for i, t in texts}


def test_benchmark_windows(spark):
    item = "the quick brown fox jumps over the lazy dog again and again today"
    rows = [(1, f"Some words, THEN: {item}! more", 1), (2, item.replace("jumps", "sits"), 1), (3, None, 1), (4, "", 1),
            (5, "say tiny item now tiny item", 1), (5, "say tiny item now tiny item", 1), (6, item[:49], 1)]
    benchmark = spark.createDataFrame([(10, item), (9, item), (7, "Tiny item"), (8, None), (None, "some words")],
                                      "item_id long, text string")
    found = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_benchmark_text(
        spark.createDataFrame(rows, "doc_id long, text string, n_hit long"), benchmark).collect())
    assert found == [(1, 17, 13, ["10", "9"]), (2, 13, 0, []), (3, 0, 0, []), (4, 0, 0, []),
                     (5, 6, 4, ["7"]), (5, 6, 4, ["7"]), (6, 10, 10, ["10", "9"])]


def test_licenses(spark):
    rows = [(1, "Hello.\nReleased under the MIT license\nBye", 1), (2, None, 1), (3, "", 1), (4, "the MIT tower", 1),
            (5, "Licensed under CC BY-NC 4.0.", 1), (5, "Licensed under CC BY-NC 4.0.", 1)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, dice long"),
                          spark.createDataFrame(NOTICES, "license string, text string"))
    assert {r.doc_id: (r.licenses, r.dice) for r in found.collect()} == {
        1: (["MIT"], 1.0), 2: ([], 0.0), 3: ([], 0.0), 4: ([], 0.0), 5: (["CC-BY-NC-4.0"], 1.0)}


def test_licenses_across_lines_inside_sentences_and_in_full(spark):
    wrap = lambda text, width: "\n".join(f" * {line}" for line in textwrap.wrap(text, width))
    gpl = next(text for name, text in HEADERS if name == "GPL-3.0-or-later")
    full = dict(license_templates()[len(NOTICES + HEADERS):])
    mit = next(text for name, text in NOTICES if name == "MIT" and "hereby" in text)
    rows = [(1, "int x;\n" + wrap(mit, 40) + "\nint main() { return 0; }"),
            (2, "This tool reads tables and writes them again. Released under the MIT License. Have fun with it."),
            (3, "#include <a.h>\n" + wrap(gpl, 60) + "\nint y;"),
            (4, "Copyright 2020 Some Person\n\n" + full["GPL-3.0-only"]), (5, full["Apache-2.0"] + "\n" + full["MIT"]),
            (6, "Text: Licensed under CC BY-SA 4.0. Code: This work is licensed under the GNU General Public License, version 2."),
            (7, full["CC-BY-4.0"])]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"),
                          spark.createDataFrame(license_templates(), "license string, text string"))
    assert {r.doc_id: r.licenses for r in found.collect()} == {
        1: ["MIT"], 2: ["MIT"], 3: ["GPL-3.0-or-later"], 4: ["GPL-3.0-only"], 5: ["Apache-2.0", "MIT"],
        6: ["CC-BY-SA-4.0", "GPL-2.0-only"], 7: ["CC-BY-4.0"]}


def test_binomial_tail(spark):
    rows = [(n, k) for n in (1, 10, 400, 90_000) for k in (0, 1, 4, 300, 900) if k <= max(1, n * 0.01)]
    found = spark.createDataFrame(rows, "n long, k long").select(
        "n", "k", log_binomial_tail(F.col("n"), F.col("k"), 0.01).alias("tail")).collect()
    for n, k, tail in found:
        logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01)
                + (n - i) * math.log(0.99) for i in range(k + 1)]
        assert tail == pytest.approx(max(logs) + math.log(sum(math.exp(x - max(logs)) for x in logs)), abs=1e-6)


def test_rules_reject_symbols_where_it_is_proven_safe(spark):
    good = "plain words without any of these marks stand here in number {}"
    bad = "### *** $$$ ### with *** some $$$ signs ### in number {}"
    rows = [(i, (bad if i % 5 == 0 else good).format(i), "aa" if i < 4000 else None) for i in range(4100)]
    docs = spark.createDataFrame([*rows, (9001, None, "aa"), (9002, "", "aa")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(4100)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert kept == {i: i % 5 != 0 for i in range(4100)} | {9001: False, 9002: False}


def test_rules_need_few_labels_and_spare_strata_where_symbols_are_good(spark):
    plain = "plain words without any of these marks stand here in number {}"
    signs = "### *** $$$ ### with *** some $$$ signs ### in number {}"
    # Made-up labels: symbols are bad in "aa" and "cc" (too few labels of its own), good in "bb".
    rows = [(i, (signs if i % 5 == 0 else plain).format(i), "aa" if i < 400 else "cc") for i in range(420)]
    rows += [(i, signs.format(i), "bb") for i in range(1000, 1300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    apart = docs.where("lang <> 'cc'")
    labels = spark.createDataFrame([(i, int(i >= 1000 or i % 5 != 0)) for i, *_ in rows], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in judge(apart, labels).collect()} == {
        i: i >= 1000 or i % 5 != 0 for i, _, lang in rows if lang != "cc"}
    alike = docs.where("lang <> 'bb'")
    judged = judge(alike, labels).collect()
    assert {r.doc_id: r.kept for r in judged} == {i: i % 5 != 0 for i in range(420)}
    assert {(r.stratum, r.guarantee) for r in judged} == {("aa", "stratum"), ("cc", "pooled")}
    unlabelled = judge(alike, labels.where("false")).collect()
    assert len(unlabelled) == 420 and all(r.kept and r.guarantee == "pooled" for r in unlabelled)
    assert judge(alike.where("false"), labels).count() == 0


def test_languages(spark):
    english, spanish = "the thing with other words and this", "la nación que para los caminos está"
    docs = spark.createDataFrame([(i, (english if i % 2 else spanish) + f" {i}", "en" if i % 2 else "es", 1)
                                  for i in range(60)], "doc_id long, text string, lang string, score long")
    model = learn_languages(docs)
    mixed = spark.createDataFrame([(1, f"{english} {english} {spanish}"), (2, None), (3, "12 - 34"), (4, spanish)],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in label_languages(mixed, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "und", "und", "es"]
    assert [s.lang for s in found[1].spans] == ["en", "es"]


def test_class_model_counts_and_sums_to_one_sided_scores(spark, docs):
    scored = score_texts(docs, docs.where("doc_id % 3 > 0"), "doc_id").collect()
    assert len(scored) == docs.count()
    assert all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in scored)
    untrained = score_texts(docs, docs.where("false")).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in untrained)
