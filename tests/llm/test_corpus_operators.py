"""Corpus operators against brute force, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import jobs
from loanlens.llm.benchmark_leaks import benchmark_leaks, lay_tiles
from loanlens.llm.components import connected_components
from loanlens.llm.exact_duplicates import exact_duplicates
from loanlens.llm.language_id import fit_language_model, identify_languages
from loanlens.llm.licence_scan import fit_licence_model, scan_licences
from loanlens.llm.near_duplicates import near_duplicates
from loanlens.llm.preference_chat import format_preferences, render_turn
from loanlens.llm.quality_gam import fit_quality_model, quality_score
from loanlens.llm.repeated_spans import drop_repeated_spans
from loanlens.llm.source_mix import mix_sources
from loanlens.llm.toxic_spans import fit_span_model, tag_toxic_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, run string, digest int, size int, label string"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "One", 5: "a b c d", 6: "É b", 7: "é b", 8: "x" * 50_000}
    for k in range(10, 60):
        near = list(base)
        for _ in range(k % 8):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts[k] = " ".join(near)
    texts[60], texts[61] = texts[10].upper(), " ".join(rng.choice(words) for _ in range(30_000))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "en", "s", "r", 1, 2, "z") for k, t in _texts().items()], SCHEMA)


def test_exact_duplicates(docs):
    texts = _texts()
    for row in exact_duplicates(docs, salts=3).collect():
        same = [k for k, t in texts.items() if _lower(t) == _lower(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256(_lower(texts[row.doc_id]).encode()).hexdigest()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(docs, percent):
    sets = {}
    for k, text in _texts().items():
        words = WORD.findall(_lower(text))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    reach = {k: k for k in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                reach[a] = reach[b] = min(reach[a], reach[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, min_percent=percent).collect()}
    assert got == {k: (len(sets[k]), reach[k], reach[k] == k) for k in sets}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeated_spans(spark):
    passage = "The first part has some seven words. Then a second part, which has more of them. And a third part ends all of this."
    rows = [(1, f"Own start. {passage} Own end."), (2, f"Other start!\n{passage} Other end."), (3, "Of. The. In. Of. The. In."), (4, None), (5, ""), (6, "É" * 9)]
    got = {r.doc_id: r for r in drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[2].text == "Other start!\nOther end." and got[2].removed_sentences == 4
    assert all(got[k].text == t for k, t in rows if k != 2)


def test_repeated_passages_without_punctuation(spark):
    rng = random.Random(9)
    rows, passages = [], {}
    for k in range(0, 120, 2):
        own = [[f"{side}{k}x{n}" for n in range(rng.randint(0, 15))] for side in "abcd"]
        passages[k] = [f"p{k}x{rng.randrange(10**6)}" for _ in range(50)]
        rows += [(k, " ".join(own[0] + passages[k] + own[1])), (k + 1, " ".join(own[2] + passages[k] + own[3]))]
    got = {r.doc_id: r for r in drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    for k, passage in passages.items():
        left = set(got[k + 1].text.split())
        assert got[k].text == texts[k] and len(left & set(passage)) <= 30 and set(texts[k + 1].split()) - set(passage) <= left


def test_repeated_sentences_go_to_their_last_word(spark):
    passage = " ".join(f"w{k}" for k in range(20)) + ". So it, is. "
    rows = [(1, f"One. {passage}Here it ends"), (2, f"Two. {passage}There it goes on")]
    got = {r.doc_id: r for r in drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[2].text, got[2].sentences, got[2].removed_sentences) == ("Two. There it goes on", 5, 3)


def test_benchmark_leaks_in_any_order(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    words = item.split()
    rows = [(1, f"x {item.upper()} y"), (2, " ".join(["x", *words[6:], "y", *words[:6]])), (3, " ".join(words[:5])), (4, None), (5, ""), (6, "nu xi")]
    items = spark.createDataFrame([(7, item), (8, "nu xi"), (9, None), (10, "")], "item_id int, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.tiles, r.coverage) for r in benchmark_leaks(docs, items).collect()} == {(1, 7, 1, 1.0), (2, 7, 2, 1.0), (6, 8, 1, 1.0)}
    assert benchmark_leaks(docs.limit(0), items).count() == benchmark_leaks(docs, items.limit(0)).count() == 0


def test_tiles_do_not_overlap():
    assert sorted(lay_tiles([(0, 0, 10), (8, 20, 9), (30, 2, 5)], 5)) == [(0, 0, 10), (10, 22, 7)]


def test_source_mix_meets_targets(spark):
    rng = random.Random(2)
    sizes = {"a": 300, "b": 300, "c": 30, None: 200}
    rows = [(len(s or "z") * 10_000 + ord((s or "z")[0]) * 500 + k, "w " * rng.randint(1, 30), s) for s, n in sizes.items() for k in range(n)]
    rows += [(1, None, "a"), (2, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix_sources(docs.repartition(7)).join(docs.select("doc_id", "source"), "doc_id").collect())
    total = sum(len((t or "").split()) for _, t, _ in rows)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(total)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert own[0].target <= 3 * own[0].source_size and abs(sum(r.taken for r in own) - own[0].target) <= 15
        assert all(r.taken <= 3 * r.size for r in own)


def test_source_mix_takes_longer_documents_more_often(spark, tmp_path):
    rows = [(2000 * (s == "b") + k, "w " * (4000 if k < 50 else 250), s) for s in "ab" for k in range(850)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = [r for r in jobs.source_mix(spark, str(tmp_path)).collect() if r.doc_id < 2000]
    long, short = (np.mean([r.copies for r in got if r.size == size]) for size in (4000, 250))
    assert long > short + 0.3 and abs(sum(r.taken for r in got) - got[0].target) <= 250


def test_preferences_give_conversations_back(spark):
    schema = "conv_id long, turn int, role string, text string"
    good = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", None), (2, 0, None, "x"), (3, 0, "user", "same"), (None, 0, "user", "lost")]
    bad = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (3, 0, "user", "same"), (4, 0, "assistant", "alone")]
    got = {r.conv_id: r for r in format_preferences(spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)).collect()}
    assert {k: r.shared_turns for k, r in got.items()} == {1: 1, 2: 0, 3: 1, 4: 0}
    for rows, name in ((good, "chosen"), (bad, "rejected")):
        for conv, row in got.items():
            turns = spark.createDataFrame([r for r in rows if r[0] == conv], schema).select("turn", render_turn(F.col("role"), F.col("text")).alias("t")).collect()
            whole = "".join(r.t for r in sorted(turns))
            assert row.prompt + "".join(p.text for p in row[name]) == whole
    assert [p.trained for p in got[1].chosen] == [True, False]


def test_licence_notices(spark):
    rows = [(k, f"Plain words number {k} about rivers and hills.\nMore plain words follow here {k}.") for k in range(60)]
    rows += [(100, "Some text.\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."), (102, None), (103, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = scan_licences(docs, fit_licence_model(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.licence) for r in got} == {(100, 1, "mit"), (101, 0, "apache")}


def _held_out(frame, tiny, label):
    labels = frame.sparkSession.read.parquet(f"{tiny}/labels.parquet")
    rows = frame.join(labels, "doc_id").where(f"held_out and {label} is not null").collect()
    return np.array([r.predicted == r[label] for r in rows]).mean()


def test_models_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert _held_out(jobs.quality(spark, folder), folder, "quality") > 0.95
    assert _held_out(jobs.toxicity(spark, folder), folder, "toxic") > 0.9
    found = jobs.languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_models_take_odd_texts_and_empty_tables(spark):
    rows = [(k, t, ["en", "fr"][k % 2], k % 2) for k, t in enumerate(["the thing is here", "le chat est la", "that one there", "la vie en rose"] * 3)]
    rows += [(50, None, "en", 0), (51, "", None, 1), (52, "123 ... ★", "en", None), (53, "y" * 100_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    for learned in (docs, docs.limit(0)):
        languages = {r.doc_id: r.lang_pred for r in identify_languages(docs, fit_language_model(learned)).collect()}
        assert len(languages) == len(rows) and {languages[k] for k in (50, 51, 52)} == {"und"}
        spans = tag_toxic_spans(docs, fit_span_model(learned, learned, "label")).collect()
        scores = docs.select(quality_score(spark, fit_quality_model(learned, learned, "label"), F.col("text")).alias("score")).collect()
        assert len(spans) == len(scores) == len(rows) and all(0 <= r.score <= 1 for r in [*spans, *scores])
