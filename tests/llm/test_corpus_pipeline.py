"""Stages of the corpus pipeline on rows with missing and repeated ids, made up for the test."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_mix_keeps_rows_with_missing_and_repeated_ids(spark):
    rows = [(None, "a b c", "en", "s"), (None, "d e f", "en", "s"), (1, "g h i", "en", "s"), (1, "g h i", "en", "s"), (2, "j k l", "en", "s")]
    got = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert got.columns == ["doc_id", "text", "lang", "source", "copies", "taken_words"]
    clashing = spark.createDataFrame([(*r, "z", "z") for r in rows], SCHEMA + ", copies string, taken_words string")
    assert Counter(corpus_pipeline.mix_to_weights(spark, clashing, "").collect()) == Counter(got.collect())
    found = got.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    assert {(r.copies, r.taken_words) for r in found} == {(1, 3)}


def test_one_row_of_each_text_stays_whatever_its_id(spark, tmp_path):
    one, two, three, leak = (" ".join(f"{c}{k}" for k in range(40)) for c in "abcd")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (2, two + " end"), (2, three), (3, leak), (3, "short text"), (None, leak + " more")]
    spark.createDataFrame([(7, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in rows], SCHEMA)
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert Counter(r.text for r in exact.collect()) == Counter({t for _, t in rows})
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert sorted(r.text[0] for r in near.collect()) == ["a", "b", "c", "d", "s"]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, near, str(tmp_path))
    assert sorted(r.text[0] for r in clean.collect()) == ["a", "b", "c", "s"]
