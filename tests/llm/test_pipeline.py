"""Every stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
VOWELS = {"en": "thwngsk", "es": "ñáórllc"}


def text(rng, lang="en", words=60):
    """Made-up words whose letters tell the language."""
    return " ".join("".join(rng.choices(VOWELS[lang] + "aeio", k=rng.randrange(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(11)
    return [(k, text(rng, lang), lang, f"s{k % 12}", None) for k in range(240) for lang in [("en", "es")[k % 2]]]


def run(spark, stage, rows, data_dir=""):
    docs = spark.createDataFrame(rows, DOCS)
    out = STAGES[stage](spark, docs, data_dir)
    if stage != "mixture":
        assert out.columns == docs.columns
    return out.collect()


def test_language_stage_drops_texts_without_language(spark, documents):
    odd = [(900, None, None, "s1", None), (901, "", None, "s1", 0), (902, "12 34 !", "en", "s1", 7)]
    assert {r.doc_id for r in run(spark, "language", documents + odd)} == {r[0] for r in documents}


def test_line_stage_cleans_texts_and_keeps_documents(spark, documents):
    rows = [(k, f"{t}\nSubscribe to our letter", lang, s, None) for k, t, lang, s, _ in documents] + [(900, "Subscribe to our letter", "en", "s1", 23)]
    got = {r.doc_id: r for r in run(spark, "boilerplate lines", rows)}
    assert got.keys() == {r[0] for r in documents} and got[0].text == rows[0][1]
    assert all(got[k].text == t and got[k].n_chars == len(t) for k, t, *_ in documents[1:])


def test_near_duplicate_stage_keeps_one_of_each_group(spark, documents):
    copies = [(500 + k, t + " end", lang, s, None) for k, t, lang, s, _ in documents[:30]] + [documents[5], (None, "no id", "en", "s1", None)]
    got = sorted(str(r.doc_id) for r in run(spark, "near duplicates", documents + copies))
    assert got == sorted([*[str(r[0]) for r in documents], "None"])


def test_benchmark_stage_drops_documents_with_items(spark, documents, tmp_path):
    item = text(random.Random(5), words=15)
    spark.createDataFrame([(1, item), (2, "a"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaked = [(900, f"Before. {item.upper()}, after", "en", "s1", None)]
    assert {r.doc_id for r in run(spark, "benchmark", documents + leaked, str(tmp_path))} == {r[0] for r in documents}


def test_mixture_stage_repeats_whole_documents(spark, documents):
    whole = {r[0]: r[1] for r in documents}
    got = run(spark, "mixture", documents)
    assert 0.7 < len(got) / len(documents) < 1.3 and all(whole[r.doc_id] == r.text for r in got)
