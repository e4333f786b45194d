"""Fill-in-the-middle texts, source divergence and toxicity against SQL and direct computations."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.llm import corpus_sql, divergence, fill_in_middle, queries, toxicity

DOCS = "doc_id long, text string, lang string, source string, p string"
ODD = [None, "", " ", "\n", "<P>", "a<M>b", "é", "日本語 テキスト", "𝄞𝄞𝄞", "x" * 50_000, "Ünï " * 9000]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """A folder with made-up documents: odd texts, repeated rows, rare and frequent words."""
    rng, rows = random.Random(6), []
    vocabulary = [rng.choice(["", "É", "longerthaneight", "longerthaneightletters"]) + "".join(rng.choices("abcABCñ", k=rng.randrange(1, 5))) for _ in range(60)]
    for k in range(900):
        text = rng.choice([" ", "\n", "-7_"]).join(rng.choices(vocabulary, k=rng.randrange(60)))
        rows.append((k, text, rng.choice(["en", "fr"]), rng.choice(["a", "a", "a", "b", "C", None]), "x"))
    rows += [(1000 + k, text, rng.choice(["en", None]), "a", "x") for k, text in enumerate(ODD * 3)]
    rows += [(2000, "unknown words only", "de", s, "x") for s in ("a", "b")]
    folder = str(tmp_path_factory.mktemp("made-up"))
    spark.createDataFrame(rows, DOCS).coalesce(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("query, sql", [(queries.fill_in_middle_texts, corpus_sql.FILL_IN_MIDDLE_SQL),
                                        (queries.source_divergence, corpus_sql.SOURCE_DIVERGENCE_SQL)])
def test_queries_against_sql(spark, made_up, query, sql):
    con = duckdb.connect()
    con.sql(f"create view documents as from '{made_up}/documents.parquet/*.parquet'")
    assert Counter(map(tuple, query(spark, made_up).collect())) == Counter(con.sql(sql).fetchall())


def test_several_blocks_of_terms_give_the_same_distances(spark, made_up, monkeypatch):
    want = Counter(map(tuple, queries.source_divergence(spark, made_up).collect()))
    monkeypatch.setattr(divergence, "CELLS", 40)
    assert Counter(map(tuple, queries.source_divergence(spark, made_up).collect())) == want


def test_sorted_words_against_sorting():
    rng = random.Random(1)
    words = [bytes(rng.choices(b"ab", k=rng.choice([1, 7, 8, 9, 16, 17]))) for _ in range(3000)]
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    length = np.array([len(w) for w in words])
    start = np.cumsum(np.append(0, length[:-1] + 1))
    first: dict = {}
    for k, w in enumerate(sorted(words)):
        first.setdefault(w, k)
    assert divergence.sorted_words(data, start, length).tolist() == [first[w] for w in words]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert divergence.source_divergence(empty).count() == 0
    assert fill_in_middle.fill_in_middle(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.with_toxicity(empty, toxicity.train(empty, labels)).count() == 0


def test_ranks_against_counting():
    values = np.random.default_rng(3).integers(0, 5, 1000).astype(np.uint8)
    matrix = fill_in_middle.WaveletMatrix(values)
    places = np.arange(1001)
    for value in range(5):
        assert (matrix.rank(value, places) == np.append(0, np.cumsum(values == value))).all()


@pytest.mark.parametrize("unit, parts", [("words", r"\S+\s*|^\s+"), ("lines", r"[^\n]*\n|[^\n]+$")])
def test_cuts_between_words_and_lines(spark, unit, parts):
    rng = random.Random(9)
    texts = ["".join(rng.choice(["é", "b", " ", "\n", "日"]) for _ in range(rng.randrange(40))) for _ in range(300)]
    rows = spark.createDataFrame([(k, t, "", "", "") for k, t in enumerate(texts)], DOCS)
    for r in fill_in_middle.fill_in_middle(rows, changed=100, unit=unit).select("doc_id", "text", "fim.*").collect():
        if r.form == "plain":
            assert r.text == ""
            continue
        ends = {0, len(r.text), *[m.end() for m in re.finditer(parts, r.text)]}
        assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= ends
        begins = re.findall(r"\S+" if unit == "words" else r"[^\n]*\n|[^\n]+$", r.text)
        assert r.units == len(begins)


def test_toxicity_of_held_out_texts(spark):
    # Insults and texts are made up for the test.
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows, labels = [], []
    for k in range(1500):
        text, toxic = rng.choices(plain, k=rng.choice([5, 80, 900])), rng.random() < 0.2
        if toxic:
            text[::len(text) // 3] = [f"scoundrel{rng.choice(plain)[:2]}" for _ in text[::len(text) // 3]]
        rows.append((k, " ".join(text), "", "", ""))
        labels.append((k, int(toxic)))
    docs, known = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels + [(3, None), (None, 1)], "doc_id long, toxic int")
    machine = toxicity.train(docs, known.where("doc_id % 5 != 0 or doc_id is null"))
    odd = spark.createDataFrame([(2000 + k, t, "", "", "") for k, t in enumerate(ODD)], DOCS)
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs.where("doc_id % 5 = 0").unionByName(odd), machine).collect()}
    held = [(k, toxic) for k, toxic in labels if k % 5 == 0]
    assert sum((got[k] >= 0.5) == toxic for k, toxic in held) / len(held) > 0.97
    assert all(0 <= s < 0.5 for k, s in got.items() if k >= 2000)
    with pytest.raises(ValueError):
        toxicity.with_toxicity(docs, machine, "P")
    only = toxicity.train(docs, known.where("toxic = 1"))
    assert toxicity.with_toxicity(docs, only).where("toxicity < 0.99").isEmpty()


def test_terms_that_count_only_together():
    # Two harmless words are a sign when exactly one of them is there; no sum of weights can tell.
    rng = random.Random(2)

    def sample(n):
        texts, toxic = [], []
        for _ in range(n):
            one, other = rng.random() < 0.5, rng.random() < 0.5
            text = [f"w{rng.randrange(60):02}abcd".translate(str.maketrans("0123456789", "qrstuvwxyz")) for _ in range(12)]
            texts.append(" ".join([*text, *["vermin"] * one, *["newcomers"] * other]))
            toxic.append(one != other)
        return texts, np.array(toxic, float)

    texts, toxic = sample(2500)
    score = toxicity.Machine().fit([toxicity.terms(t) for t in texts], toxic, np.ones(len(toxic))).scorer()
    texts, toxic = sample(400)
    assert np.mean([(score(t) >= 0.5) == y for t, y in zip(texts, toxic)]) > 0.8
