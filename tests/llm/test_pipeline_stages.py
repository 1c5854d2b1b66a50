"""The corpus pipeline's filters on documents with missing and repeated ids."""

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def texts():
    """Invented texts; every fourth holds made-up insults, every fourth is shouted symbols."""
    draw = np.random.default_rng(4)
    found = []
    for i in range(240):
        words = ["".join(draw.choice(list("abcdefghij"), 5)) for _ in range(60)]
        if i % 4 == 1:
            words[5:5] = ["grumblefool", "snarkwit", "dimblot"]
        found.append(" ".join(w.upper() + "###" for w in words) if i % 4 == 2 else " ".join(words))
    return found


@pytest.fixture
def tables(spark, texts, scratch):
    spark.createDataFrame([(i, int(i % 4 != 2), int(i % 4 == 1)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_filters_judge_documents_without_id(spark, texts, tables):
    rows = [(i if i < 220 else None, t) for i, t in enumerate(texts)]
    docs = _docs(spark, [*rows, rows[0], (None, None)])
    toxic = corpus_pipeline.drop_toxic(spark, docs, tables)
    poor = corpus_pipeline.drop_low_quality(spark, docs, tables)
    assert toxic.columns == poor.columns == docs.columns
    assert sorted(r["text"] for r in toxic.where("text is not null").collect()) == sorted([texts[0]] + [t for i, t in enumerate(texts) if i % 4 != 1])
    assert sorted(r["text"] for r in poor.where("text is not null").collect()) == sorted([texts[0]] + [t for i, t in enumerate(texts) if i % 4 != 2])


def test_one_document_of_each_group_stays(spark, texts, tables):
    a, b, c, d = texts[0], texts[3], texts[4], texts[7]
    docs = _docs(spark, [(1, a), (1, a), (2, a), (None, a), (None, a), (None, b), (None, b), (5, c), (6, d), (6, d), (7, None), (8, "")])
    got = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert got.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got.where("text is not null").collect()) == sorted([(1, a), (0, b), (5, c), (6, d)])
    assert [r["doc_id"] for r in got.where("text is null").collect()] == [7]


def test_no_documents(spark, tables):
    none = _docs(spark, [])
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_low_quality, corpus_pipeline.drop_near_duplicates):
        assert stage(spark, none, tables).count() == 0
