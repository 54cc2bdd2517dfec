"""Rising terms, scores of one keyword, joins too large to broadcast, and empty tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from termscope.operators import vectors
from termscope.plans import scoring
from termscope.sources.tables import Tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rising_terms(spark, data_root, name):
    folder = os.path.join(data_root, name)
    years = {r.content_index: r.fetched_at.year for r in Tables(spark, folder).doc_content.collect()}
    counts = defaultdict(Counter)
    for r in scoring.class_corpus(spark, folder).collect():
        counts[r.keyword, years[r.content_index]].update((r.clean_tokens or "").split())
    wanted = []
    for (keyword, year), now in counts.items():
        before = counts.get((keyword, year - 1))
        if before and now:
            shares = {t: (n, n / now.total(), before[t] / before.total()) for t, n in now.items()}
            gains = sorted((-round(share - prev, 12), t) for t, (_, share, prev) in shares.items())
            wanted += [(keyword, year, rank, t, *shares[t]) for rank, (gain, t) in enumerate(gains[:50], 1) if gain < 0]
    found = sorted(tuple(r) for r in scoring.keyword_rising_terms(spark, folder).collect())
    assert [r[:5] for r in found] == [r[:5] for r in sorted(wanted)] and found
    assert all(a[5:] == pytest.approx(b[5:]) for a, b in zip(found, sorted(wanted)))


def test_years_without_a_predecessor_are_not_compared(spark):
    current = spark.createDataFrame([(1, "a a b"), (2, "b b b a"), (3, "c"), (4, None)], "content_index long, clean_tokens string")
    content = spark.createDataFrame([(1, 7, 2019), (2, 7, 2020), (3, 7, 2022), (4, 7, 2021)],
                                    "content_index long, trimmed_link_id long, year int")
    pairs = spark.createDataFrame([(7, "k")], "trimmed_link_id long, keyword string")
    found = scoring.scoring.rising_terms(current, content, pairs).collect()
    assert [tuple(r) for r in found] == [("k", 2020, 1, "b", 3, 0.75, pytest.approx(1 / 3))]


def test_scores_of_one_keyword(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    every = scoring.class_tfidf_scores(spark, folder).select("keyword", "token", "tf", "idf", "tfidf").cache()
    names = [r.keyword for r in every.select("keyword").distinct().collect()]
    spaced = [k for k in names if k.endswith(" ")]
    for name in [names[0], *spaced[:1], names[0] + "  ", "no such keyword"]:
        assert spark_rows(scoring.scores_of_keyword(spark, folder, name)) == spark_rows(every.where(F.col("keyword") == name))
    assert scoring.scores_of_keyword(spark, folder, names[0]).count() > 0
    assert scoring.scores_of_keyword(spark, folder, "no such keyword").count() == 0


def test_document_vectors_without_broadcast(spark, monkeypatch):
    pairs = spark.createDataFrame([("k", i) for i in range(200)] + [("m", 3)], "keyword string, content_index long")
    tokens = spark.createDataFrame([(i, f"common w{i % 7} other") for i in range(200)], "content_index long, clean_tokens string")
    scores = spark.createDataFrame([("k", "common", 0.5), ("k", "w3", 0.25), ("m", "common", 2.0), ("m", "w1", 1.0)],
                                   "keyword string, token string, tfidf double")
    wanted = spark_rows(vectors.weighted_doc_vectors(pairs, tokens, scores))
    monkeypatch.setattr(vectors, "bounded_broadcast", lambda df: df)
    assert spark_rows(vectors.weighted_doc_vectors(pairs, tokens, scores)) == wanted
    assert len(wanted) == 201 and ("k", 3, (("common", 0.5), ("w3", 0.25))) in wanted
