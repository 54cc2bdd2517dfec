"""Parameters of the scoring jobs, global positions at a larger scale, and the size check of broadcasts."""

import math
import os

import pytest

from termscope.plans import annotation, scoring
from termscope.sources.tables import bounded_broadcast


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_positions_have_no_gaps(spark, data_root, tmp_path):
    out = str(tmp_path / "ranked")
    scoring.ranked_scores(spark, os.path.join(data_root, "sf0.1")).write.parquet(out)
    rows = spark.read.parquet(out).toPandas().sort_values("position")
    assert rows.position.tolist() == list(range(1, len(rows) + 1))
    keys = list(zip(-rows.tfidf.round(12), rows.token, rows.keyword))
    assert all(a[0] <= b[0] for a, b in zip(keys, keys[1:]))


def test_band_and_class_count(spark, small):
    wide = scoring.class_tfidf_scores(spark, small, lo=0.0, hi=1.0, K=1000).collect()
    assert len(wide) > scoring.class_tfidf_scores(spark, small).count()
    assert all(abs(r.idf - math.log10(1000 / r.j)) < 1e-9 for r in wide)
    idf = scoring.inverse_class_frequency(spark, small, lo=0.5, hi=0.9)
    k = scoring.class_frequency(spark, small).first().k
    assert all(0.5 * k <= r.j <= 0.9 * k for r in idf.collect())


def test_shared_vocabulary_defaults_to_all_classes(spark, small):
    k = scoring.class_frequency(spark, small).first().k
    assert all(r.n_classes >= k for r in scoring.shared_vocabulary(spark, small).collect())
    some = scoring.shared_vocabulary(spark, small, min_classes=2).collect()
    assert some and all(r.n_classes >= 2 for r in some)


def test_sentences_go_on_after_abbreviations(spark, small):
    plain = annotation.sentence_split(spark, small)
    ending = plain.where("sentence rlike '[a-z]{2}[.]$'").first().sentence[-3:-1]
    joined = annotation.sentence_split(spark, small, abbreviations=[ending])
    assert joined.count() < plain.count()


def test_grown_tables_are_measured_again(spark, tmp_path):
    path = str(tmp_path / "words")
    spark.range(5).write.parquet(path)
    assert "broadcast" in str(bounded_broadcast(spark.read.parquet(path), 200)._jdf.queryExecution().logical()).lower()
    spark.range(500).write.mode("append").parquet(path)
    grown = bounded_broadcast(spark.read.parquet(path), 200)
    assert "broadcast" not in str(grown._jdf.queryExecution().logical().toString()).lower()
