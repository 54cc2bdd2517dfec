"""Repeated passages, manifests and whitening against plain versions of the same rules."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termscope.llm import whitening
from termscope.llm.manifest import fold, manifest, row_digest
from termscope.llm.passages import drop_repeated_passages, merge_runs
from termscope.llm.whitening import fit, fixed_point, whitened_components


def _without_repeats(rows, width):
    """(id, words, words removed, text left) of each (id, text), run by run."""
    split = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, words in split:
        for s in range(len(words) - width + 1):
            if i is not None:
                run = tuple(words[s:s + width])
                first[run] = min(first.get(run, i), i)
    for i, words in split:
        gone = set()
        for s in range(len(words) - width + 1):
            if i is not None and first[tuple(words[s:s + width])] < i:
                gone.update(range(s, s + width))
        yield i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


@pytest.mark.parametrize("width", [1, 2, 7, 50])
def test_repeated_passages(spark, odd_documents, width):
    rng = random.Random(width)
    words = [f"w{k}" for k in range(40)] + ["é", "A", "a", " x", " "]
    passages = [rng.choices(words, k=rng.randint(width, 3 * width)) for _ in range(6)]
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    for i in range(100, 260):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += rng.choice(passages) if rng.random() < 0.5 else rng.choices(words, k=rng.randint(1, 2 * width))
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    rows += [(k, rows[-1][1]) for k in range(300, 340)]  # a large group of copies
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string").repartition(5)
    found = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in drop_repeated_passages(df, width).collect()]
    assert sorted(found, key=str) == sorted(_without_repeats(rows, width), key=str)
    assert drop_repeated_passages(df.limit(0), width).count() == 0


def test_runs_merge_into_maximal_intervals():
    assert merge_runs(np.array([0, 1, 5, 9, 20]), 4) == [(0, 13), (20, 24)]
    assert merge_runs(np.array([], int), 4) == []


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(digests):
    while len(digests) > 1:
        digests = [_sha(*digests[k:k + 2]) for k in range(0, len(digests), 2)]
    return digests[0]


@pytest.mark.parametrize("span", [1, 3, 12])
def test_manifest(spark, span):
    rows = [(k, None if k % 3 == 0 else "ab"[k % 2], f"té {k}") for k in range(150)]
    rows += [(5, "b", "again"), (5, "b", "again"), (None, "a", None), (7, "", ""), (8, "-", "one alone")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, row string").repartition(4)
    digest = row_digest(F.col("doc_id"), F.col("row"))
    found = manifest(df, digest, keep={"wrong": F.sha2(F.lit("changed"), 256)}, span=span)
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).withColumn(
        "misled", fold(F.col("wrong"), F.col("proof"))).collect()

    def leaf(i, text):
        return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)])

    groups = {}
    for i, lang, text in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf(i, text)))
    roots = {lang: _root([d for *_, d in sorted(leaves)]) for lang, leaves in groups.items()}
    root = _root([roots[lang] for lang in sorted(roots, key=lambda x: (x is not None, x or ""))])
    assert sorted(r.leaf for r in found) == sorted(leaf(i, text) for i, _, text in rows)
    assert {r.subroot for r in found} == set(roots.values())
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert all(r.misled != root for r in found)
    assert manifest(df.limit(0), digest).count() == 0


def test_whitening_of_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 40)) * np.linspace(3, 1, 40)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(k, vectors[0].tolist()) for k in range(700, 900)]
    odd = [(900, None), (901, []), (902, [None] + [0.0] * 39), (903, [math.nan] * 40), (904, [math.inf] * 40),
           (905, [1.0, 2.0]), (906, [1e300] * 40)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, x int").repartition(5)
    found = whitened_components(df, 6).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(np.array([v for _, v in rows]) * 64).astype(int) + 1_000_000
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(0)
    values, directions = np.linalg.eigh(np.cov(once.T, bias=True))
    wanted = (x - sums / n) @ directions[:, :-7:-1] / np.sqrt(values[:-7:-1])
    got = found["whitened"].to_numpy().reshape(-1, 6)
    assert len(got) == len(rows) and set(found["n"]) == {n}
    assert np.allclose(got * np.sign((got * wanted).sum(0)), wanted, atol=1e-8)
    assert (found["deviation"].to_numpy()[::6] == ((x * n - sums) ** 2).sum(1)).all()
    assert np.allclose(found["explained"][:6], values[:-7:-1] / values.sum()) and found["identity_error"].max() < 1e-10


def test_whitening_without_enough_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened_components(spark.createDataFrame([], schema)).count() == 0
    assert whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k, 1.0]) for k in range(5)], schema)
    assert whitened_components(line).groupBy("component").count().collect() == [(1, 5)]
    assert len(fit(fixed_point(line)).variances) == 1


def test_whitening_reads_few_vectors_in_one_task(spark, monkeypatch):
    parts, summed = set(), whitening._summed

    def counted(blocks, *rest):
        parts.add(blocks.rdd.getNumPartitions())
        return summed(blocks, *rest)

    monkeypatch.setattr(whitening, "_summed", counted)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = [(k, [float(k), float(k * k % 7), 1.0]) for k in range(50)]
        assert fit(fixed_point(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))).count == 50
    finally:
        spark.conf.set(setting, before)
    assert parts == {1}
