"""Trained models and keyword identification: held-out accuracy and small made-up cases.

The short texts below are made up for the tests. Held-out checks train on
part of the documents of the generated tables and score the rest.
"""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termscope.models import spelling, word_vectors
from termscope.models.themes import group_posts
from termscope.operators import annotate as A
from termscope.operators.identify import identify_keywords
from termscope.operators.linking import current_tokens
from termscope.plans.annotation import Annotator
from termscope.sources.tables import Tables, vocabulary


def held_out(df):
    fold = F.pmod(F.xxhash64("content_index"), F.lit(5))
    return df.where(fold != 0), df.where(fold == 0)


def test_word_vectors_relate_words_that_never_meet(spark):
    """Posts are made up of runs of words on one subject; the first two words of each subject never share a post."""
    rng = random.Random(4)
    subjects = [[f"w{s}x{k}" for k in range(8)] for s in range(30)]
    rows = []
    for i in range(1500):
        words = []
        for subject in rng.sample(subjects, 3):
            words += rng.choices([w for k, w in enumerate(subject) if k != i % 2], k=12)
        rows.append((i, " ".join(words).upper() if i % 5 == 0 else " ".join(words)))
    tokens = spark.createDataFrame([*rows, (-1, None), (-2, "  "), (-3, "rare")], "content_index long, clean_tokens string")
    vectors = {r.word: np.array(r.embedding) for r in word_vectors.train_vectors(tokens).collect()}
    assert set(vectors) == {w for subject in subjects for w in subject}
    assert all(abs(np.linalg.norm(v) - 1) < 1e-5 for v in vectors.values())
    above = []
    for subject in subjects:
        likeness = {w: float(vectors[subject[0]] @ v) for w, v in vectors.items()}
        above.append(np.mean([likeness[subject[1]] > x for w, x in likeness.items() if w not in subject]))
    assert np.mean(above) > 0.95
    assert word_vectors.train_vectors(tokens.limit(0)).count() == 0


def _check_themes(found, vectors, themes):
    """Themes are settled, none is empty, and similarity is the cosine to the sum of the theme's vectors."""
    sums = np.zeros((themes, len(next(iter(vectors.values())))))
    for r in found:
        sums[r.theme] += vectors[r.content_index]
    assert {r.theme for r in found} == set(range(themes))
    sums /= np.linalg.norm(sums, axis=1, keepdims=True)
    likeness = {r.content_index: sums @ vectors[r.content_index] for r in found}
    assert all(abs(likeness[r.content_index][r.theme] - r.similarity) < 1e-9 for r in found)
    assert sum(likeness[r.content_index].max() > r.similarity + 1e-6 for r in found) <= math.ceil(0.01 * len(found))


def test_themes_of_few_distinct_vectors(spark):
    rows = [(k, [[1.0, 0.0], [0.0, 1.0], [0.6, 0.8]][k % 3]) for k in range(40)]
    df = spark.createDataFrame(rows, "content_index long, vector array<double>")
    _check_themes(group_posts(df, 20).collect(), {k: np.array(v) for k, v in rows}, 3)
    assert group_posts(df.limit(0), 20).count() == 0


def test_spell_model_restores_held_out_corruptions(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    toks = Annotator(t).tokens()
    vocab = vocabulary(t.spell_vocab).select(F.col("word").alias("_w"), F.lit(True).alias("_k"))
    known = toks.join(F.broadcast(vocab), F.col("token") == F.col("_w"), "left")
    pick = (F.coalesce("_k", F.lit(False)) & (F.length("token") >= 5)
            & (F.pmod(F.xxhash64("content_index", "sentence_id", "token_pos"), F.lit(7)) == 0))
    corrupt = F.concat(F.expr("substring(token, 1, int(pmod(xxhash64(token_pos), length(token) - 2)) + 1)"),
                       F.expr("substring(token, int(pmod(xxhash64(token_pos), length(token) - 2)) + 3)"))
    data = (known.withColumn("truth", F.col("token")).withColumn("_pick", pick)
            .withColumn("token", F.when(F.col("_pick"), corrupt).otherwise(F.col("token"))).cache())
    cols = ["content_index", "sentence_id", "token_pos", "begin_pos", "end_pos", "token"]
    fixed = spelling.correct(data.select(*cols), t.spell_vocab, t.word_bigrams).join(
        data.select("content_index", "sentence_id", "token_pos", "truth", "_pick"),
        ["content_index", "sentence_id", "token_pos"])
    r = fixed.agg(F.avg(F.when(F.col("_pick"), (F.col("checked") == F.col("truth")).cast("double"))).alias("restore"),
                  F.avg(F.when(~F.col("_pick"), (F.col("checked") != F.col("truth")).cast("double")))
                  .alias("changed")).first()
    assert r.restore >= 0.85 and r.changed <= 0.02


def test_spell_model_uses_context(spark):
    vocab = spark.createDataFrame([("breast", 20), ("beast", 20), ("cancer", 50), ("wild", 20)], "word string, n long")
    bigrams = spark.createDataFrame([("breast", "cancer", 30), ("wild", "beast", 12)],
                                    "left_word string, right_word string, n long")
    docs = spark.createDataFrame([(1, "Breast cancer. The wild beast."), (2, "Beast cancer screening."),
                                  (3, "A wild breast appeared.")], "content_index long, text string")
    # 'bxeast' is one edit from both 'beast' and 'breast'; the neighbours decide.
    typo = F.when(F.lower("token").isin("beast", "breast"), F.concat(F.substring("token", 1, 1), F.lit("xeast")))
    toks = A.tokenize(A.sentences(docs)).withColumn("token", F.coalesce(typo, F.col("token")))
    got = {(r.content_index, r.token_pos): r.checked for r in spelling.correct(toks, vocab, bigrams).collect()}
    assert got[(2, 0)] == "Breast"   # 'cancer' follows
    assert got[(3, 2)] == "beast"    # 'wild' precedes


def test_identify_keywords_brute_force(spark):
    current = spark.createDataFrame([(1, "liver Cancer spread to liver cancer"), (2, "lung"), (3, None),
                                     (4, "small cell lung cancer")], "content_index long, clean_tokens string")
    index = spark.createDataFrame([(10, "Liver  Cancer"), (11, "lung cancer"), (12, "lung"), (13, None)],
                                  "link_id long, keyword string")
    membership = spark.createDataFrame([("liver cancer", 1), ("lung", 4)], "keyword string, content_index long")
    got = sorted(tuple(r) for r in identify_keywords(current, index, membership).collect())
    assert got == [(1, "liver cancer", 2, True), (2, "lung", 1, False),
                   (4, "lung", 1, True), (4, "lung cancer", 1, False)]
