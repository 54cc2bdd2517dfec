"""Word vectors trained on the corpus: factors of how often words stand near each other.

Pairs of nearby words are counted in Spark. A pair's weight is its positive
pointwise mutual information, and alternating least squares finds the factors,
block by block, so that neither counts nor vectors need fit on one machine.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termscope.functions.text import terms
from termscope.operators.scoring import global_positions


def nearby_pairs(tokens: DataFrame, window: int = 10) -> DataFrame:
    """word, near and n: how often two lower-case terms stand at most ``window`` terms apart, in both orders."""
    split = tokens.select(F.transform(terms("clean_tokens"), F.lower).alias("words"))
    pairs = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(window)), lambda gap: F.arrays_zip(
        F.slice("words", 1, F.greatest(F.size("words") - gap, F.lit(0))).alias("a"),
        F.slice("words", gap + 1, F.size("words")).alias("b"))))
    counts = split.select(F.inline(pairs).alias("a", "b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    return (counts.where("a <> b").select(F.inline(both).alias("word", "near"), "n")
            .groupBy("word", "near").agg(F.sum("n").alias("n")))


def train_vectors(tokens: DataFrame, min_count: int = 5, size: int = 48, window: int = 10, turns: int = 10) -> DataFrame:
    """word, n and embedding (of length 1) of every lower-case term with at least ``min_count`` occurrences.

    tokens has clean_tokens, a row per document. A word that never stands near
    another frequent word has no vector and is absent.
    """
    counts = (tokens.select(F.explode(terms("clean_tokens")).alias("word")).groupBy(F.lower("word").alias("word"))
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    known = global_positions(counts, [F.desc("n"), F.col("word")]).select("word", "n", F.col("position").cast("int").alias("id"))
    left, right = (known.select(F.col("word").alias(name), F.col("id").alias(f"{name}_id")) for name in ("word", "near"))
    pairs = nearby_pairs(tokens, window).join(left, "word").join(right, "near").select("word_id", "near_id", "n").checkpoint()
    sums = pairs.groupBy("word_id").agg(F.sum("n").alias("all")).checkpoint()
    # Rare neighbours count a little less than by their share, which keeps chance pairs from ranking first.
    smooth = sums.select(F.sum(F.pow("all", F.lit(0.75)))).scalar()
    weight = F.log(F.col("n") * smooth / (F.col("all") * F.pow("near_all", F.lit(0.75))))
    weighted = (pairs.join(sums, "word_id").join(sums.select(F.col("word_id").alias("near_id"), F.col("all").alias("near_all")), "near_id")
                .select("word_id", "near_id", weight.cast("float").alias("weight")).where("weight > 0").checkpoint())
    if weighted.isEmpty():
        return known.select("word", "n", F.array().cast("array<float>").alias("embedding")).limit(0)
    model = ALS(rank=size, maxIter=turns, implicitPrefs=True, regParam=0.1, alpha=4.0, seed=5, userCol="word_id",
                itemCol="near_id", ratingCol="weight").fit(weighted)
    # A word's factors as a word and as a neighbour together: words that rarely meet but share neighbours get alike.
    near = model.itemFactors.select("id", F.col("features").alias("near"))
    factors = model.userFactors.join(near, "id").select("id", F.zip_with("features", "near", lambda a, b: a + b).alias("sum"))
    norm = F.sqrt(F.aggregate("sum", F.lit(0.0), lambda total, x: total + x * x))
    return (known.join(factors, "id").withColumn("norm", norm).where("norm > 0")
            .select("word", "n", F.transform("sum", lambda x: (x / F.col("norm")).cast("float")).alias("embedding")))
