"""Word pairs that a corpus uses as one term, found by how much more often they meet than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termscope.operators.annotate import phrase_table
from termscope.operators.skew import hot_key_join
from termscope.sources.tables import bounded_broadcast

# A log-likelihood ratio over 10.83 has a chance below 0.1 % for words that are independent.
MIN_STRENGTH = 10.83


def adjacent_pairs(clean: DataFrame) -> DataFrame:
    """left_word, right_word, n and n_docs of all clean tokens that stand side by side in a sentence."""
    w = Window.partitionBy("content_index", "sentence_id").orderBy("token_pos")
    pairs = (clean.select("content_index", F.lower("normal").alias("left_word"),
                          F.lead(F.lower("normal")).over(w).alias("right_word"),
                          (F.lead("token_pos").over(w) - F.col("token_pos")).alias("distance"))
             .where("distance = 1"))
    return (pairs.groupBy("content_index", "left_word", "right_word").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("left_word", "right_word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_docs")))


def _with_total(pairs: DataFrame, word: str, name: str) -> DataFrame:
    """Pairs with the occurrences of all pairs that have the same word on this side. Very common words are split."""
    totals = pairs.groupBy(word).agg(F.sum("n").alias(name))
    small = bounded_broadcast(totals)
    if small is not totals:
        return pairs.join(small, word)
    other = "right_word" if word == "left_word" else "left_word"
    return hot_key_join(pairs, totals, word, spread=[other])


def log_likelihood(n: Column, a: Column, b: Column, total: Column) -> Column:
    """Dunning's log-likelihood ratio of n joint occurrences, given a on the left, b on the right and all pairs."""
    n, a, b, total = (c.cast("double") for c in (n, a, b, total))
    cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b),
             (total - a - b + n, (total - a) * (total - b))]
    parts = [F.when(seen > 0, seen * F.log(seen * total / expected)).otherwise(0.0) for seen, expected in cells]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])


def corpus_phrases(clean: DataFrame, entity_phrases: DataFrame, min_strength: float = MIN_STRENGTH) -> DataFrame:
    """left_word, right_word, n, n_docs, strength and known of pairs that meet more often than by chance.

    known tells whether the phrase dictionary has the pair already.
    """
    pairs = adjacent_pairs(clean).checkpoint()
    counted = (_with_total(_with_total(pairs, "left_word", "a"), "right_word", "b")
               .withColumn("total", pairs.select(F.sum("n")).scalar()))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "a", "b", "total")}  # products may exceed a long
    strong = (counted.where(exact["n"] * exact["total"] > exact["a"] * exact["b"])
              .withColumn("strength", log_likelihood(*(F.col(c) for c in ("n", "a", "b", "total"))))
              .where(F.col("strength") >= min_strength))
    known = phrase_table(entity_phrases).where("n = 2").select(F.col("key").alias("_phrase"), F.lit(True).alias("_known"))
    return (strong.withColumn("_phrase", F.concat_ws(" ", "left_word", "right_word"))
            .join(bounded_broadcast(known), "_phrase", "left")
            .select("left_word", "right_word", "n", "n_docs", "strength", F.coalesce("_known", F.lit(False)).alias("known")))
