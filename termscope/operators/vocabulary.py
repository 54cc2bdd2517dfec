"""Compare the per-keyword top lists: overlap, union, shared terms, similarity, label numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termscope.operators.scoring import global_positions


def list_overlap(top: DataFrame) -> DataFrame:
    """Per token: the number of keyword lists holding it."""
    return top.groupBy("token").agg(F.count_distinct("keyword").alias("n_classes"))


def union_vocabulary(top: DataFrame) -> DataFrame:
    return top.select("token").distinct()


def shared_vocabulary(overlap: DataFrame, min_classes: Column | int) -> DataFrame:
    m = F.lit(min_classes) if isinstance(min_classes, int) else min_classes
    return overlap.where(F.col("n_classes") >= m).select("token", "n_classes")


def vocabulary_flags(overlap: DataFrame, min_classes: Column | int) -> DataFrame:
    m = F.lit(min_classes) if isinstance(min_classes, int) else min_classes
    return overlap.select("token", "n_classes", (F.col("n_classes") >= m).alias("shared"))


def set_pairs(sets: DataFrame, set_col: str, weight_col: str) -> DataFrame:
    """Weighted counts of unordered pairs (a < b) of members of sorted sets.

    Identical sets are merged first, so pairs are emitted once per distinct
    set rather than once per row; a set is bounded by the number of keywords.
    """
    merged = sets.groupBy(set_col).agg(F.sum(weight_col).alias("_w"))
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(set_col) - 2, F.lit(-1))),
        lambda i: F.transform(F.slice(set_col, i + 2, F.size(set_col)),
                              lambda b: F.struct(F.element_at(set_col, i + 1).alias("a"), b.alias("b")))))
    return (merged.where(F.size(set_col) >= 2)
            .select(F.explode(pairs).alias("_p"), "_w")
            .groupBy(F.col("_p.a").alias("keyword_a"), F.col("_p.b").alias("keyword_b"))
            .agg(F.sum("_w").cast("long").alias("n_shared")))


def list_jaccard(top: DataFrame) -> DataFrame:
    """Pairs of keywords whose lists share a token, with n_shared and Jaccard.

    Each token carries the sorted set of keywords whose list holds it; pairs
    come from those sets (see set_pairs), never from joining lists row by row.
    """
    t = top.select("keyword", "token").distinct()
    sizes = t.groupBy("keyword").agg(F.count(F.lit(1)).alias("_size"))
    sets = (t.groupBy("token").agg(F.sort_array(F.collect_list("keyword")).alias("_ks"))
            .select("_ks", F.lit(1).alias("_one")))
    shared = set_pairs(sets, "_ks", "_one")
    sa = sizes.select(F.col("keyword").alias("keyword_a"), F.col("_size").alias("_na"))
    sb = sizes.select(F.col("keyword").alias("keyword_b"), F.col("_size").alias("_nb"))
    return (shared.join(sa, "keyword_a").join(sb, "keyword_b")
            .select("keyword_a", "keyword_b", "n_shared",
                    (F.col("n_shared") / (F.col("_na") + F.col("_nb") - F.col("n_shared"))).alias("jaccard")))


def label_index(values: DataFrame, col: str) -> DataFrame:
    """Number the distinct values of col densely from 0 in code-point order.

    Values are sorted over range partitions, so that no single task sees them
    all, and numbered by position.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    return global_positions(distinct, [F.col(col)]).select(col, (F.col("position") - 1).alias("idx"))
