"""Estimates over the class corpus: class frequency, distinct terms, top lists and length quantiles.

Counts of distinct values use HyperLogLog++ sketches (approx_count_distinct),
merged across tasks before and after the shuffle, so no exact distinct set
is ever built. Document lengths are reduced to a per-thread histogram
before they are spread to keywords; the quantiles read off that histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termscope.functions.text import terms
from termscope.operators.linking import thread_keywords
from termscope.operators.scoring import ClassCounts, class_tfidf, top_terms
from termscope.operators.skew import hot_key_join

# Relative standard deviation of the sketches. Class frequencies are at most
# the number of keywords, small enough that the sketch is almost exact;
# distinct-term counts per keyword get the finer sketch (one per keyword).
CLASS_FREQUENCY_RSD = 0.02
DISTINCT_TERMS_RSD = 0.005


def approx_class_frequency(thread_terms: DataFrame, pairs: DataFrame, rsd: float = CLASS_FREQUENCY_RSD,
                           hot: list | None = None) -> DataFrame:
    """token, j_est: estimated number of keyword classes holding each term.

    Per-thread term rows are spread to the keywords of the thread and fed
    straight into one sketch per term, in one shuffle keyed by term.
    """
    spread = hot_key_join(thread_terms.where(F.col("token").isNotNull()), pairs, "trimmed_link_id",
                          spread=["token"], hot=hot)
    return (spread.groupBy("token")
            .agg(F.approx_count_distinct("keyword", rsd).cast("long").alias("j_est")))


def approx_distinct_terms(cc: ClassCounts, rsd: float = DISTINCT_TERMS_RSD) -> DataFrame:
    """keyword, n_distinct_est: estimated distinct terms per class (0 for classes without terms)."""
    return (cc.counts_all.groupBy("keyword")
            .agg(F.approx_count_distinct("token", rsd).cast("long").alias("n_distinct_est")))


def approx_top_terms(cc: ClassCounts, k: int = 50) -> DataFrame:
    """keyword, token, tfidf_est: the k best terms per class.

    The scores are computed in a single pass without saving the score table;
    the estimate is the score itself.
    """
    return top_terms(class_tfidf(cc), k).select("keyword", "token", F.col("tfidf").alias("tfidf_est"))


def length_quantiles(current: DataFrame, content: DataFrame, index: DataFrame, links: DataFrame) -> DataFrame:
    """keyword, n_docs, p50, p90 of the term counts of each class's tokenized documents.

    A quantile q is the length at rank ceil(q * n_docs) from the smallest.
    Lengths are counted per (thread, length), spread to keywords and summed,
    so each keyword holds one row per distinct length; the running count over
    lengths finds the ranks.
    """
    docs = content.where(F.col("trimmed_link_id").isNotNull()).select("content_index", "trimmed_link_id")
    lengths = (current.select("content_index", F.size(terms("clean_tokens")).cast("long").alias("len"))
               .join(docs, "content_index"))
    hist = lengths.groupBy("trimmed_link_id", "len").agg(F.count(F.lit(1)).alias("_c"))
    per_kw = (hist.join(thread_keywords(index, links), "trimmed_link_id")
              .groupBy("keyword", "len").agg(F.sum("_c").cast("long").alias("_c")))
    w = Window.partitionBy("keyword").orderBy("len")
    cum = (per_kw.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy("keyword"))))
    r50 = F.ceil(F.col("_n") * F.lit(0.5))
    r90 = F.ceil(F.col("_n") * F.lit(0.9))
    return (cum.groupBy("keyword")
            .agg(F.first("_n").alias("n_docs"), _first_len_at(r50).alias("p50"), _first_len_at(r90).alias("p90"))
            .select("keyword", F.col("n_docs").cast("long"), F.col("p50").cast("long"), F.col("p90").cast("long")))


def _first_len_at(rank):
    """The smallest length whose running count reaches rank."""
    return F.min(F.when(F.col("_upto") >= rank, F.col("len")))
