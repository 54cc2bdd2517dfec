"""Class-based TF-IDF: the terms that distinguish each keyword class.

All documents of a keyword form one class. For class c and term t::

    n(c,t)   occurrences of t in the documents of c
    total(c) all occurrences in c, including terms the band removes
    j(t)     classes with n(c,t) > 0
    keep t   iff lo*K < j(t) < hi*K   (strict, compared as decimals)
    tf = n / total      idf = log10(K / j)      tfidf = tf * idf

K is the number of classes, by default the distinct keywords of the class
corpus. Counting is done per thread first (documents of one thread share
their keywords) and only the per-thread counts are expanded to keywords, so a
document in many classes is split into terms once.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termscope.functions.text import rank_key, terms
from termscope.operators.linking import current_tokens, thread_keywords, thread_term_counts
from termscope.operators.skew import hot_key_join, hot_key_values
from termscope.sources.tables import bounded_broadcast

DEFAULT_LO = 0.05
DEFAULT_HI = 0.95
EARLY_HI = 0.80
TOP_K = 50


@dataclass
class ClassCounts:
    """Term counts per class and the class totals, sharing one expansion."""

    counts_all: DataFrame  # keyword, token (null for term-less classes), n

    @property
    def term_counts(self) -> DataFrame:
        return self.counts_all.where(F.col("token").isNotNull()).select("keyword", "token", "n")

    @property
    def totals(self) -> DataFrame:
        return self.counts_all.groupBy("keyword").agg(F.sum("n").cast("long").alias("total"))

    def class_count(self) -> Column:
        """K, the number of classes, as a scalar subquery."""
        return self.totals.select(F.count(F.lit(1))).scalar()

    def materialized(self) -> "ClassCounts":
        """The same counts computed once and saved with checkpoint() in the shared folder.

        Totals, K, class frequencies and scores then read the saved table
        instead of repeating the thread-to-keyword expansion in every
        sub-plan, and a lost executor does not force recomputing it.
        """
        return ClassCounts(self.counts_all.checkpoint())


def class_counts_from_threads(thread_terms: DataFrame, pairs: DataFrame, hot: list | None = None) -> ClassCounts:
    """Expand per-thread term counts to the keywords reaching each thread.

    hot lists the threads to spread over several tasks; by default they are
    counted on thread_terms.
    """
    expanded = hot_key_join(thread_terms, pairs, "trimmed_link_id", spread=["token"], hot=hot)
    counts_all = (expanded.groupBy("keyword", "token")
                  .agg(F.sum("n").cast("long").alias("n")))
    return ClassCounts(counts_all)


def class_counts(index: DataFrame, links: DataFrame, content: DataFrame, tokens: DataFrame) -> ClassCounts:
    """Class term counts from the raw tables; only current token rows count."""
    thread_terms = thread_term_counts(current_tokens(tokens), content)
    return class_counts_from_threads(thread_terms, thread_keywords(index, links), hot_threads(content))


def class_counts_from_strings(index: DataFrame, links: DataFrame, content: DataFrame,
                              token_strings: DataFrame) -> ClassCounts:
    """Class term counts when every document has exactly one token string (content_index, clean_tokens)."""
    thread_terms = thread_term_counts(token_strings.select("content_index", "clean_tokens"), content)
    return class_counts_from_threads(thread_terms, thread_keywords(index, links), hot_threads(content))


def hot_threads(content: DataFrame) -> list:
    """Threads holding a large share of the documents; their term rows are equally skewed."""
    return hot_key_values(content.select("trimmed_link_id"), "trimmed_link_id")


def class_frequency(term_counts: DataFrame) -> DataFrame:
    """j per term: the classes holding it."""
    return term_counts.groupBy("token").agg(F.count(F.lit(1)).alias("j"))


def in_band(j: Column, k: Column, lo: float, hi: float) -> Column:
    """lo*K < j < hi*K with both bounds strict and exact in decimal arithmetic."""
    lo_d = F.lit(Decimal(str(lo)))
    hi_d = F.lit(Decimal(str(hi)))
    kd = k.cast("decimal(20,0)")
    jd = j.cast("decimal(20,0)")
    return (jd > lo_d * kd) & (jd < hi_d * kd)


def inverse_class_frequency(freq: DataFrame, k: Column, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI) -> DataFrame:
    """Terms inside the band with idf = log10(K / j)."""
    return (freq.where(in_band(F.col("j"), k, lo, hi))
            .select("token", "j", F.log10(k.cast("double") / F.col("j")).alias("idf")))


def term_frequency(term_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """keyword, token, n, total, tf = n / total (no band).

    Totals hold one row per keyword and are broadcast after a check of their
    size, which leaves the counts where they are.
    """
    return (term_counts.join(bounded_broadcast(totals), "keyword")
            .select("keyword", "token", "n", "total", (F.col("n") / F.col("total")).alias("tf")))


def class_tfidf(cc: ClassCounts, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI,
                k: int | None = None) -> DataFrame:
    """Scores: one row per kept (keyword, token) with n, total, j, tf, idf, tfidf."""
    kcol = F.lit(k).cast("long") if k is not None else cc.class_count()
    idf = inverse_class_frequency(class_frequency(cc.term_counts), kcol, lo, hi)
    tf = term_frequency(cc.term_counts, cc.totals)
    return (tf.join(idf, "token")
            .select("keyword", "token", "n", "total", "j", "tf", "idf",
                    (F.col("tf") * F.col("idf")).alias("tfidf")))


def rank_order(score: str = "tfidf", term: str = "token") -> list[Column]:
    return [rank_key(score).desc(), F.col(term).asc()]


def top_terms(scores: DataFrame, k: int = TOP_K, score: str = "tfidf", term: str = "token",
              group: str = "keyword") -> DataFrame:
    """Ranks 1..k per class; ties never extend the list.

    row_number with a constant limit is planned as a group limit that keeps at
    most k rows per class on the map side, before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*rank_order(score, term))
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def ranked_scores(scores: DataFrame) -> DataFrame:
    """All scores in one global order with 1-based positions.

    A global order needs one range-partitioned sort; the position is the sum
    of the sizes of earlier range partitions plus the row's offset inside its
    own partition, computed without moving all rows to one task.
    """
    ordered = scores.select("keyword", "token", "tfidf", rank_key("tfidf").alias("_rk"))
    return global_positions(ordered, [F.col("_rk").desc(), F.col("token").asc(), F.col("keyword").asc()]) \
        .select("position", "keyword", "token", "tfidf")


def global_positions(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add a 1-based position in the given total order, computed in parallel.

    The sorted rows are saved once with their partition and place in it, so that
    partition sizes (one small row each) and places come from the same sort.
    """
    placed = df.sort(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    position = F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("position", position.cast("long")).drop("_part", "_place", "_offset"))


def top_lists(scores: DataFrame, k: int) -> DataFrame:
    """Per class an array of up to k (token, tfidf) structs in rank order."""
    top = top_terms(scores, k)
    return (top.groupBy("keyword")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "token", "tfidf"))).alias("_l"))
            .select("keyword",
                    F.transform("_l", lambda s: F.struct(s["token"].alias("token"),
                                                         s["tfidf"].alias("tfidf"))).alias("terms"),
                    F.size("_l").cast("int").alias("n_terms")))


def rising_terms(current: DataFrame, content: DataFrame, pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """keyword, year, rank, token, n, share and prev_share: the k terms whose share of a class grew most in a year.

    content has content_index, trimmed_link_id and year; pairs are the threads'
    keywords. A year is compared only with the one directly before, and only if the
    class has terms in both. Terms are counted per thread and year, and these
    counts are spread to the keywords.
    """
    dated = content.where(F.col("trimmed_link_id").isNotNull() & F.col("year").isNotNull())
    per_thread = (current.select("content_index", F.explode(terms("clean_tokens")).alias("token"))
                  .join(dated.select("content_index", "trimmed_link_id", "year"), "content_index")
                  .groupBy("trimmed_link_id", "year", "token").agg(F.count(F.lit(1)).alias("n")))
    counts = (hot_key_join(per_thread, pairs, "trimmed_link_id", spread=["token"], hot=hot_threads(content))
              .groupBy("keyword", "year", "token").agg(F.sum("n").cast("long").alias("n")).checkpoint())
    totals = counts.groupBy("keyword", "year").agg(F.sum("n").alias("total"))
    earlier = totals.select("keyword", (F.col("year") + 1).alias("year"), F.col("total").alias("prev_total"))
    years = bounded_broadcast(totals.join(earlier, ["keyword", "year"]))
    before = counts.select("keyword", (F.col("year") + 1).alias("year"), "token", F.col("n").alias("prev_n"))
    shares = (counts.join(before, ["keyword", "year", "token"], "left").join(years, ["keyword", "year"])
              .withColumn("share", F.col("n") / F.col("total"))
              .withColumn("prev_share", F.coalesce(F.col("prev_n") / F.col("prev_total"), F.lit(0.0)))
              .withColumn("gain", rank_key(F.col("share") - F.col("prev_share"))).where("gain > 0"))
    best = Window.partitionBy("keyword", "year").orderBy(F.desc("gain"), "token")
    return (shares.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select("keyword", "year", "rank", "token", "n", "share", "prev_share"))
