"""Sentiment jobs: per-post valence and polarity, the saved corpus table, and keyword profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termscope.functions.dates import utc_date
from termscope.operators import linking
from termscope.operators import sentiment as S
from termscope.plans.annotation import Annotator
from termscope.session import work_dir
from termscope.sources.tables import Tables


def _scores(t: Tables, content: DataFrame | None = None) -> DataFrame:
    ann = Annotator(t, content)
    return S.document_sentiment(ann.tokens(), ann.docs, t.sentiment_lexicon)


def document_valence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based lexicon valence of every post."""
    return _scores(Tables(spark, tables_dir)).select("content_index", "n_pos", "n_neg", "valence_sum", "compound")


def document_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lexicon polarity and subjectivity of every post."""
    return _scores(Tables(spark, tables_dir)).select("content_index", "polarity", "subjectivity")


def corpus_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole sentiment job: both methods for every post, written as a Parquet table and read back."""
    out = out_dir or work_dir(spark, "corpus_sentiment")
    _scores(Tables(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def keyword_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment profile of each keyword class over its linked posts."""
    t = Tables(spark, tables_dir)
    pairs = linking.thread_keywords(t.keyword_index, t.link_map)
    return S.keyword_profiles(S.keyword_sums(_scores(t), t.doc_content, pairs))


def keyword_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, active threads and sentiment per keyword and month of fetched_at.

    Figures are summed per (thread, month) first, then spread to the keywords
    reaching each thread, so the post table is never joined to the keyword
    expansion. month is the first day of the month (UTC).
    """
    t = Tables(spark, tables_dir)
    docs = (t.doc_content.where(F.col("trimmed_link_id").isNotNull() & F.col("fetched_at").isNotNull())
            .select("content_index", "trimmed_link_id",
                    F.trunc(utc_date(t.doc_content, "fetched_at"), "month").alias("month")))
    scored = docs.join(_scores(t).select("content_index", "compound"), "content_index")
    per_thread = (scored.groupBy("trimmed_link_id", "month")
                  .agg(F.count(F.lit(1)).alias("_posts"), F.sum("compound").alias("_sum"),
                       F.sum(F.when(F.col("compound") < 0, 1).otherwise(0)).alias("_neg")))
    spread = linking.thread_keywords(t.keyword_index, t.link_map).join(per_thread, "trimmed_link_id")
    return (spread.groupBy("keyword", "month")
            .agg(F.sum("_posts").cast("long").alias("n_posts"),
                 F.count(F.lit(1)).alias("n_threads"),
                 (F.sum("_sum") / F.sum("_posts")).alias("mean_compound"),
                 (F.sum("_neg") / F.sum("_posts")).alias("share_negative")))
