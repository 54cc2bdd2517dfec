"""Entity mentions per keyword class: counts, most mentioned texts, and class TF-IDF over entities.

Chunks are counted per thread first; the (thread, keyword) pairs then spread
those counts to keywords, as with terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from termscope.functions.text import squash_ws
from termscope.operators.linking import thread_keywords
from termscope.operators.scoring import ClassCounts, class_counts_from_threads, class_tfidf, hot_threads, top_terms
from termscope.operators.skew import hot_key_join

TOP_ENTITIES = 10


def _threaded(chunks: DataFrame, content: DataFrame) -> DataFrame:
    docs = content.where(F.col("trimmed_link_id").isNotNull()).select("content_index", "trimmed_link_id")
    return chunks.join(docs, "content_index")


def keyword_entity_counts(chunks: DataFrame, index: DataFrame, links: DataFrame, content: DataFrame) -> DataFrame:
    """keyword, entity, n_chunks, n_docs over the chunks of each keyword's member documents."""
    per_doc = (_threaded(chunks, content).groupBy("trimmed_link_id", "content_index", "entity")
               .agg(F.count(F.lit(1)).alias("_n")))
    per_thread = (per_doc.groupBy("trimmed_link_id", "entity")
                  .agg(F.sum("_n").alias("_chunks"), F.count(F.lit(1)).alias("_docs")))
    spread = thread_keywords(index, links).join(per_thread, "trimmed_link_id")
    return (spread.groupBy("keyword", "entity")
            .agg(F.sum("_chunks").cast("long").alias("n_chunks"), F.sum("_docs").cast("long").alias("n_docs")))


def keyword_top_entities(chunks: DataFrame, index: DataFrame, links: DataFrame, content: DataFrame,
                         k: int = TOP_ENTITIES) -> DataFrame:
    """keyword, entity, rank, text, n: the k most frequent normalized chunk texts per keyword and type."""
    per_thread = (_threaded(chunks, content)
                  .groupBy("trimmed_link_id", "entity", squash_ws("chunk").alias("text"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    spread = hot_key_join(per_thread, thread_keywords(index, links), "trimmed_link_id", spread=["entity", "text"],
                          hot=hot_threads(content))
    counts = spread.groupBy("keyword", "entity", "text").agg(F.sum("_n").cast("long").alias("n"))
    w = Window.partitionBy("keyword", "entity").orderBy(F.col("n").desc(), F.col("text").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("keyword", "entity", "rank", "text", "n"))


def entity_class_counts(chunks: DataFrame, index: DataFrame, links: DataFrame, content: DataFrame) -> ClassCounts:
    """Class counts whose terms are 'entity:text' mentions; every linked document counts.

    Threads whose documents hold no chunk keep a row with a null term, so
    their keywords still count as classes.
    """
    docs = content.where(F.col("trimmed_link_id").isNotNull()).select("content_index", "trimmed_link_id")
    terms = chunks.select("content_index", F.concat_ws(":", "entity", squash_ws("chunk")).alias("token"))
    thread_terms = (docs.join(terms, "content_index", "left")
                    .groupBy("trimmed_link_id", "token").agg(F.count("token").alias("n")))
    return class_counts_from_threads(thread_terms, thread_keywords(index, links), hot_threads(content))


def distinctive_entities(cc: ClassCounts, k: int = TOP_ENTITIES) -> DataFrame:
    """keyword, rank, term, tf, idf, tfidf: the k best-scoring entity mentions per keyword."""
    return (top_terms(class_tfidf(cc), k)
            .select("keyword", "rank", F.col("token").alias("term"), "tf", "idf", "tfidf"))
