"""The sentences of a keyword's posts that best show its distinctive terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termscope.functions.text import WS_RUN, rank_key
from termscope.operators.scoring import hot_threads
from termscope.operators.skew import hot_key_join
from termscope.operators.vectors import document_similarity, join_on_term

MIN_TERMS = 5


def key_sentences(sentences: DataFrame, clean: DataFrame, content: DataFrame, thread_keywords: DataFrame,
                  scores: DataFrame, k: int = 10, min_terms: int = MIN_TERMS) -> DataFrame:
    """keyword, rank, content_index, sentence_id and score of the k sentences most like the keyword's class vector.

    A sentence takes part if it holds at least min_terms distinct scored terms.
    Sentences that differ in white space only are copies, of which a keyword
    keeps the first. Copies have the same terms, so each distinct text is scored
    once for each keyword, under a key of 128 bits.
    """
    sentence = ["content_index", "sentence_id"]
    vocabulary = scores.select("token").distinct()
    terms = (join_on_term(clean.select(*sentence, F.col("normal").alias("token")), vocabulary)
             .groupBy(*sentence).agg(F.collect_set("token").alias("terms")).where(F.size("terms") >= min_terms))
    text_key = F.md5(F.regexp_replace("sentence", WS_RUN, " "))
    threads = content.where("trimmed_link_id IS NOT NULL").select("content_index", "trimmed_link_id")
    found = (terms.join(sentences.select(*sentence, text_key.alias("text_key")), sentence)
             .join(threads, "content_index").checkpoint())
    per_thread = found.groupBy("trimmed_link_id", "text_key").agg(F.min(F.struct(*sentence)).alias("first"))
    pairs = (hot_key_join(per_thread, thread_keywords, "trimmed_link_id", spread=["text_key"], hot=hot_threads(content))
             .groupBy("keyword", "text_key").agg(F.min("first").alias("first")).checkpoint())
    texts = found.groupBy("text_key").agg(F.array_join(F.first("terms"), " ").alias("clean_tokens"))
    scored = document_similarity(pairs.select("keyword", F.col("text_key").alias("content_index")),
                                 texts.withColumnRenamed("text_key", "content_index"), scores)
    scored = scored.where("cosine > 0").select("keyword", F.col("content_index").alias("text_key"), F.col("cosine").alias("score"))
    order = Window.partitionBy("keyword").orderBy(rank_key("score").desc(), "first")
    return (scored.join(pairs, ["keyword", "text_key"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("keyword", "rank", "first.content_index", "first.sentence_id", "score"))
