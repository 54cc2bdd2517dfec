"""Keyword identification by matching keyword phrases in document tokens.

The plain way to find which keywords a document is about, without the link
tables: look for each keyword's words, in order, among the document's terms.
Keywords are compared lower-cased with whitespace runs squashed, so case and
spacing variants of a keyword identify the same phrase. Each document's terms
are cut into n-grams only for the phrase lengths that keywords have; the
n-grams meet the phrase list in a broadcast join whose size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termscope.functions.text import WS_RUN, squash_ws, terms
from termscope.sources.tables import bounded_broadcast


def keyword_phrases(index: DataFrame) -> DataFrame:
    """phrase (normalized keyword), n (its words), for every distinct non-blank keyword."""
    phrase = squash_ws("keyword")
    return (index.where(F.col("keyword").isNotNull()).select(phrase.alias("phrase")).distinct()
            .where(F.length("phrase") > 0)
            .select("phrase", F.size(F.split("phrase", WS_RUN)).alias("n")))


def phrase_mentions(current: DataFrame, phrases: DataFrame, lengths: list[int]) -> DataFrame:
    """content_index, phrase, n_mentions: occurrences of each phrase among a document's terms."""
    words = F.transform(terms("clean_tokens"), lambda t: F.lower(t))
    docs = current.select("content_index", words.alias("_w"))
    grams = []
    for n in lengths:
        g = F.transform(F.sequence(F.lit(1), F.size("_w") - n + 1),
                        lambda i: F.array_join(F.slice("_w", i, n), " "))
        grams.append(F.when(F.size("_w") >= n, g).otherwise(F.array().cast("array<string>")))
    exploded = docs.select("content_index", F.explode(F.flatten(F.array(*grams))).alias("phrase"))
    return (exploded.join(bounded_broadcast(phrases.select("phrase")), "phrase")
            .groupBy("content_index", "phrase").agg(F.count(F.lit(1)).alias("n_mentions")))


def identify_keywords(current: DataFrame, index: DataFrame, membership: DataFrame) -> DataFrame:
    """content_index, keyword (normalized), n_mentions, linked.

    linked tells whether the link tables also join the document to a keyword
    with this normalized form, so identification can be checked against links.
    """
    phrases = keyword_phrases(index).cache()
    lengths = sorted(r.n for r in phrases.select("n").distinct().collect())
    mentions = phrase_mentions(current, phrases, lengths)
    linked = (membership.select("content_index", squash_ws("keyword").alias("phrase")).distinct()
              .withColumn("linked", F.lit(True)))
    return (mentions.join(linked, ["content_index", "phrase"], "left")
            .select("content_index", F.col("phrase").alias("keyword"), "n_mentions",
                    F.coalesce("linked", F.lit(False)).alias("linked")))
