"""Sparse term vectors of keyword classes and documents, and their similarity.

Vectors are maps from term to weight; absent terms are 0. Dense vectors would
be as wide as the scored vocabulary, and a class vector repeated per document
would multiply that width by the corpus size.

Functions that pair documents with keywords take pairs (keyword,
content_index) and tokens (content_index, clean_tokens; one row per document)
apart, so that a document's text is split once and never copied per keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termscope.functions.text import rank_key, terms
from termscope.operators.skew import hot_key_join, hot_key_values
from termscope.sources.tables import bounded_broadcast


def empty_map() -> Column:
    """An empty term -> weight map."""
    return F.create_map().cast("map<string,double>")


def class_vectors(scores: DataFrame) -> DataFrame:
    """keyword, vec (token -> tfidf), norm (Euclidean)."""
    return (scores.groupBy("keyword")
            .agg(F.map_from_entries(F.collect_list(F.struct("token", "tfidf"))).alias("vec"),
                 F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm")))


def document_terms(tokens: DataFrame) -> DataFrame:
    """Distinct terms per document: content_index, token."""
    return tokens.select("content_index", F.explode(F.array_distinct(terms("clean_tokens"))).alias("token"))


def join_on_term(doc_terms: DataFrame, table: DataFrame) -> DataFrame:
    """Inner join of document terms to a table derived from the scores, on token.

    The table is broadcast if its size allows, which keeps a document's rows
    together for later aggregates. Otherwise terms found in very many documents
    are spread over several tasks.
    """
    small = bounded_broadcast(table)
    if small is not table:
        return doc_terms.join(small, "token")
    return hot_key_join(doc_terms, table, "token", spread=["content_index"])


def presence_maps(tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """Per document: map of its distinct terms in the scored vocabulary to 1.0, and their number."""
    hits = join_on_term(document_terms(tokens), scores.select("token").distinct())
    return (hits.groupBy("content_index")
            .agg(F.map_from_entries(F.collect_list(F.struct("token", F.lit(1.0).alias("w")))).alias("vec"),
                 F.count(F.lit(1)).alias("n_terms")))


def presence_vectors(pairs: DataFrame, tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """keyword, content_index, vec: presence map per pair (empty when none)."""
    return (pairs.join(presence_maps(tokens, scores).select("content_index", "vec"), "content_index", "left")
            .select("keyword", "content_index", F.coalesce("vec", empty_map()).alias("vec")))


def keyword_term_hits(pairs: DataFrame, tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """keyword, content_index, token, tfidf for each distinct document term scored in its keyword.

    Terms outside the scored vocabulary go before documents meet their keywords.
    Scores too large to broadcast are shuffled, and the documents of a keyword's
    very common terms are then spread over several tasks.
    """
    scored_terms = join_on_term(document_terms(tokens), scores.select("token").distinct())
    paired = pairs.select("keyword", "content_index").join(scored_terms, "content_index")
    weights = scores.select("keyword", "token", "tfidf")
    small = bounded_broadcast(weights)
    if small is not weights:
        return paired.join(small, ["keyword", "token"])
    pair = F.xxhash64("keyword", "token").alias("_pair")
    hits = hot_key_join(paired.select("*", pair), weights.select(pair, F.struct("keyword", "token").alias("_scored"), "tfidf"),
                        "_pair", spread=["content_index"])
    return (hits.where("_scored.keyword = keyword AND _scored.token = token")
            .select("keyword", "token", "content_index", "tfidf"))


def weighted_doc_vectors(pairs: DataFrame, tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """keyword, content_index, vec: each distinct document term scored in its keyword -> tfidf."""
    maps = (keyword_term_hits(pairs, tokens, scores).groupBy("keyword", "content_index")
            .agg(F.map_from_entries(F.collect_list(F.struct("token", "tfidf"))).alias("vec")))
    return (pairs.join(maps, ["keyword", "content_index"], "left")
            .select("keyword", "content_index", F.coalesce("vec", empty_map()).alias("vec")))


def class_document_pairs(pairs: DataFrame, tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """keyword, content_index, class_vec, doc_vec for every pair."""
    docs = weighted_doc_vectors(pairs, tokens, scores).withColumnRenamed("vec", "doc_vec")
    cv = class_vectors(scores).select("keyword", F.col("vec").alias("class_vec"))
    joined = hot_key_join(docs, cv, "keyword", spread=["content_index"], how="left",
                          hot=hot_key_values(pairs, "keyword"))
    return joined.select("keyword", "content_index", F.coalesce("class_vec", empty_map()).alias("class_vec"), "doc_vec")


def document_similarity(pairs: DataFrame, tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """keyword, content_index, n_terms, cosine of the presence vector and the class vector."""
    maps = presence_maps(tokens, scores)
    dots = (keyword_term_hits(pairs, tokens, scores).groupBy("keyword", "content_index")
            .agg(F.sum("tfidf").alias("_dot")))
    norms = class_vectors(scores).select("keyword", "norm")
    base = (pairs.join(maps.select("content_index", "n_terms"), "content_index", "left")
            .join(dots, ["keyword", "content_index"], "left"))
    withnorm = base.join(bounded_broadcast(norms), "keyword", "left")
    n = F.coalesce(F.col("n_terms"), F.lit(0)).cast("long")
    cos = F.when((n == 0) | F.col("norm").isNull() | (F.col("norm") == 0), F.lit(0.0)) \
        .otherwise(F.coalesce(F.col("_dot"), F.lit(0.0)) / (F.sqrt(n.cast("double")) * F.col("norm")))
    return withnorm.select("keyword", "content_index", n.alias("n_terms"), cos.alias("cosine"))


def nearest_keyword(tokens: DataFrame, scores: DataFrame, membership: DataFrame) -> DataFrame:
    """Best-matching keyword per tokenized document with a scored term.

    Only keywords sharing a term with the document can have a positive cosine,
    so candidates come from joining the document's terms to the scores on the
    term; no document is paired with every keyword. While the scores can be
    broadcast, a document's candidates are made and summed in its own task.
    """
    doc_terms = document_terms(tokens)
    norms = class_vectors(scores).select("keyword", "norm")
    dots = (join_on_term(doc_terms, scores.select("token", "keyword", "tfidf"))
            .groupBy("content_index", "keyword").agg(F.sum("tfidf").alias("_dot")))
    cand = (dots.join(presence_maps(tokens, scores).select("content_index", "n_terms"), "content_index")
            .join(bounded_broadcast(norms), "keyword")
            .withColumn("cosine", F.col("_dot") / (F.sqrt(F.col("n_terms").cast("double")) * F.col("norm"))))
    best = (cand.groupBy("content_index")
            .agg(F.min(F.struct((-rank_key("cosine")).alias("_neg"), F.col("keyword"), F.col("cosine"))).alias("_b"))
            .select("content_index", F.col("_b.keyword").alias("keyword"), F.col("_b.cosine").alias("cosine")))
    mem = membership.select("keyword", "content_index", F.lit(True).alias("_m"))
    return (best.join(mem, ["keyword", "content_index"], "left")
            .select("content_index", "keyword", "cosine", F.coalesce("_m", F.lit(False)).alias("linked")))
