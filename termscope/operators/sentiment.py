"""Lexicon sentiment of posts, over the tokens of tokenize.

Two published methods, both driven by a caller-supplied lexicon table:

* valence: rule-based (Hutto and Gilbert, 2014). A matched token's valence
  grows by 0.3 in magnitude after 'very' and is multiplied by -0.75 when
  'not' is among the three tokens before it in the sentence; the document
  sum s is squashed to compound = s / sqrt(s*s + alpha).
* polarity: the mean polarity and subjectivity of matched tokens (De Smedt
  and Daelemans, 2012); negators and intensifiers have no effect.

Neighbours come from windows over the sentence; the lexicon is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termscope.sources import tables as dicts
from termscope.sources.tables import bounded_broadcast

ALPHA = 15.0
INTENSIFIER = "very"
INTENSIFIER_BOOST = 0.3
NEGATOR = "not"
NEGATION_SCALE = -0.75
NEGATION_WINDOW = 3


def scored_tokens(tokens: DataFrame, sentiment_lexicon: DataFrame) -> DataFrame:
    """Matched tokens with final valence v, polarity and subjectivity."""
    lex = dicts.lexicon_lookup(sentiment_lexicon).withColumnRenamed("word", "_lc")
    w = Window.partitionBy("content_index", "sentence_id").orderBy("token_pos")
    prev = [F.lower(F.lag("token", k).over(w)) for k in range(1, NEGATION_WINDOW + 1)]
    t = (tokens.select("content_index", "sentence_id", "token_pos", "token")
         .withColumn("_lc", F.lower("token"))
         .withColumn("_p1", prev[0])
         .withColumn("_neg", F.greatest(*[F.coalesce(p == NEGATOR, F.lit(False)) for p in prev], F.lit(False))))
    m = t.join(bounded_broadcast(lex), "_lc", "inner")
    v0 = F.col("valence")
    v1 = F.when(F.col("_p1") == INTENSIFIER, F.signum(v0) * (F.abs(v0) + F.lit(INTENSIFIER_BOOST))).otherwise(v0)
    v = F.when(F.col("_neg"), v1 * F.lit(NEGATION_SCALE)).otherwise(v1)
    return m.select("content_index", "sentence_id", v.alias("v"), "polarity", "subjectivity")


def compound(total: Column, alpha: float = ALPHA) -> Column:
    """A valence sum squashed to (-1, 1); 0 for a sum of 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(total / F.sqrt(total * total + F.lit(alpha)))


def document_sentiment(tokens: DataFrame, docs: DataFrame, sentiment_lexicon: DataFrame,
                       alpha: float = ALPHA) -> DataFrame:
    """Per document: n_pos, n_neg, valence_sum, compound, polarity, subjectivity (zeros with no match)."""
    s = scored_tokens(tokens, sentiment_lexicon)
    per_doc = (s.groupBy("content_index")
               .agg(F.sum(F.when(F.col("v") > 0, 1).otherwise(0)).cast("long").alias("_pos"),
                    F.sum(F.when(F.col("v") < 0, 1).otherwise(0)).cast("long").alias("_neg"),
                    F.sum("v").alias("_s"),
                    F.avg("polarity").alias("_pol"),
                    F.avg("subjectivity").alias("_subj")))
    j = docs.select("content_index").join(per_doc, "content_index", "left")
    total = F.coalesce(F.col("_s"), F.lit(0.0))
    return j.select("content_index",
                    F.coalesce("_pos", F.lit(0)).cast("long").alias("n_pos"),
                    F.coalesce("_neg", F.lit(0)).cast("long").alias("n_neg"),
                    total.alias("valence_sum"),
                    compound(total, alpha).alias("compound"),
                    F.coalesce("_pol", F.lit(0.0)).alias("polarity"),
                    F.coalesce("_subj", F.lit(0.0)).alias("subjectivity"))


KEYWORD_SUMS = "keyword string, n long, negative long, compound double, polarity double, subjectivity double"


def keyword_sums(scores: DataFrame, content: DataFrame, thread_keywords: DataFrame) -> DataFrame:
    """KEYWORD_SUMS of scored posts: how many reach a keyword, how many are negative, and the sums of their scores.

    Scores are summed per thread first, then spread to the keywords reaching it.
    """
    docs = content.where(F.col("trimmed_link_id").isNotNull()).select("content_index", "trimmed_link_id")
    sums = ("n", "negative", "compound", "polarity", "subjectivity")
    per_thread = (docs.join(scores, "content_index")
                  .select("trimmed_link_id", F.lit(1).alias("n"), (F.col("compound") < 0).cast("int").alias("negative"), *sums[2:])
                  .groupBy("trimmed_link_id").agg(*[F.sum(c).alias(c) for c in sums]))
    return add_sums(thread_keywords.join(per_thread, "trimmed_link_id"))


def add_sums(parts: DataFrame) -> DataFrame:
    """Rows of KEYWORD_SUMS added up by keyword."""
    return parts.groupBy("keyword").agg(*[F.sum(c).alias(c) for c in ("n", "negative", "compound", "polarity", "subjectivity")])


def keyword_profiles(sums: DataFrame) -> DataFrame:
    """keyword, n_docs, mean_compound, mean_polarity, mean_subjectivity and share_negative from KEYWORD_SUMS."""
    means = [(F.col(c) / F.col("n")).alias(f"mean_{c}") for c in ("compound", "polarity", "subjectivity")]
    return sums.select("keyword", F.col("n").alias("n_docs"), *means, (F.col("negative") / F.col("n")).alias("share_negative"))
