"""A trained context spelling model: noisy channel over an interpolated bigram language model.

The language model is estimated from the vocabulary counts and the bigram
counts with Witten-Bell interpolation::

    P(w | v) = (c(v, w) + T(v) * P(w)) / (c(v) + T(v))

where c(v) is the number of bigrams starting with v, T(v) the number of
distinct words following v, and P(w) the unigram probability. A word
missing from the vocabulary is a misspelling; its candidates are vocabulary
words within edit distance 2, found by joining symmetric-delete keys (the
word with up to two characters removed) instead of comparing with the whole
vocabulary. A candidate's score is

    log P(cand | prev) + log P(next | cand) - EDIT_COSTS[distance - 1]

The word itself competes as a candidate with no edits and the probability
of a word never seen, so a word outside the vocabulary is kept unless a
candidate fits its context clearly better. The best-scoring candidate
replaces the word, keeping an initial capital.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termscope.sources import tables as dicts
from termscope.sources.tables import bounded_broadcast

# Natural-log penalty of a candidate one and two edits away: one edit costs
# as much as the candidate being e^c1 times less likely in its context.
# Chosen on held-out corruptions of correctly spelled corpus words.
EDIT_COSTS = (1.0, 9.0)
MAX_EDITS = 2
MIN_LENGTH = 4


def _deletes(word: Column, depth: int) -> Column:
    """word and every string made from it by deleting up to `depth` characters."""
    out = F.array(word)
    for _ in range(depth):
        out = F.array_distinct(F.flatten(F.transform(out, lambda w: F.array_union(
            F.array(w),
            F.transform(F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
                        lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))))))
    return F.filter(out, lambda w: F.length(w) > 0)


class LanguageModel:
    """Unigram and interpolated bigram log-probabilities, as tables."""

    def __init__(self, spell_vocab: DataFrame, word_bigrams: DataFrame):
        vocab = dicts.vocabulary(spell_vocab)
        total = vocab.select(F.sum("n")).scalar()
        self.unigram = vocab.select("word", "n", (F.col("n") / total).alias("p_uni"))
        # Probability of a word never seen: that of a word seen once.
        self.unseen = 1.0 / total
        bigrams = dicts.bigram_counts(word_bigrams)
        self.history = (bigrams.groupBy("left_word")
                        .agg(F.sum("n").alias("c_v"), F.count(F.lit(1)).alias("t_v")))
        self.bigrams = bigrams

    def log_prob(self, pairs: DataFrame, left: str, right: str, out: str) -> DataFrame:
        """Add out = log P(right | left); a null left gives the unigram log-probability."""
        uni = self.unigram.select(F.col("word").alias(right), "p_uni")
        hist = self.history.select(F.col("left_word").alias(left), "c_v", "t_v")
        big = self.bigrams.select(F.col("left_word").alias(left), F.col("right_word").alias(right),
                                  F.col("n").alias("c_vw"))
        j = (pairs.join(bounded_broadcast(uni), right, "left")
             .join(bounded_broadcast(hist), left, "left")
             .join(bounded_broadcast(big), [left, right], "left"))
        p_uni = F.coalesce(F.col("p_uni"), self.unseen.cast("double"))
        c_vw = F.coalesce(F.col("c_vw"), F.lit(0))
        interp = (c_vw + F.col("t_v") * p_uni) / (F.col("c_v") + F.col("t_v"))
        p = F.when(F.col("c_v").isNull(), p_uni).otherwise(interp)
        return j.withColumn(out, F.log(p)).drop("p_uni", "c_v", "t_v", "c_vw")


def correct(tokens: DataFrame, spell_vocab: DataFrame, word_bigrams: DataFrame,
            edit_costs: tuple[float, float] = EDIT_COSTS, max_edits: int = MAX_EDITS) -> DataFrame:
    """tokens plus checked and edits (0 when unchanged) from the context model."""
    lm = LanguageModel(spell_vocab, word_bigrams)
    vocab = lm.unigram.select(F.col("word").alias("_lc"), F.lit(True).alias("_known"))
    keys = (lm.unigram.select(F.explode(_deletes(F.col("word"), max_edits)).alias("_key"),
                              F.col("word").alias("_cand")).distinct())
    w = Window.partitionBy("content_index", "sentence_id").orderBy("token_pos")
    base = (tokens.withColumn("_lc", F.lower("token"))
            .withColumn("_prev", F.lower(F.lag("token").over(w)))
            .withColumn("_next", F.lower(F.lead("token").over(w)))
            .join(bounded_broadcast(vocab), "_lc", "left"))
    eligible = F.col("token").rlike(rf"^\p{{L}}{{{MIN_LENGTH},}}$") & F.col("_known").isNull()
    todo = base.where(eligible)
    cands = (todo.select(*tokens.columns, "_lc", "_prev", "_next",
                         F.explode(_deletes(F.col("_lc"), max_edits)).alias("_key"))
             .join(bounded_broadcast(keys), "_key")
             .drop("_key").distinct()
             .withColumn("_d", F.levenshtein("_lc", "_cand"))
             .where(F.col("_d") <= max_edits))
    keep = todo.select(*tokens.columns, "_lc", "_prev", "_next", F.col("_lc").alias("_cand"), F.lit(0).alias("_d"))
    cands = cands.unionByName(keep)
    cands = lm.log_prob(cands, "_prev", "_cand", "_lp_left")
    cands = lm.log_prob(cands, "_cand", "_next", "_lp_right")
    right = F.when(F.col("_next").isNull(), F.lit(0.0)).otherwise(F.col("_lp_right"))
    cost = (F.when(F.col("_d") == 1, F.lit(edit_costs[0]))
            .when(F.col("_d") == 2, F.lit(edit_costs[1])).otherwise(F.lit(0.0)))
    score = F.col("_lp_left") + right - cost
    best = (cands.groupBy(*tokens.columns)
            .agg(F.max(F.struct(score.alias("s"), F.col("_cand").alias("w"), F.col("_d").alias("d"))).alias("_b")))
    first = F.substring("token", 1, 1)
    upper_first = (first == F.upper(first)) & (first != F.lower(first))
    cand = F.col("_b.w")
    cased = F.when(upper_first, F.concat(F.upper(F.substring(cand, 1, 1)), F.expr("substring(_b.w, 2)"))).otherwise(cand)
    fixed = (best.where(F.col("_b.d") > 0)
             .select(*tokens.columns, cased.alias("_fix"), F.col("_b.d").alias("_edits")))
    return (tokens.join(fixed, tokens.columns, "left")
            .select(*tokens.columns, F.coalesce("_fix", "token").alias("checked"),
                    F.coalesce("_edits", F.lit(0)).alias("edits")))
