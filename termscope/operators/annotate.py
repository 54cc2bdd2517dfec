"""Corpus annotation as Spark jobs over long tables.

The stages, in order: document span, sentences, tokens, spelling, lemmas,
normalization, stop words, word vectors, entity tags, entity chunks. Each
stage adds columns to a table of token rows keyed by
(content_index, sentence_id, token_pos); offsets count code points of the
original text, 0-based, end inclusive.

Execution plan: documents are hash-partitioned by content_index once, into
parts whose tokens fit in a task's memory. Every later step is either row-local (explode, regular expressions), a window
partitioned by document or sentence, or a join with a dictionary that is
broadcast after its size is checked. None of these needs another shuffle, so
a whole document is annotated inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termscope.functions.text import LEADING_WS, SENTENCE, STRIP, TOKEN, WS, strip_to_letters, trim_ws
from termscope.sources import tables as dicts
from termscope.sources.tables import bounded_broadcast

EMBEDDING_DIM = 48
# Bytes of text in a partition. Its token rows take some hundred times as much, and windows sort them in memory.
PARTITION_BYTES = 2 << 20
UNBOUNDED = Window.unboundedPreceding

TOKEN_KEY = ["content_index", "sentence_id", "token_pos"]


def _doc_window() -> Window:
    return Window.partitionBy("content_index")


def _sentence_window() -> Window:
    return Window.partitionBy("content_index", "sentence_id").orderBy("token_pos")


# ------------------------------------------------------------------ documents

def document_spans(content: DataFrame) -> DataFrame:
    """content_index, begin_pos 0, end_pos = length - 1, text (null becomes '')."""
    text = F.coalesce(F.col("content"), F.lit(""))
    return content.select("content_index", F.lit(0).alias("begin_pos"),
                          (F.length(text) - 1).cast("int").alias("end_pos"), text.alias("text"))


def documents(content: DataFrame, partitions: int | None = None) -> DataFrame:
    """content_index and text, hash-partitioned by content_index for the sequence windows.

    Unless given, the number of partitions follows the size of the texts, which
    is measured first. Spark would choose it by the size of the compressed texts,
    and the tokens of such a partition no longer fit in memory.
    """
    docs = content.select("content_index", F.coalesce(F.col("content"), F.lit("")).alias("text"))
    if partitions is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        partitions = size // PARTITION_BYTES + 1
    return docs.repartition(partitions, "content_index")


# ------------------------------------------------------------------ sentences

def sentences(docs: DataFrame, abbreviations: Sequence[str] = ()) -> DataFrame:
    """content_index, sentence_id, begin_pos, end_pos, sentence.

    Pieces are consecutive shortest matches of SENTENCE, which tile the text,
    so a piece's offset is the running sum of the lengths before it. Pieces
    are trimmed and blank pieces dropped. With abbreviations, a piece ending
    in one of them plus '.' is joined with the next piece.
    """
    w = _doc_window().orderBy("_pos")
    pieces = sentence_pieces(docs)
    if abbreviations:
        return _merge_abbreviations(pieces, abbreviations)
    trimmed = trim_ws("_piece")
    lead = F.length("_piece") - F.length(F.regexp_replace("_piece", LEADING_WS, ""))
    kept = (pieces.select("content_index", "_pos", trimmed.alias("sentence"),
                          (F.col("_start") + lead).alias("begin_pos"))
            .where(F.length("sentence") > 0))
    return kept.select("content_index",
                       (F.row_number().over(w) - 1).cast("int").alias("sentence_id"),
                       F.col("begin_pos").cast("int").alias("begin_pos"),
                       (F.col("begin_pos") + F.length("sentence") - 1).cast("int").alias("end_pos"),
                       "sentence")


def _merge_abbreviations(pieces: DataFrame, abbreviations: Sequence[str]) -> DataFrame:
    import re
    alts = "|".join(re.escape(a) for a in abbreviations)
    flagged = pieces.withColumn("_abbrev", trim_ws("_piece").rlike(rf"(?:{alts})\.$"))
    return merge_flagged_pieces(flagged)


def sentence_pieces(docs: DataFrame) -> DataFrame:
    """content_index, _pos, _piece, _start: the pieces that tile each text, with their offsets."""
    w = _doc_window().orderBy("_pos")
    return (docs.select("content_index", F.posexplode(F.regexp_extract_all("text", F.lit(SENTENCE), 0))
                        .alias("_pos", "_piece"))
            .withColumn("_start", F.coalesce(F.sum(F.length("_piece")).over(w.rowsBetween(UNBOUNDED, -1)),
                                             F.lit(0))))


def merge_flagged_pieces(pieces: DataFrame) -> DataFrame:
    """Sentences from pieces with an _abbrev flag: a piece ending in an abbreviation joins the next."""
    w = _doc_window().orderBy("_pos")
    trimmed = trim_ws("_piece")
    kept = F.length(trimmed) > 0
    prev_abbrev = F.last(F.when(kept, F.col("_abbrev")), ignorenulls=True).over(w.rowsBetween(UNBOUNDED, -1))
    starts = kept & ~F.coalesce(prev_abbrev, F.lit(False))
    grouped = pieces.withColumn("_grp", F.sum(starts.cast("int")).over(w.rowsBetween(UNBOUNDED, 0)))
    merged = (grouped.where(F.col("_grp") > 0)
              .groupBy("content_index", "_grp")
              .agg(F.min("_start").alias("_start"),
                   F.array_sort(F.collect_list(F.struct("_pos", "_piece"))).alias("_parts")))
    raw = F.array_join(F.transform("_parts", lambda p: p["_piece"]), "")
    merged = merged.select("content_index", "_grp", "_start", raw.alias("_raw"))
    lead = F.length("_raw") - F.length(F.regexp_replace("_raw", LEADING_WS, ""))
    sent = merged.select("content_index", "_grp", trim_ws("_raw").alias("sentence"),
                         (F.col("_start") + lead).alias("begin_pos"))
    w2 = _doc_window().orderBy("_grp")
    return sent.select("content_index", (F.row_number().over(w2) - 1).cast("int").alias("sentence_id"),
                       F.col("begin_pos").cast("int").alias("begin_pos"),
                       (F.col("begin_pos") + F.length("sentence") - 1).cast("int").alias("end_pos"),
                       "sentence")


# --------------------------------------------------------------------- tokens

def tokenize(sents: DataFrame) -> DataFrame:
    """content_index, sentence_id, token_pos, begin_pos, end_pos, token.

    Matches of TOKEN tile a trimmed sentence, so offsets are running sums of
    match lengths within the sentence.
    """
    w = _sentence_window()
    m = (sents.select("content_index", "sentence_id", F.col("begin_pos").alias("_sb"),
                      F.posexplode(F.regexp_extract_all("sentence", F.lit(TOKEN), 0)).alias("token_pos", "_m"))
         .withColumn("_off", F.coalesce(F.sum(F.length("_m")).over(w.rowsBetween(UNBOUNDED, -1)), F.lit(0))))
    token = F.regexp_replace("_m", LEADING_WS, "")
    begin = F.col("_sb") + F.col("_off") + F.length("_m") - F.length(token)
    return m.select("content_index", "sentence_id", F.col("token_pos").cast("int").alias("token_pos"),
                    begin.cast("int").alias("begin_pos"),
                    (begin + F.length(token) - 1).cast("int").alias("end_pos"),
                    token.alias("token"))


# ------------------------------------------------------------------- spelling

def _deletes(word: Column) -> Column:
    """The word itself and every string made by deleting one code point from it."""
    n = F.length(word)
    return F.array_union(
        F.array(word),
        F.transform(F.sequence(F.lit(1), n),
                    lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, n))))


def vocabulary_keys(vocab: DataFrame) -> DataFrame:
    """key, word, n: each vocabulary word under itself and its one-deletion forms."""
    return vocab.select(F.explode(_deletes(F.col("word"))).alias("key"), "word", "n").distinct()


def correct_spelling(tokens: DataFrame, spell_vocab: DataFrame, word_bigrams: DataFrame,
                     protected: DataFrame | None = None) -> DataFrame:
    """Add checked: the in-context correction of each misspelled word, else the token.

    A token is a candidate for change when it is letters only, at least four
    letters long, and its lower-case form is neither a vocabulary word nor
    protected. Candidates are vocabulary words at edit distance 1, found by
    an equi-join on one-deletion keys (no word is compared with the whole
    vocabulary), ranked by the bigram counts with the neighbouring tokens,
    then by word count, then by word.
    """
    vocab = dicts.vocabulary(spell_vocab)
    known = vocab.select(F.col("word").alias("_lc"), F.lit(True).alias("_known"))
    if protected is not None:
        known = known.unionByName(protected.select(F.lower("word").alias("_lc"), F.lit(True).alias("_known"))) \
            .groupBy("_lc").agg(F.max("_known").alias("_known"))
    keys = vocabulary_keys(vocab).select(F.col("key").alias("_key"), F.col("word").alias("_cand"),
                                         F.col("n").alias("_cand_n"))
    bigrams = dicts.bigram_counts(word_bigrams)
    left_bg = bigrams.select(F.col("left_word").alias("_prev"), F.col("right_word").alias("_cand_ok"),
                             F.col("n").alias("_n_left"))
    right_bg = bigrams.select(F.col("left_word").alias("_cand_ok"), F.col("right_word").alias("_next"),
                              F.col("n").alias("_n_right"))

    w = _sentence_window()
    base = (tokens
            .withColumn("_lc", F.lower("token"))
            .withColumn("_prev", F.lower(F.lag("token").over(w)))
            .withColumn("_next", F.lower(F.lead("token").over(w)))
            .join(bounded_broadcast(known), "_lc", "left"))
    eligible = F.col("token").rlike(r"^\p{L}{4,}$") & F.col("_known").isNull()
    exploded = base.withColumn("_key", F.explode(F.when(eligible, _deletes(F.col("_lc")))
                                                 .otherwise(F.array(F.lit(None).cast("string")))))
    cands = (exploded.join(bounded_broadcast(keys), "_key", "left")
             .withColumn("_cand_ok", F.when(F.levenshtein("_lc", "_cand") == 1, F.col("_cand")))
             .join(bounded_broadcast(left_bg), ["_prev", "_cand_ok"], "left")
             .join(bounded_broadcast(right_bg), ["_cand_ok", "_next"], "left"))
    score = F.coalesce(F.col("_n_left"), F.lit(0)) + F.coalesce(F.col("_n_right"), F.lit(0))
    best = F.min(F.when(F.col("_cand_ok").isNotNull(),
                        F.struct((-score).alias("s"), (-F.col("_cand_n")).alias("c"), F.col("_cand_ok").alias("w"))))
    cols = [c for c in tokens.columns]
    picked = cands.groupBy(*cols).agg(best.alias("_best"))
    first = F.substring("token", 1, 1)
    upper_first = (first == F.upper(first)) & (first != F.lower(first))
    cand = F.col("_best.w")
    cased = F.when(upper_first, F.concat(F.upper(F.substring(cand, 1, 1)), F.expr("substring(_best.w, 2)"))) \
        .otherwise(cand)
    return picked.select(*cols, F.coalesce(cased, F.col("token")).alias("checked"))


# ------------------------------------------------------ lemmas and normalizing

def lemmatize(tokens: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Add lemma: the dictionary lemma of checked (case-sensitive), else checked."""
    lemmas = dicts.lemma_lookup(lemma_forms).select(F.col("form").alias("checked"), F.col("lemma").alias("_lemma"))
    return (tokens.join(bounded_broadcast(lemmas), "checked", "left")
            .withColumn("lemma", F.coalesce("_lemma", "checked")).drop("_lemma")
            .select(*tokens.columns, "lemma"))


def normalize(tokens: DataFrame) -> DataFrame:
    """Add normal: lemma without characters other than letters and '+'; null when nothing is left."""
    normal = strip_to_letters("lemma")
    return tokens.withColumn("normal", F.when(F.length(normal) > 0, normal))


def mark_stop_words(tokens: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Add is_clean: normal is non-empty and its lower-case form is not a stop word."""
    stops = dicts.stop_words(stop_list).select(F.col("word").alias("_lc_normal"), F.lit(True).alias("_stop"))
    return (tokens.withColumn("_lc_normal", F.lower("normal"))
            .join(bounded_broadcast(stops), "_lc_normal", "left")
            .withColumn("is_clean", F.col("normal").isNotNull() & F.col("_stop").isNull())
            .drop("_stop", "_lc_normal")
            .select(*tokens.columns, "is_clean"))


def embed(tokens: DataFrame, word_vectors: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Add embedding and is_oov for clean tokens (null for others); unknown words get zeros."""
    vecs = dicts.vector_lookup(word_vectors).select(F.col("word").alias("_lc_normal"),
                                                    F.col("embedding").alias("_emb"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    clean = F.col("is_clean")
    return (tokens.withColumn("_lc_normal", F.lower("normal"))
            .join(bounded_broadcast(vecs), "_lc_normal", "left")
            .withColumn("embedding", F.when(clean, F.coalesce("_emb", zeros)))
            .withColumn("is_oov", F.when(clean, F.col("_emb").isNull()))
            .select(*tokens.columns, "embedding", "is_oov"))


# ------------------------------------------------------------------- entities

def phrase_words(phrase: Column | str) -> Column:
    """The words of a dictionary phrase, cleaned as tokens are: letters and '+' only, in lower case."""
    return F.filter(F.transform(F.split(trim_ws(phrase), f"[{WS}]+"), lambda p: F.lower(F.regexp_replace(p, STRIP, ""))),
                    lambda p: F.length(p) > 0)


def phrase_table(entity_phrases: DataFrame) -> DataFrame:
    """key (cleaned pieces joined by spaces), n (pieces), entity (smallest type per key)."""
    return (entity_phrases.where(F.col("phrase").isNotNull() & F.col("entity").isNotNull())
            .select(phrase_words("phrase").alias("_p"), "entity")
            .where(F.size("_p") > 0)
            .groupBy(F.array_join("_p", " ").alias("key"), F.size("_p").alias("n"))
            .agg(F.min("entity").alias("entity")))


def tag_entities(tokens: DataFrame, entity_phrases: DataFrame, max_len: int | None = None) -> DataFrame:
    """Add tag (IOB) to clean tokens by longest dictionary match; null for other tokens.

    Clean tokens of a sentence are numbered; for each n up to the longest
    phrase, the n-gram starting at a token is looked up in the broadcast
    phrase table. The longest match per start wins; a match starting inside
    an earlier-starting match is dropped. All of this is windows over the
    sentence, so no token leaves its task.
    """
    phrases = phrase_table(entity_phrases)
    if max_len is None:
        max_len = phrases.agg(F.max("n")).first()[0] or 0
    w = Window.partitionBy("content_index", "sentence_id", "is_clean").orderBy("token_pos")
    t = tokens.withColumn("_lc", F.lower("normal")).withColumn("_idx", F.row_number().over(w))
    nxt = [F.col("_lc")] + [F.lead("_lc", k).over(w) for k in range(1, max_len)]
    for n in range(1, max_len + 1):
        gram = F.when(nxt[n - 1].isNotNull(), F.concat_ws(" ", *nxt[:n]))
        t = t.withColumn(f"_g{n}", gram)
    for n in range(1, max_len + 1):
        table = phrases.where(F.col("n") == n).select(F.col("key").alias(f"_g{n}"), F.col("entity").alias(f"_e{n}"))
        t = t.join(bounded_broadcast(table), f"_g{n}", "left")
    length = F.lit(0)
    ent = F.lit(None).cast("string")
    for n in range(1, max_len + 1):
        length = F.when(F.col(f"_e{n}").isNotNull(), F.lit(n)).otherwise(length)
        ent = F.when(F.col(f"_e{n}").isNotNull(), F.col(f"_e{n}")).otherwise(ent)
    t = (t.withColumn("_mlen", length).withColumn("_ment", ent)
         .withColumn("_mend", F.when(F.col("_mlen") > 0, F.col("_idx") + F.col("_mlen") - 1)))
    prev_end = F.max("_mend").over(w.rowsBetween(UNBOUNDED, -1))
    t = t.withColumn("_kept", (F.col("_mlen") > 0) & (prev_end.isNull() | (prev_end < F.col("_idx"))))
    cover_end = F.last(F.when(F.col("_kept"), F.col("_mend")), ignorenulls=True).over(w.rowsBetween(UNBOUNDED, 0))
    cover_ent = F.last(F.when(F.col("_kept"), F.col("_ment")), ignorenulls=True).over(w.rowsBetween(UNBOUNDED, 0))
    tag = (F.when(F.col("_kept"), F.concat(F.lit("B-"), F.col("_ment")))
           .when(cover_end >= F.col("_idx"), F.concat(F.lit("I-"), cover_ent))
           .otherwise(F.lit("O")))
    return t.withColumn("tag", F.when(F.col("is_clean"), tag)).select(*tokens.columns, "tag")


def entity_tokens(tagged: DataFrame) -> DataFrame:
    """The tagged tokens that belong to an entity, with its type (entity) and its number in the sentence (mention).

    A mention starts at B-x, or at I-x after O, another type or the sentence
    start, and continues over I-x of the same type.
    """
    w = Window.partitionBy("content_index", "sentence_id").orderBy("token_pos")
    t = tagged.where(F.col("tag").isNotNull()).select("content_index", "sentence_id", "token_pos",
                                                      "begin_pos", "end_pos", "normal", "tag")
    t = (t.withColumn("entity", F.when(F.col("tag") != "O", F.expr("substring(tag, 3)")))
         .withColumn("_prev", F.lag("tag").over(w)))
    prev_type = F.when(F.col("_prev") != "O", F.expr("substring(_prev, 3)"))
    starts = (F.col("tag").startswith("B-")
              | (F.col("tag").startswith("I-")
                 & (F.col("_prev").isNull() | (F.col("_prev") == "O") | (prev_type != F.col("entity")))))
    return (t.withColumn("mention", F.sum(starts.cast("int")).over(w.rowsBetween(UNBOUNDED, 0)))
            .where(F.col("entity").isNotNull()).drop("_prev"))


def chunk_entities(tagged: DataFrame, docs: DataFrame) -> DataFrame:
    """content_index, chunk_id, sentence_id, entity, begin_pos, end_pos, chunk (original text slice)."""
    chunks = (entity_tokens(tagged).groupBy("content_index", "sentence_id", "mention")
              .agg(F.first("entity").alias("entity"), F.min("begin_pos").alias("begin_pos"),
                   F.max("end_pos").alias("end_pos")))
    wd = Window.partitionBy("content_index").orderBy("sentence_id", "begin_pos")
    numbered = chunks.withColumn("chunk_id", (F.row_number().over(wd) - 1).cast("int"))
    return (numbered.join(docs.select("content_index", "text"), "content_index")
            .select("content_index", "chunk_id", "sentence_id", "entity",
                    F.col("begin_pos").cast("int").alias("begin_pos"), F.col("end_pos").cast("int").alias("end_pos"),
                    F.expr("substring(text, begin_pos + 1, end_pos - begin_pos + 1)").alias("chunk")))


# -------------------------------------------------------------- clean strings

def clean_strings(clean: DataFrame, docs: DataFrame) -> DataFrame:
    """content_index, clean_tokens: clean normals in sentence and token order joined by spaces; '' when none."""
    joined = (clean.groupBy("content_index")
              .agg(F.array_sort(F.collect_list(F.struct("sentence_id", "token_pos", "normal"))).alias("_t"))
              .select("content_index", F.array_join(F.transform("_t", lambda s: s["normal"]), " ").alias("_s")))
    return (docs.select("content_index").join(joined, "content_index", "left")
            .select("content_index", F.coalesce("_s", F.lit("")).alias("clean_tokens")))
