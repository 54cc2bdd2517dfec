"""Linking and scoring jobs over a folder of corpus tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that the scoring
workflow saves (the full score table, the top lists, the vocabulary files)
write under a run folder in the shared checkpoint folder, or a folder the
caller names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termscope.functions.dates import utc_date
from termscope.operators import linking, scoring, vectors, vocabulary
from termscope.session import work_dir
from termscope.sources.tables import Tables


class ScoringInputs:
    """The four raw tables of the scoring workflow and what is derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.t = Tables(spark, tables_dir)
        self._counts: scoring.ClassCounts | None = None
        self._scores: dict[tuple[float, float], DataFrame] = {}

    @property
    def index(self) -> DataFrame:
        return self.t.keyword_index

    @property
    def links(self) -> DataFrame:
        return self.t.link_map

    @property
    def content(self) -> DataFrame:
        return self.t.doc_content.select("content_index", "trimmed_link_id")

    @property
    def tokens(self) -> DataFrame:
        return self.t.doc_tokens

    def current(self) -> DataFrame:
        return linking.current_tokens(self.tokens)

    def membership(self) -> DataFrame:
        return linking.keyword_membership(self.index, self.links, self.content)

    def corpus(self) -> DataFrame:
        return linking.class_corpus(self.membership(), self.current())

    def corpus_pairs(self) -> DataFrame:
        """The keyword and document of each class corpus row, without its text."""
        return self.corpus().select("keyword", "content_index")

    def counts(self) -> scoring.ClassCounts:
        """Class term counts, computed once per job and saved (see ClassCounts.materialized)."""
        if self._counts is None:
            self._counts = scoring.class_counts(self.index, self.links, self.content, self.tokens).materialized()
        return self._counts

    def scores(self, lo: float = scoring.DEFAULT_LO, hi: float = scoring.DEFAULT_HI) -> DataFrame:
        """Class TF-IDF scores for the band, computed once per job and saved with checkpoint().

        Vector, list and vocabulary jobs read the scores several times; the
        saved table keeps their plans from repeating the scoring.
        """
        if (lo, hi) not in self._scores:
            self._scores[(lo, hi)] = scoring.class_tfidf(self.counts(), lo, hi).checkpoint()
        return self._scores[(lo, hi)]


# --------------------------------------------------------------------- linking

def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword hit with the thread its link points to."""
    s = ScoringInputs(spark, tables_dir)
    return linking.resolve_links(s.index, s.links)


def thread_keyword_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct keywords reaching each thread."""
    s = ScoringInputs(spark, tables_dir)
    return linking.thread_keyword_sets(s.index, s.links)


def keyword_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (keyword, document) pairs linked through links and threads."""
    return ScoringInputs(spark, tables_dir).membership()


def current_doc_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current token string per document, with the number of versions seen."""
    return linking.current_doc_tokens(ScoringInputs(spark, tables_dir).tokens)


def class_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's documents with their current token strings."""
    return ScoringInputs(spark, tables_dir).corpus()


def linked_token_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Token rows enriched with their thread id, written as a Parquet folder and read back."""
    s = ScoringInputs(spark, tables_dir)
    out = out_dir or work_dir(spark, "linked_token_export")
    linking.linked_tokens(s.tokens, s.content).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------- scoring

def class_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every term in every keyword class."""
    return ScoringInputs(spark, tables_dir).counts().term_counts


def class_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All term occurrences per keyword class, before the band."""
    return ScoringInputs(spark, tables_dir).counts().totals


def class_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes containing each term, with the class count k."""
    cc = ScoringInputs(spark, tables_dir).counts()
    return scoring.class_frequency(cc.term_counts).select("token", "j", cc.class_count().alias("k"))


def inverse_class_frequency(spark: SparkSession, tables_dir: str, lo: float = scoring.DEFAULT_LO,
                            hi: float = scoring.DEFAULT_HI) -> DataFrame:
    """Terms inside the class band (5%-95% by default) with their base-10 idf."""
    cc = ScoringInputs(spark, tables_dir).counts()
    return scoring.inverse_class_frequency(scoring.class_frequency(cc.term_counts), cc.class_count(), lo, hi)


def class_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's share of its class's occurrences."""
    cc = ScoringInputs(spark, tables_dir).counts()
    return scoring.term_frequency(cc.term_counts, cc.totals)


def class_tfidf_scores(spark: SparkSession, tables_dir: str, lo: float = scoring.DEFAULT_LO,
                       hi: float = scoring.DEFAULT_HI, K: int | None = None) -> DataFrame:
    """Class TF-IDF with the 5%-95% band by default; K replaces the number of classes found."""
    return scoring.class_tfidf(ScoringInputs(spark, tables_dir).counts(), lo, hi, K)


def class_tfidf_band80(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class TF-IDF with the earlier 5%-80% band."""
    return ScoringInputs(spark, tables_dir).scores(hi=scoring.EARLY_HI)


def ranked_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scores in one global descending order with positions."""
    return scoring.ranked_scores(ScoringInputs(spark, tables_dir).scores())


def scores_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n best keyword-term pairs of the corpus.

    A top-n over the whole table keeps n rows per task before one small merge.
    """
    scores = ScoringInputs(spark, tables_dir).scores()
    from termscope.functions.text import rank_key
    top = (scores.select("keyword", "token", "tfidf")
           .orderBy(rank_key("tfidf").desc(), F.col("token").asc(), F.col("keyword").asc())
           .limit(n))
    from pyspark.sql import Window
    w = Window.orderBy(rank_key("tfidf").desc(), F.col("token").asc(), F.col("keyword").asc())
    return top.select(F.row_number().over(w).cast("long").alias("position"), "keyword", "token", "tfidf")


def scores_of_keyword(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """All scored terms of one keyword class (by default the class with the most documents)."""
    s = ScoringInputs(spark, tables_dir)
    scores = s.scores()
    if keyword is None:
        keyword = (s.membership().groupBy("keyword").count()
                   .orderBy(F.col("count").desc(), F.col("keyword").asc()).limit(1)
                   .select("keyword").scalar())
        sel = scores.where(F.col("keyword") == keyword)
    else:
        sel = scores.where(F.col("keyword") == F.lit(keyword))
    return sel.select("keyword", "token", "tf", "idf", "tfidf")


def scored_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords that keep at least one term after the band, with their term count."""
    scores = ScoringInputs(spark, tables_dir).scores()
    return scores.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_terms"))


def _top_table(scores: DataFrame, k: int) -> DataFrame:
    return (scoring.top_terms(scores, k)
            .select("keyword", "rank", "token", "tf", "idf", "tfidf"))


def keyword_top_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      k: int = scoring.TOP_K) -> DataFrame:
    """Whole scoring job: score all terms, save the score table and the top-k table.

    The score table is written once and read back, so the top lists and any
    later comparison read saved scores instead of recomputing them.
    """
    s = ScoringInputs(spark, tables_dir)
    out = out_dir or work_dir(spark, "keyword_top_terms")
    s.scores().write.mode("overwrite").parquet(f"{out}/scores")
    saved = spark.read.parquet(f"{out}/scores")
    _top_table(saved, k).write.mode("overwrite").parquet(f"{out}/top_terms")
    return spark.read.parquet(f"{out}/top_terms")


def top_terms(spark: SparkSession, tables_dir: str, k: int = scoring.TOP_K) -> DataFrame:
    """Top-k table without saving anything."""
    return _top_table(ScoringInputs(spark, tables_dir).scores(), k)


def keyword_top10_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier variant: 5%-80% band and an ordered list of the ten best terms per keyword."""
    return scoring.top_lists(ScoringInputs(spark, tables_dir).scores(hi=scoring.EARLY_HI), 10)


# ------------------------------------------------------------------ vocabulary

def top_list_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many keywords' top-50 lists contain each term."""
    return vocabulary.list_overlap(top_terms(spark, tables_dir))


def union_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The union of all top-50 lists."""
    return vocabulary.union_vocabulary(top_terms(spark, tables_dir))


def shared_vocabulary(spark: SparkSession, tables_dir: str, min_classes: int | None = None) -> DataFrame:
    """Terms in at least min_classes top-50 lists; by default, as many as there are classes."""
    s = ScoringInputs(spark, tables_dir)
    top = _top_table(s.scores(), scoring.TOP_K)
    m = s.counts().class_count() if min_classes is None else min_classes
    return vocabulary.shared_vocabulary(vocabulary.list_overlap(top), m)


def keyword_vocabulary_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             min_classes: int | None = None) -> DataFrame:
    """Union and shared vocabularies of the top-50 lists, saved as one-term-per-line text files.

    min_classes defaults to K (every class). The flags table is written once;
    both word lists are written from it.
    """
    s = ScoringInputs(spark, tables_dir)
    out = out_dir or work_dir(spark, "keyword_vocabulary_files")
    cc = s.counts()
    m = cc.class_count() if min_classes is None else min_classes
    top = _top_table(scoring.class_tfidf(cc), scoring.TOP_K)
    flags = vocabulary.vocabulary_flags(vocabulary.list_overlap(top), m)
    flags.write.mode("overwrite").parquet(f"{out}/flags")
    saved = spark.read.parquet(f"{out}/flags")
    saved.select("token").write.mode("overwrite").text(f"{out}/union")
    saved.where(F.col("shared")).select("token").write.mode("overwrite").text(f"{out}/shared")
    return saved


def top_list_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of each pair of keywords' top-50 lists."""
    return vocabulary.list_jaccard(top_terms(spark, tables_dir))


def keyword_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based numbering of the scored keywords in code-point order."""
    return vocabulary.label_index(ScoringInputs(spark, tables_dir).scores(), "keyword")


def vocabulary_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based numbering of the scored terms in code-point order."""
    return vocabulary.label_index(ScoringInputs(spark, tables_dir).scores(), "token")


# --------------------------------------------------------------------- vectors

def class_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse class vector and norm of every scored keyword."""
    return vectors.class_vectors(ScoringInputs(spark, tables_dir).scores())


def presence_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary vector over the scored vocabulary for each class-document pair."""
    s = ScoringInputs(spark, tables_dir)
    return vectors.presence_vectors(s.corpus_pairs(), s.current(), s.scores())


def weighted_doc_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document term weighted by its class's score."""
    s = ScoringInputs(spark, tables_dir)
    return vectors.weighted_doc_vectors(s.corpus_pairs(), s.current(), s.scores())


def class_document_vector_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document vector paired with its keyword's class vector."""
    s = ScoringInputs(spark, tables_dir)
    return vectors.class_document_pairs(s.corpus_pairs(), s.current(), s.scores())


def document_keyword_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of each linked document with its keyword's class vector."""
    s = ScoringInputs(spark, tables_dir)
    return vectors.document_similarity(s.corpus_pairs(), s.current(), s.scores())


def nearest_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most similar keyword for every tokenized document, linked or not."""
    s = ScoringInputs(spark, tables_dir)
    return vectors.nearest_keyword(s.current(), s.scores(), s.membership())


# ---------------------------------------------------------------- raw text

def raw_text_top_terms(spark: SparkSession, tables_dir: str, k: int = scoring.TOP_K) -> DataFrame:
    """Raw posts to the top-k terms per keyword in one job.

    Every post is annotated to its clean token string, which takes the place
    of the stored token rows; the rest is the scoring job unchanged.
    """
    from termscope.plans.annotation import Annotator
    s = ScoringInputs(spark, tables_dir)
    strings = Annotator(s.t).clean_strings()
    cc = scoring.class_counts_from_strings(s.index, s.links, s.content, strings).materialized()
    return _top_table(scoring.class_tfidf(cc), k)


def keyword_rising_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 terms that gained most in each keyword's posts from one year to the next."""
    s = ScoringInputs(spark, tables_dir)
    posts = s.t.doc_content
    dated = posts.select("content_index", "trimmed_link_id", F.year(utc_date(posts, "fetched_at")).alias("year"))
    return scoring.rising_terms(s.current(), dated, linking.thread_keywords(s.index, s.links))
