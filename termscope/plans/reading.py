"""Jobs that find text to read: searches, key sentences of each keyword, and terms made of two words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termscope.operators import digest, linking, phrases, search
from termscope.plans.annotation import Annotator
from termscope.plans.scoring import ScoringInputs
from termscope.sources.tables import Tables, bounded_broadcast

QUESTIONS = ("joint pain after infusion", "no response to checkpoint inhibitor", "itching and rash")


def post_search(spark: SparkSession, tables_dir: str, questions: Sequence[str] = QUESTIONS, k: int = 50) -> DataFrame:
    """The k posts that best match each question in plain words."""
    return search.search_posts(Tables(spark, tables_dir).doc_content, questions, k)


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs that posts use as one term, to extend the phrase dictionary and the search keywords."""
    t = Tables(spark, tables_dir)
    return phrases.corpus_phrases(Annotator(t).clean(), t.entity_phrases)


def keyword_key_sentences(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k sentences of each keyword's posts that best show its distinctive terms, to read and quote."""
    s = ScoringInputs(spark, tables_dir)
    ann = Annotator(s.t)
    best = digest.key_sentences(ann.sentences(), ann.clean(), s.content,
                                linking.thread_keywords(s.index, s.links), s.scores(), k).checkpoint()
    quoted = s.t.doc_content.join(bounded_broadcast(best.select("content_index").distinct()), "content_index", "left_semi")
    return (Annotator(s.t, quoted).sentences().join(bounded_broadcast(best), ["content_index", "sentence_id"])
            .select("keyword", "rank", "content_index", "sentence_id", "sentence", "score"))
