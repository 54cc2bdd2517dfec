"""Linking and scoring jobs compared with their reference SQL run in DuckDB.

Each job runs over the smallest generated tables and over the odd tables
(nulls, repeated rows and repeated keys), and must return the same rows as
the plain SQL statement of what it computes.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from termscope.plans import scoring as jobs
from termscope.plans import scoring_sql as sql

CASES = {
    "resolve_links": (jobs.resolve_links, sql.RESOLVE_LINKS),
    "thread_keyword_sets": (jobs.thread_keyword_sets, sql.THREAD_KEYWORD_SETS),
    "keyword_membership": (jobs.keyword_membership, sql.KEYWORD_MEMBERSHIP),
    "current_doc_tokens": (jobs.current_doc_tokens, sql.CURRENT_DOC_TOKENS),
    "class_corpus": (jobs.class_corpus, sql.CLASS_CORPUS),
    "class_term_counts": (jobs.class_term_counts, sql.CLASS_TERM_COUNTS),
    "class_token_totals": (jobs.class_token_totals, sql.CLASS_TOKEN_TOTALS),
    "class_frequency": (jobs.class_frequency, sql.CLASS_FREQUENCY),
    "inverse_class_frequency": (jobs.inverse_class_frequency, sql.INVERSE_CLASS_FREQUENCY),
    "class_term_frequency": (jobs.class_term_frequency, sql.CLASS_TERM_FREQUENCY),
    "class_tfidf_scores": (jobs.class_tfidf_scores, sql.CLASS_TFIDF_SCORES),
    "class_tfidf_band80": (jobs.class_tfidf_band80, sql.CLASS_TFIDF_BAND80),
    "ranked_scores": (jobs.ranked_scores, sql.RANKED_SCORES),
    "scores_preview": (jobs.scores_preview, sql.SCORES_PREVIEW),
    "scored_keywords": (jobs.scored_keywords, sql.SCORED_KEYWORDS),
    "keyword_top10_lists": (jobs.keyword_top10_lists, sql.KEYWORD_TOP10_LISTS),
    "top_list_overlap": (jobs.top_list_overlap, sql.TOP_LIST_OVERLAP),
    "union_vocabulary": (jobs.union_vocabulary, sql.UNION_VOCABULARY),
    "shared_vocabulary": (jobs.shared_vocabulary, sql.SHARED_VOCABULARY),
    "top_list_jaccard": (jobs.top_list_jaccard, sql.TOP_LIST_JACCARD),
    "keyword_label_index": (jobs.keyword_label_index, sql.KEYWORD_LABEL_INDEX),
    "vocabulary_label_index": (jobs.vocabulary_label_index, sql.VOCABULARY_LABEL_INDEX),
    "class_vectors": (jobs.class_vectors, sql.CLASS_VECTORS),
    "presence_vectors": (jobs.presence_vectors, sql.PRESENCE_VECTORS),
    "weighted_doc_vectors": (jobs.weighted_doc_vectors, sql.WEIGHTED_DOC_VECTORS),
    "class_document_vector_pairs": (jobs.class_document_vector_pairs, sql.CLASS_DOCUMENT_VECTOR_PAIRS),
    "document_keyword_similarity": (jobs.document_keyword_similarity, sql.DOCUMENT_KEYWORD_SIMILARITY),
    "nearest_keyword": (jobs.nearest_keyword, sql.NEAREST_KEYWORD),
}


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no tables in {d}")
    return d


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_dir, name):
    job, statement = CASES[name]
    assert_same(job(spark, tables_dir), statement, tables_dir)


def test_saved_top_terms_match_sql(spark, tables_dir, out_dir):
    df = jobs.keyword_top_terms(spark, tables_dir, out_dir=out_dir)
    assert_same(df, sql.KEYWORD_TOP_TERMS, tables_dir)


def test_linked_token_export_matches_sql(spark, tables_dir, out_dir):
    df = jobs.linked_token_export(spark, tables_dir, out_dir=out_dir)
    assert_same(df, sql.LINKED_TOKEN_EXPORT, tables_dir)


def test_vocabulary_files_round_trip(spark, tables_dir, out_dir):
    flags = jobs.keyword_vocabulary_files(spark, tables_dir, out_dir=out_dir)
    union = sorted(r[0] for r in spark.read.text(f"{out_dir}/union").collect())
    shared = sorted(r[0] for r in spark.read.text(f"{out_dir}/shared").collect())
    assert union == sorted(r.token for r in flags.collect())
    assert set(shared) <= set(union)
    k = jobs.scored_keywords(spark, tables_dir).count()
    overlap = {r.token: r.n_classes for r in jobs.top_list_overlap(spark, tables_dir).collect()}
    assert sorted(overlap) == union
    assert shared == sorted(t for t, n in overlap.items() if n >= k)
