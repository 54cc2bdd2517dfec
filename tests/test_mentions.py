"""Replaced annotation stages, and jobs over entity mentions against plain Python over the tagged tokens."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from termscope.operators import annotate as A
from termscope.plans import annotation, scoring
from termscope.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture
def named(spark, tables):
    """Name and type of every mention, in order, by (content_index, sentence_id)."""
    found, last = defaultdict(list), None
    rows = annotation.entity_tags(spark, tables).orderBy("content_index", "sentence_id", "token_pos").collect()
    for r in rows:
        key = (r.content_index, r.sentence_id)
        if r.tag != "O":
            kind, entity = r.tag.split("-", 1)
            if kind == "B" or last != (key, entity):
                found[key].append((entity, []))
            found[key][-1][1].append(r.normal.lower())
            last = (key, entity)
        else:
            last = None
    return {key: {(entity, " ".join(words)) for entity, words in own} for key, own in found.items()}


def test_chunks_of_replaced_tagger(spark, tables):
    clean = annotation.remove_stop_words(spark, tables).where(F.col("normal").contains("+"))
    wanted = sorted((r.content_index, r.sentence_id, r.begin_pos, r.end_pos) for r in clean.collect())
    found = annotation.custom_tagger_chunks(spark, tables).orderBy("content_index", "chunk_id").collect()
    assert [(r.content_index, r.sentence_id, r.begin_pos, r.end_pos) for r in found] == wanted and wanted
    assert {r.entity for r in found} == {"Marker"}
    texts = {r.content_index: r.content for r in Tables(spark, tables).doc_content.collect()}
    assert all(texts[r.content_index][r.begin_pos:r.end_pos + 1] == r.chunk for r in found)


def test_every_stage_can_be_replaced(spark, tables):
    """Rules that do what the stage does, or nearly so, and note that they were asked."""
    t, asked = Tables(spark, tables), []

    def noting(name, rule):
        def run(rows):
            asked.append(name)
            return rule(rows)
        return run

    usual = annotation.Annotator(t)
    rules = {
        "documents": lambda rows: A.documents(rows).withColumn("text", F.upper("text")),
        "sentences": A.sentences,
        "tokens": A.tokenize,
        "spelling": lambda rows: rows.withColumn("checked", F.lower("token")),
        "lemmas": lambda rows: A.lemmatize(rows, t.lemma_forms),
        "normalization": A.normalize,
        "stop_words": lambda rows: rows.withColumn("is_clean", F.length("normal") > 5).na.fill(False, ["is_clean"]),
        "vectors": lambda rows: A.embed(rows, t.word_vectors),
        "tags": lambda rows: A.tag_entities(rows, t.entity_phrases),
        "chunks": lambda rows: A.chunk_entities(rows, usual.docs).withColumn("chunk", F.lower("chunk")),
    }
    changed = annotation.Annotator(t, stages={name: noting(name, rule) for name, rule in rules.items()})
    rows = annotation.annotated_documents(changed).collect()
    assert set(asked) == set(annotation.STAGES)
    assert len(rows) == t.doc_content.count()
    for r in rows:
        assert r.text == r.text.upper() and all(len(w) > 5 for w in r.clean_tokens.split())
        assert all(c.chunk == c.chunk.lower() for c in r.chunks)
        assert all((token.tag is not None) == token.is_clean for token in r.tokens)
    assert any(r.chunks for r in rows)


def test_faulty_stages_are_named(spark, tables):
    with pytest.raises(ValueError, match="no such stage"):
        annotation.Annotator(Tables(spark, tables), stages={"tagger": A.normalize})
    with pytest.raises(ValueError, match="checked"):
        annotation.Annotator(Tables(spark, tables), stages={"spelling": lambda rows: rows}).chunks()
