"""Search, phrases, key sentences, assertions, prototypes and sites against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from termscope.plans import annotation, reading, scoring
from termscope.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def by_sentence(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.content_index, r.sentence_id, r.token_pos)):
        found[r.content_index, r.sentence_id].append(r)
    return found


def test_corpus_phrases(spark, tables):
    pairs, docs = Counter(), defaultdict(set)
    for (doc, _), own in by_sentence(annotation.remove_stop_words(spark, tables).collect()).items():
        for a, b in zip(own, own[1:]):
            if b.token_pos == a.token_pos + 1:
                pairs[a.normal.lower(), b.normal.lower()] += 1
                docs[a.normal.lower(), b.normal.lower()].add(doc)
    left, right, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        left[a] += n
        right[b] += n
    known = {tuple(w for p in r.phrase.split() if (w := "".join(c for c in p if c.isalpha() or c == "+").lower()))
             for r in Tables(spark, tables).entity_phrases.collect()}
    wanted = {}
    for (x, y), n in pairs.items():
        a, b = left[x], right[y]
        cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
        strength = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        if n * total > a * b and strength >= 10.83:
            wanted[x, y] = (n, len(docs[x, y]), pytest.approx(strength, rel=1e-6), (x, y) in known)
    found = {(r.left_word, r.right_word): tuple(r)[2:] for r in reading.corpus_phrases(spark, tables).collect()}
    assert found == wanted and found


def test_known_phrases(spark):
    """Made-up posts: a listed pair, an unlisted one, and a pair that a number parts."""
    from termscope.operators.phrases import corpus_phrases
    sentences = [["Chest", "pain", "eases"], ["gamma", "knife", "helps"], ["week", None, "two"], ["pain", "helps", "gamma"]] * 9
    rows = [(k, 0, at, w) for k, own in enumerate(sentences) for at, w in enumerate(own) if w]
    clean = spark.createDataFrame(rows, "content_index long, sentence_id int, token_pos int, normal string")
    listed = spark.createDataFrame([("chest-- Pain!", "Symptom"), ("knife gamma", "Procedure")], "phrase string, entity string")
    found = {(r.left_word, r.right_word): (r.n, r.n_docs, r.known) for r in corpus_phrases(clean, listed).collect()}
    assert found["chest", "pain"] == (9, 9, True) and found["gamma", "knife"] == (9, 9, False)
    assert ("week", "two") not in found


def test_post_search(spark, tables):
    posts = defaultdict(list)
    for r in annotation.tokenize_sentences(spark, tables).collect():
        if any(c.isalnum() for c in r.token):
            posts[r.content_index].append(r.token.lower())
    texts = {r.content_index: r.content for r in Tables(spark, tables).doc_content.collect()}
    average = sum(map(len, posts.values())) / len(posts)
    counts = {doc: Counter(own) for doc, own in posts.items()}
    questions = [*reading.QUESTIONS, "Rash, RASH!", "zzzz", "", "itching and rash"]
    found = defaultdict(list)
    for r in reading.post_search(spark, tables, questions).orderBy("question", "rank").collect():
        found[r.question].append((r.rank, r.content_index, round(r.score, 7), r.content))
    for question in set(questions):
        scores = Counter()
        for w in set(re.findall(r"\w+", question.lower())):
            df = sum(w in own for own in counts.values())
            for doc, own in counts.items():
                if f := own[w]:
                    scores[doc] += (math.log(1 + (len(posts) - df + 0.5) / (df + 0.5)) * 2.2 * f
                                    / (f + 1.2 * (0.25 + 0.75 * len(posts[doc]) / average)))
        best = sorted(scores, key=lambda doc: (-round(scores[doc], 9), doc))[:50]
        assert found[question] == [(k, doc, round(scores[doc], 7), texts[doc]) for k, doc in enumerate(best, 1)]
    assert found["Rash, RASH!"]


def test_keyword_key_sentences(spark, tables):
    weights, posts = defaultdict(dict), defaultdict(set)
    for r in scoring.class_tfidf_scores(spark, tables).collect():
        weights[r.keyword][r.token] = r.tfidf
    vocabulary = {w for own in weights.values() for w in own}
    for r in scoring.keyword_membership(spark, tables).collect():
        posts[r.content_index].add(r.keyword)
    texts = {(r.content_index, r.sentence_id): r.sentence for r in annotation.sentence_split(spark, tables).collect()}
    norms = {k: math.sqrt(sum(x * x for x in own.values())) for k, own in weights.items()}
    scores, seen = defaultdict(list), set()
    for key, own in sorted(by_sentence(annotation.remove_stop_words(spark, tables).collect()).items()):
        terms = {r.normal for r in own} & vocabulary
        if len(terms) < 5:
            continue
        for k in posts[key[0]] & set(weights):
            copy = k, re.sub(r"\s+", " ", texts[key])
            if copy not in seen:
                seen.add(copy)
                total = sum(weights[k].get(w, 0) for w in terms)
                if total > 0:
                    scores[k].append((-round(total / norms[k] / math.sqrt(len(terms)), 12), *key))
    wanted = {(k, n, doc, at, texts[doc, at]): -s for k, own in scores.items()
              for n, (s, doc, at) in enumerate(sorted(own)[:10], 1)}
    found = {tuple(r)[:5]: r.score for r in reading.keyword_key_sentences(spark, tables).collect()}
    assert found == pytest.approx(wanted, abs=1e-11) and found
