"""Annotation stages on small hand-built tables, checked against plain Python.

The posts and dictionaries below are made up for the test. They include odd
rows: a null post, an empty one, one of only whitespace, repeated dictionary
keys, non-ASCII letters and punctuation runs. Each stage's Spark result is
compared with a direct Python computation of the same rule.
"""

from __future__ import annotations

import os

import pytest
import regex
from pyspark.sql import types as T

from termscope.functions import text as P
from termscope.plans import annotation as jobs
from termscope.plans import sentiment as sentiment_jobs

POSTS = [
    (1, 10, "The patient has lung cancer. She was treated with chemotherapy!  Not very good news..."),
    (2, 10, "Brest cancer screening saves lives.\nAsk your doctor about it"),
    (3, 11, None),
    (4, 11, ""),
    (5, 12, "   \t  "),
    (6, 12, "Café au lait spots? Neurofibromatosis type one; C++ code 42 times."),
    (7, 13, "Small cell lung cancer and non small cell lung cancer differ. Very bad. Not bad at all!"),
    (8, 13, "Tretment of leukemia is hard, I think the tretment works."),
]

VOCAB = [("the", 100), ("patient", 20), ("cancer", 50), ("breast", 30), ("breast", 10), ("treatment", 25),
         ("treated", 5), ("screening", 8), ("doctor", 9), ("leukemia", 4), ("lung", 12), ("good", 40),
         ("bad", 30), ("works", 6), ("hard", 7), ("think", 7), ("brent", 2), ("treatments", 3)]
BIGRAMS = [("the", "treatment", 9), ("the", "treatment", 9), ("of", "leukemia", 3), ("breast", "cancer", 20),
           ("brent", "cancer", 1)]
LEMMAS = [("was", "be"), ("treated", "treat"), ("lives", "life"), ("lives", "live"), ("saves", "save"),
          ("spots", "spot"), ("differ", "differ"), ("works", "work")]
STOPS = [("the",), ("has",), ("she",), ("with",), ("about",), ("it",), ("your",), ("and",), ("the",), ("is",),
         ("of",), ("i",), ("at",), ("all",)]
VECTORS = [("cancer", [0.5] * 48), ("lung", [0.25] * 48), ("patient", None)]
PHRASES = [("lung cancer", "Cancer"), ("small cell lung cancer", "Cancer"), ("Breast Cancer", "Cancer"),
           ("chemotherapy", "Treatment"), ("leukemia", "Cancer"), ("leukemia", "Blood")]
LEXICON = [("good", 1.9, 0.7, 0.6), ("bad", -2.5, -0.7, 0.667), ("saves", 1.0, None, None),
           ("hard", -0.4, -0.29, 0.54), ("good", 2.1, 0.7, 0.6)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("annotation-tables"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(d, f"{name}.parquet"))

    save("doc_content", [(i, t, c, None) for i, t, c in POSTS],
         "content_index long, trimmed_link_id long, content string, fetched_at timestamp")
    save("spell_vocab", VOCAB, "word string, n long")
    save("word_bigrams", BIGRAMS, "left_word string, right_word string, n long")
    save("lemma_forms", LEMMAS, "form string, lemma string")
    save("stop_list", STOPS, "word string")
    save("word_vectors", VECTORS, T.StructType([T.StructField("word", T.StringType()),
                                                T.StructField("embedding", T.ArrayType(T.FloatType()))]))
    save("entity_phrases", PHRASES, "phrase string, entity string")
    save("sentiment_lexicon", LEXICON, "word string, valence double, polarity double, subjectivity double")
    return d


# ------------------------------------------------------------- plain Python

def py_sentences(text):
    out, pos = [], 0
    for m in regex.finditer(P.SENTENCE, text):
        piece = m.group(0)
        stripped = piece.lstrip()
        lead = len(piece) - len(stripped)
        s = stripped.rstrip()
        if s:
            out.append((m.start() + lead, s))
        pos = m.end()
    return [(i, b, b + len(s) - 1, s) for i, (b, s) in enumerate(out)]


def py_tokens(text):
    toks = []
    for sid, b, _, s in py_sentences(text):
        for k, m in enumerate(regex.finditer(P.TOKEN, s)):
            tok = m.group(0).lstrip()
            begin = b + m.end() - len(tok)
            toks.append((sid, k, begin, begin + len(tok) - 1, tok))
    return toks


def lev1(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def py_checked(tokens):
    vocab = {}
    for w, n in VOCAB:
        vocab[w] = max(n, vocab.get(w, n))
    bigram = {}
    for lw, rw, n in BIGRAMS:
        bigram[(lw, rw)] = max(n, bigram.get((lw, rw), n))
    out = []
    by_sentence = {}
    for t in tokens:
        by_sentence.setdefault(t[0], []).append(t)
    for sid, toks in by_sentence.items():
        for i, (_, k, _, _, tok) in enumerate(toks):
            lc = tok.lower()
            checked = tok
            if regex.fullmatch(r"\p{L}{4,}", tok) and lc not in vocab:
                prev = toks[i - 1][4].lower() if i > 0 else None
                nxt = toks[i + 1][4].lower() if i + 1 < len(toks) else None
                cands = [w for w in vocab if lev1(lc, w)]
                if cands:
                    def key(w):
                        s = bigram.get((prev, w), 0) + bigram.get((w, nxt), 0)
                        return (-s, -vocab[w], w)
                    best = min(cands, key=key)
                    f = tok[0]
                    checked = best[0].upper() + best[1:] if f == f.upper() and f != f.lower() else best
            out.append((sid, k, tok, checked))
    return out


def py_clean(text):
    lemma = {}
    for f, l in LEMMAS:
        lemma[f] = min(l, lemma.get(f, l))
    stops = {w for (w,) in STOPS}
    rows = []
    for sid, k, tok, checked in py_checked(py_tokens(text)):
        lem = lemma.get(checked, checked)
        normal = regex.sub(P.STRIP, "", lem)
        clean = bool(normal) and normal.lower() not in stops
        rows.append((sid, k, tok, checked, lem, normal or None, clean))
    return rows


def py_tags(text):
    table = {}
    for phrase, ent in PHRASES:
        pieces = [regex.sub(P.STRIP, "", p).lower() for p in phrase.split()]
        pieces = [p for p in pieces if p]
        key = " ".join(pieces)
        table[(key, len(pieces))] = min(ent, table.get((key, len(pieces)), ent))
    longest = max(n for _, n in table)
    tags = {}
    sentences = {}
    for sid, k, *_, normal, clean in py_clean(text):
        if clean:
            sentences.setdefault(sid, []).append((k, normal.lower()))
    for sid, toks in sentences.items():
        i = 0
        while i < len(toks):
            match = None
            for n in range(min(longest, len(toks) - i), 0, -1):
                key = " ".join(w for _, w in toks[i:i + n])
                if (key, n) in table:
                    match = (n, table[(key, n)])
                    break
            if match:
                n, ent = match
                for j in range(n):
                    tags[(sid, toks[i + j][0])] = ("B-" if j == 0 else "I-") + ent
                i += n
            else:
                tags[(sid, toks[i][0])] = "O"
                i += 1
    return tags


def texts():
    return {i: (c or "") for i, _, c in POSTS}


# -------------------------------------------------------------------- tests

def test_document_spans_cover_whole_text(spark, tables):
    rows = {r.content_index: r for r in jobs.document_spans(spark, tables).collect()}
    for i, text in texts().items():
        assert rows[i].begin_pos == 0 and rows[i].end_pos == len(text) - 1 and rows[i].text == text


def test_sentences_match_python(spark, tables):
    got = sorted(tuple(r) for r in jobs.sentence_split(spark, tables).collect())
    want = sorted((i, *s) for i, t in texts().items() for s in py_sentences(t))
    assert got == want
    for i, sid, b, e, s in got:
        assert texts()[i][b:e + 1] == s


def test_abbreviations_do_not_end_sentences(spark, tables):
    from termscope.operators import annotate as A
    docs = spark.createDataFrame([(1, "Dr. Smith saw Mr. Jones. Then he left.")], "content_index long, text string")
    got = [r.sentence for r in A.sentences(docs, ["Dr", "Mr"]).orderBy("sentence_id").collect()]
    assert got == ["Dr. Smith saw Mr. Jones.", "Then he left."]


def test_tokens_match_python(spark, tables):
    got = sorted(tuple(r) for r in jobs.tokenize_sentences(spark, tables).collect())
    want = sorted((i, *t) for i, x in texts().items() for t in py_tokens(x))
    assert got == want
    for i, _, _, b, e, tok in got:
        assert texts()[i][b:e + 1] == tok


def test_spelling_matches_brute_force(spark, tables):
    got = sorted((r.content_index, r.sentence_id, r.token_pos, r.token, r.checked)
                 for r in jobs.spell_correct(spark, tables).collect())
    want = sorted((i, *c) for i, x in texts().items() for c in py_checked(py_tokens(x)))
    assert got == want
    fixed = {(r[3], r[4]) for r in got if r[3] != r[4]}
    assert ("Brest", "Breast") in fixed and ("Tretment", "Treatment") in fixed


def test_clean_tokens_match_python(spark, tables):
    got = sorted((r.content_index, r.sentence_id, r.token_pos, r.normal)
                 for r in jobs.remove_stop_words(spark, tables).collect())
    want = sorted((i, sid, k, normal) for i, x in texts().items()
                  for sid, k, _, _, _, normal, clean in py_clean(x) if clean)
    assert got == want


def test_clean_strings_keep_every_document(spark, tables):
    got = {r.content_index: r.clean_tokens for r in jobs.clean_token_strings(spark, tables).collect()}
    want = {i: " ".join(r[5] for r in py_clean(x) if r[6]) for i, x in texts().items()}
    assert got == want
    assert got[3] == "" and got[4] == "" and got[5] == ""


def test_token_vectors_flag_unknown_words(spark, tables):
    rows = jobs.token_vectors(spark, tables).collect()
    for r in rows:
        assert len(r.embedding) == 48
        known = r.normal.lower() in ("cancer", "lung")
        assert r.is_oov is (not known)
        assert (sum(r.embedding) > 0) is known


def test_entity_tags_match_longest_match(spark, tables):
    got = {(r.content_index, r.sentence_id, r.token_pos): r.tag for r in jobs.entity_tags(spark, tables).collect()}
    want = {(i, *k): v for i, x in texts().items() for k, v in py_tags(x).items()}
    assert got == want
    # 'leukemia' is listed under two types; the smaller name by code point wins.
    assert "B-Blood" in got.values()


def test_entity_chunks_slice_original_text(spark, tables):
    chunks = jobs.entity_chunks(spark, tables).collect()
    by_doc = {}
    for c in chunks:
        assert texts()[c.content_index][c.begin_pos:c.end_pos + 1] == c.chunk
        by_doc.setdefault(c.content_index, []).append(c.chunk)
    assert "small cell lung cancer" in by_doc[7] and "lung cancer" in by_doc[1]
    assert "Brest cancer" in by_doc[2]


def test_nested_documents_agree_with_stages(spark, tables):
    docs = {r.content_index: r for r in jobs.annotate_documents(spark, tables).collect()}
    strings = {r.content_index: r.clean_tokens for r in jobs.clean_token_strings(spark, tables).collect()}
    assert set(docs) == set(strings)
    for i, r in docs.items():
        assert r.clean_tokens == strings[i]
        assert len(r.tokens) == len(py_tokens(texts()[i]))


def test_batch_ranges_concatenate_to_whole(spark, tables):
    whole = {r.content_index: r.clean_tokens for r in jobs.clean_token_strings(spark, tables).collect()}
    parts = jobs.batch_train_concat(spark, tables, size=3).collect()
    assert {r.content_index: r.clean_tokens for r in parts} == whole
    for r in parts:
        assert r.range_low <= r.content_index < r.range_low + 3
    one = jobs.annotate_id_range(spark, tables, 2, 5).collect()
    assert sorted(r.content_index for r in one) == [2, 3, 4]


def test_sentiment_rules(spark, tables):
    rows = {r.content_index: r for r in sentiment_jobs.document_valence(spark, tables).collect()}
    # post 7: "Very bad." gives -(2.5 + 0.3); "Not bad at all!" gives -2.5 * -0.75.
    s = -(2.5 + 0.3) + (-2.5 * -0.75)
    assert rows[7].valence_sum == pytest.approx(s)
    assert rows[7].compound == pytest.approx(s / (s * s + 15.0) ** 0.5)
    assert rows[3].compound == 0.0 and rows[3].n_pos == 0
    pol = {r.content_index: r for r in sentiment_jobs.document_polarity(spark, tables).collect()}
    assert pol[7].polarity == pytest.approx(-0.7)
    # post 2 matches only 'saves', whose polarity is null
    assert pol[2].polarity == 0.0


def test_partitions_follow_the_size_of_the_texts(spark):
    """Long texts that compress well are still spread, so that the tokens of a partition fit in memory."""
    from termscope.operators import annotate as A
    content = spark.range(40).selectExpr("id AS content_index", "repeat('word ', 200000) AS content")
    docs = A.documents(content)
    assert docs.rdd.getNumPartitions() * A.PARTITION_BYTES >= 40 * 1_000_000
    assert docs.select("content_index").distinct().count() == 40


def _files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def test_nested_documents_save_no_token_rows(spark, tables):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = _files(folder)
    assert jobs.annotate_documents(spark, tables).count() == len(POSTS)
    assert _files(folder) == before
