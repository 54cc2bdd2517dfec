"""Nearest neighbours, near copies and fingerprints against brute force."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from termscope.llm import near_copies
from termscope.llm.fingerprints import edited, fingerprint_edits, fingerprints, likeness
from termscope.llm.near_copies import near_copy_groups, one_of_each, signatures
from termscope.llm.neighbours import nearest


def test_nearest_neighbours_of_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(size=6).tolist()) for k in range(400)]
    rows += [(k, rows[7][1]) for k in range(400, 460)]  # one very common vector
    odd = [(900, None), (901, []), (902, [0.0] * 6), (903, [1.0, None] + [0.0] * 4), (904, [math.nan] * 6),
           (905, [math.inf] * 6), (None, [1.0] * 6), (910, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, id string")
    found = nearest(df, "vec_id % 10 = 0", k=5, block_rows=150, query_rows=20).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(by_query) == {k for k, _ in rows if k % 10 == 0}
    hits = 0
    for k, near in by_query.items():
        target = np.array(rows[k][1])
        wanted = sorted((float(np.sqrt(((np.array(v) - target) ** 2).sum())), i) for i, v in rows if i != k)[:5]
        assert len(near) == 5 and near == sorted(near)
        hits += len({i for _, i in near} & {i for _, i in wanted})
        if k >= 400:
            assert near == wanted  # ties go to the smallest ids
    assert hits >= 0.9 * 5 * len(by_query)
    assert nearest(df.limit(0), "true").count() == 0


def test_nearest_neighbours_of_repeated_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(k, rng.normal(size=6).tolist()) for k in range(100)]
    rows += [(k, rows[7][1]) for k in range(100, 104)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    often = spark.createDataFrame(rows * 2 + [rows[7]] * 12, "vec_id long, embedding array<double>")
    wanted, found = (sorted(map(tuple, nearest(df, "vec_id % 10 = 0", k=5).collect())) for df in (once, often))
    assert found == wanted and len(wanted) == 5 * 11


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 2 ** 63, 60).astype(np.uint64)
    x, y = rng.integers(0, 5, 60), rng.integers(0, 5, 60)
    a, b = signatures([(elements[w > 0], w[w > 0]) for w in (x, y)], 4096)
    both = (x > 0) & (y > 0)
    wanted = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(both))
    assert abs((a == b).mean() - wanted) < 0.04


def _words(rng, n):
    return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]


def _groups(texts, threshold=0.8):
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}
            for k, t in texts.items() if (w := (t or "").lower().split())}
    group = {k: k for k in texts}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("rounds", [0, 4])
def test_near_copies(spark, rounds):
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: None, 3: "three short words", 4: "Three short WORDS"}
    base = _words(rng, 400)
    for k in range(10, 50):  # a large group, its members edited in different places
        own = list(base)
        for _ in range(rng.randrange(12)):
            own[rng.randrange(len(own))] = "edit"
        texts[k] = " ".join(own)
    for k in range(100, 115):  # chains: each text is like the one before it
        base = base[10:] + _words(rng, 10)
        texts[k] = " ".join(base)
    texts |= {k: " ".join(_words(rng, 100)) for k in range(200, 220)}
    df = spark.createDataFrame([(k, t, 1, b"") for k, t in texts.items()], "doc_id long, text string, id int, node binary")
    found = {r.doc_id: r.class_id for r in near_copy_groups(df, rounds=rounds).collect()}
    assert found == _groups(texts)
    kept = one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_near_copies_at_the_edge_of_a_large_group(spark):
    """Texts too far from the original may still be like each other, or like a shortened text."""
    rng = random.Random(5)
    base, texts = _words(rng, 150), {}
    texts[0] = " ".join(base)
    for k in range(1, 120, 2):
        own = list(base)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(len(own))] = _words(rng, 1)[0]
        own = own[:150 - rng.choice([0, 0, 10, 25, 40])]
        texts[k] = " ".join(own)
        own[rng.randrange(len(own))] = "edit"
        texts[k + 1] = " ".join(own)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_copy_groups(df).collect()}
    assert found == _groups(texts)
    assert len(set(found.values())) > 5


def test_near_copies_compare_few_pairs_of_a_large_family(spark, monkeypatch):
    """Texts too far from their original to be its copies are not compared with each other one by one."""
    rng = random.Random(7)
    base = _words(rng, 150)
    texts = {0: " ".join(base)}
    for k in range(1, 500):
        own = list(base)
        for at in rng.sample(range(150), rng.randrange(1, 10)):
            own[at] = _words(rng, 1)[0]
        texts[k] = " ".join(own if k % 50 else own[:115])
    compared, similar = [], near_copies._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(near_copies, "_similar", counted)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_copy_groups(df).collect()}
    assert found == _groups(texts)
    assert sum(compared) < 4 * len(texts)


def test_texts_meet_in_rare_differences_from_their_lead(spark):
    """A line that the whole family has added doesn't bring its texts together one by one."""
    lead, line = np.arange(1000, dtype="<u4"), np.arange(2000, 2010, dtype="<u4")
    sets = {b"lead": lead} | {b"text%d" % k: np.concatenate((lead[50:], line, np.arange(80, dtype="<u4") + 10_000 * (k + 1)))
                              for k in range(40)}
    df = spark.createDataFrame([(k, bytearray(s.tobytes())) for k, s in sets.items()], "node binary, shingles binary")
    pairs = df.selectExpr("CAST('lead' AS binary) AS a", "node AS b")
    few = [r.few for r in near_copies._beside_leads(pairs, df, 0.8).collect() if r.b != b"lead"]
    assert len(few) == 40 and all(few)
    assert max(Counter(d for f in few for d in f).values()) == 1


def test_near_copies_that_repeat_a_passage(spark):
    """Sets of shingles don't tell how often a passage occurs, so such texts are near copies."""
    rng, texts = random.Random(9), {}
    for k in range(0, 40, 2):
        words = _words(rng, 400)
        texts[k], texts[k + 1] = " ".join(words), " ".join(words + words[-80:] * 9)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_copy_groups(df).collect()}
    assert found == {k: k - k % 2 for k in texts}


def test_near_copies_of_odd_rows(odd_documents):
    rows = near_copy_groups(odd_documents).collect()
    assert len(rows) == odd_documents.where("doc_id IS NOT NULL").count()
    groups = {r.doc_id: r.class_id for r in rows}
    assert groups[7] == groups[8] == 7 and groups[0] == 0 and groups[1] == 1 and groups[9] == 9
    kept = Counter(r.doc_id for r in one_of_each(odd_documents).collect())
    assert 8 not in kept and kept[3] == 1 and kept[None] == 1
    assert near_copy_groups(odd_documents.limit(0)).count() == one_of_each(odd_documents.limit(0)).count() == 0


def _likeness(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_fingerprints_estimate_generalized_jaccard():
    a, b = "x " * 9 + "y " * 3 + "z u v w", "x " * 4 + "y " * 5 + "z q r"
    left, right = fingerprints([a, b], 8192)
    assert abs(likeness(left, right) - _likeness(a, b)) < 0.03
    assert (fingerprints([a, b, "???"])[0] == fingerprints([a])[0]).all()


@pytest.mark.parametrize("parts", [2, 6, 8, 12])
def test_successors_across_ranges(spark, parts):
    texts = {3 * k: f"word{k} " * (k % 7 + 1) for k in range(300)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(parts)
    found = {r.doc_id: r.edited_sha256 for r in fingerprint_edits(df, samples=4).collect()}
    assert found == {k: hashlib.sha256(edited(t, texts[(k - 3) % 900]).encode()).hexdigest() for k, t in texts.items()}


def test_edits_use_the_next_document(odd_documents):
    rows = fingerprint_edits(odd_documents).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_documents.collect())
    ids = sorted((i for i in texts if i is not None), reverse=True) + [None]
    following = dict(zip(ids, ids[1:] + ids[:1]))
    for r in rows:
        text = texts[r.doc_id]
        options = {edited(text, texts[following[r.doc_id]]), edited(text, text)}  # ids may repeat
        assert r.edited_sha256 in {hashlib.sha256(t.encode()).hexdigest() for t in options}
        assert r.n_chars == len(text) and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert fingerprint_edits(odd_documents.limit(0)).count() == 0
    assert fingerprint_edits(odd_documents.where("doc_id = 5")).first().near_next == 1
