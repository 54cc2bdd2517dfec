"""Keyword sentiment views agree with each other over the generated tables."""

from __future__ import annotations

import os

import pytest

from termscope.plans import sentiment as jobs
from termscope.plans.scoring import keyword_membership


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_monthly_activity_adds_up_to_keyword_profile(spark, data_root, name):
    d = os.path.join(data_root, name)
    profile = {r.keyword: r for r in jobs.keyword_sentiment(spark, d).collect()}
    months = {}
    for r in jobs.keyword_monthly_activity(spark, d).collect():
        m = months.setdefault(r.keyword, [0, 0.0, 0.0])
        m[0] += r.n_posts
        m[1] += r.mean_compound * r.n_posts
        m[2] += r.share_negative * r.n_posts
    assert set(months) == set(profile)
    for k, (n, s, neg) in months.items():
        assert n == profile[k].n_docs
        assert s / n == pytest.approx(profile[k].mean_compound, abs=1e-9)
        assert neg / n == pytest.approx(profile[k].share_negative, abs=1e-9)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_keyword_profile_equals_means_over_member_posts(spark, data_root, name):
    d = os.path.join(data_root, name)
    scores = {r.content_index: r for r in jobs.corpus_sentiment(spark, d).collect()}
    members = {}
    for r in keyword_membership(spark, d).collect():
        members.setdefault(r.keyword, []).append(scores[r.content_index])

    def mean(values):
        values = [v for v in values if v is not None]
        return pytest.approx(sum(values) / len(values), abs=1e-9) if values else None

    profile = jobs.keyword_sentiment(spark, d).collect()
    assert {r.keyword for r in profile} == set(members)
    for r in profile:
        posts = members[r.keyword]
        assert r.n_docs == len(posts)
        assert r.mean_compound == mean([p.compound for p in posts])
        assert r.mean_polarity == mean([p.polarity for p in posts])
        assert r.mean_subjectivity == mean([p.subjectivity for p in posts])
        assert r.share_negative == mean([float(p.compound < 0) for p in posts])
