"""The raw-text scoring job equals the stored-token scoring job over annotated strings.

Annotating the posts and saving their clean strings as a token table, then
running the reference SQL of the top-50 job over it, must give exactly what
the one-job raw-text path returns.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from termscope.plans import scoring as jobs
from termscope.plans import scoring_sql as sql
from termscope.plans.annotation import clean_token_strings


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_raw_text_equals_scoring_of_annotated_strings(spark, data_root, tmp_path, name):
    src = os.path.join(data_root, name)
    d = str(tmp_path / "tables")
    for t in ("keyword_index", "link_map", "doc_content"):
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(os.path.join(d, f"{t}.parquet"))
    (clean_token_strings(spark, src)
     .withColumn("written_at", F.lit(datetime.datetime(2024, 1, 1)))
     .write.parquet(os.path.join(d, "doc_tokens.parquet")))
    assert_same(jobs.raw_text_top_terms(spark, src), sql.KEYWORD_TOP_TERMS, d)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_raw_text_matches_sql(spark, data_root, name):
    d = os.path.join(data_root, name)
    assert_same(jobs.raw_text_top_terms(spark, d), sql.RAW_TEXT_TOP_TERMS, d)
