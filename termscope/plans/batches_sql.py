"""Reference SQL (DuckDB dialect) for the batch bookkeeping jobs.

Batches are 5,000-id ranges counted from the smallest content_index, each
named by its exclusive upper bound batch_end.
"""

from termscope.plans.scoring_sql import CURRENT

_LOW = "(SELECT min(content_index) FROM doc_content)"
_END = f"({_LOW} + (floor((content_index - {_LOW}) / 5000) + 1) * 5000)::BIGINT"

CORPUS_ID_BOUNDS = """
SELECT min(content_index) AS low, max(content_index) AS high, count(*) AS n_docs FROM doc_content"""

CORPUS_BATCH_COUNT = """
SELECT count(*) AS n_docs, ceil(count(*) / 10000)::BIGINT AS n_batches FROM doc_content"""

# The first 5,000-id range, the job's default.
ID_RANGE_SLICE = f"""
SELECT * FROM doc_content WHERE content_index >= {_LOW} AND content_index < {_LOW} + 5000"""

BATCH_ASSIGNMENT = f"SELECT content_index, {_END} AS batch_end FROM doc_content"

BATCH_STATUS = f"""
WITH docs AS (SELECT {_END} AS batch_end, count(*) AS n_docs FROM doc_content GROUP BY 1),
commits AS (
  SELECT batch_end, count(*) AS n_commits,
         arg_max(n_rows, (logged_at, coalesce(n_rows, -9223372036854775807))) AS committed_rows
  FROM batch_log WHERE status = 'committed' GROUP BY batch_end)
SELECT d.batch_end, d.n_docs, coalesce(c.n_commits, 0) AS n_commits, c.committed_rows,
       (c.committed_rows IS NULL OR c.committed_rows <> d.n_docs) AS pending
FROM docs d LEFT JOIN commits c USING (batch_end)"""

ANNOTATION_RESUME_PLAN = f"""
WITH status AS ({BATCH_STATUS})
SELECT d.content_index, d.batch_end
FROM (SELECT content_index, {_END} AS batch_end FROM doc_content) d
JOIN status s USING (batch_end) WHERE s.pending"""

WRITE_TOKEN_BATCHES = "WITH" + CURRENT + f"""
SELECT {_END} AS batch_end, count(*) AS n_rows
FROM cur WHERE content_index IN (SELECT content_index FROM doc_content) GROUP BY 1"""
