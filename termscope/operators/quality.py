"""Input checks: the rows of the raw tables that scoring cannot use, each with a reason.

Every check is a filter or an anti-join over one table, so each runs where the
rows are read. Superseded token rows are found by counting versions per
document (aggregated before the shuffle) rather than by sorting each
document's rows, so a document rewritten very many times is not one task's
work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termscope.functions.text import is_blank

# Rows repeated per output row are produced in chunks of at most this many,
# spread over tasks, so no single huge count is expanded inside one task.
REPEAT_CHUNK = 100_000

QUARANTINE_COLUMNS = ["source", "id", "reason"]


def repeat_rows(df: DataFrame, times_col: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row of df repeated by its times_col value (none when <= 0), without times_col.

    Counts are cut into chunks of at most `chunk`; chunks are spread over
    tasks before being expanded.
    """
    cols = [c for c in df.columns if c != times_col]
    n_chunks = F.ceil(F.col("_times") / F.lit(chunk))
    pieces = (df.withColumn("_times", F.col(times_col).cast("long")).drop(times_col)
              .where(F.col("_times") > 0)
              .withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks.cast("long") - 1)))
              .withColumn("_len", F.least(F.lit(chunk).cast("long"), F.col("_times") - F.col("_c") * chunk)))
    pieces = pieces.repartition(*[F.col(c) for c in cols], F.col("_c"))
    return (pieces.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len"))))
            .select(*cols))


def _fault(df: DataFrame, source: str, id_col: str, reason: str, cond: Column | None = None) -> DataFrame:
    rows = df if cond is None else df.where(cond)
    return rows.select(F.lit(source).alias("source"), F.col(id_col).cast("long").alias("id"),
                       F.lit(reason).alias("reason"))


def superseded_and_blank(tokens: DataFrame) -> DataFrame:
    """doc_tokens faults: every row but one copy of the current row, and blank current rows."""
    versions = (tokens.groupBy("content_index", "clean_tokens", "written_at")
                .agg(F.count(F.lit(1)).alias("_copies")))
    current = (versions.groupBy("content_index")
               .agg(F.max(F.struct("written_at", "clean_tokens")).alias("_cur")))
    v = versions.join(current, "content_index")
    is_cur = (F.col("written_at") == F.col("_cur.written_at")) & \
        F.col("clean_tokens").eqNullSafe(F.col("_cur.clean_tokens"))
    extra = F.col("_copies") - F.when(is_cur, F.lit(1)).otherwise(F.lit(0))
    keyed = v.select(F.lit("doc_tokens").alias("source"), F.col("content_index").cast("long").alias("id"),
                     F.lit("superseded").alias("reason"), extra.alias("_extra"))
    superseded = repeat_rows(keyed, "_extra")
    blank = _fault(current, "doc_tokens", "content_index", "blank_tokens", is_blank(F.col("_cur.clean_tokens")))
    return superseded.unionByName(blank)


def quarantine(index: DataFrame, links: DataFrame, content: DataFrame, tokens: DataFrame) -> DataFrame:
    """source, id, reason: one row per faulty input row and fault."""
    link_ids = links.select("link_id").where(F.col("link_id").isNotNull()).distinct()
    faults = [
        _fault(index, "keyword_index", "link_id", "null_keyword", F.col("keyword").isNull()),
        _fault(index.join(link_ids, "link_id", "left_anti"), "keyword_index", "link_id", "unknown_link"),
        _fault(links, "link_map", "link_id", "null_thread", F.col("trimmed_link_id").isNull()),
        _fault(content, "doc_content", "content_index", "null_thread", F.col("trimmed_link_id").isNull()),
        _fault(content, "doc_content", "content_index", "blank_content", is_blank(F.col("content"))),
        superseded_and_blank(tokens),
    ]
    out = faults[0]
    for f in faults[1:]:
        out = out.unionByName(f)
    return out
