"""Remove lines that many pages of the same site carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import hot_key_join
from ..session import checkpoint_root
from .near_copies import near_copy_groups

# Removed lines that are sent to every task; beyond this number the pages are joined with a shuffle.
BROADCAST_LINES = 1_000_000
WHITE_SPACE = " \t\r\x0b\x0c\u00a0"
# A page that would lose this share of its text may be a copy of an article rather than carry boilerplate.
AT_RISK = 0.1


def _host(column: str) -> F.Column:
    """A key for the host that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{column}`").cast("string")), F.lit(""))


def _bare(line: F.Column) -> F.Column:
    return F.trim(line, F.lit(WHITE_SPACE))


def _frequent(lines: DataFrame, totals: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """host, line_hash, pages and ratio of the lines (host, page, line_hash) on more than max_ratio of the host's pages."""
    counts = lines.groupBy("host", "line_hash").agg(F.countDistinct("page").alias("pages")).where(F.col("pages") >= min_pages)
    return (counts.join(totals, "host").withColumn("ratio", F.col("pages") / F.col("total"))
            .where(F.col("ratio") > max_ratio).select("host", "line_hash", "pages", "ratio"))


def boilerplate_lines(documents: DataFrame, max_ratio: float = 0.01, min_pages: int = 5,
                      host_column: str = "source", text_column: str = "text") -> DataFrame:
    """host, line_hash, pages and ratio of the lines that more than max_ratio of a host's pages carry.

    A line counts once per page, without white space around it; blank lines don't
    count. Pages with equal text are one page. Lines on fewer than min_pages pages of
    the host are never boilerplate, which protects small hosts. Rows without a
    host form one host; host is a key made from its name.

    Copies of an article, edited here and there, would make the article's own lines
    boilerplate. So pages that would lose a tenth of their text or more are grouped
    with their near copies, and each group counts once per line.
    """
    texts = documents.select(_host(host_column).alias("host"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    page = F.xxhash64("text").alias("page")
    pages = texts.select("host", page, line_hashes("text").alias("hashes"),
                         F.transform(F.split("text", "\n"), F.length).alias("sizes"))
    lines = pages.select("host", "page", F.explode(F.arrays_zip("hashes", "sizes")).alias("line"))
    lines = lines.select("host", "page", F.col("line.hashes").alias("line_hash"), F.col("line.sizes").alias("size"))
    totals = pages.groupBy("host").agg(F.countDistinct("page").alias("total")).checkpoint()
    frequent = _frequent(lines.where("line_hash IS NOT NULL"), totals, max_ratio, min_pages).checkpoint()
    if frequent.isEmpty():
        return frequent

    known = frequent.groupBy("host").agg(F.collect_set("line_hash").alias("known"))
    matched = _with_known(pages, known, frequent.count())
    cells = F.arrays_zip("hashes", "sizes")
    lost = F.aggregate(F.filter(cells, lambda c: F.array_contains("known", c["hashes"])), F.lit(0), lambda n, c: n + c["sizes"])
    size = F.aggregate("sizes", F.lit(0), lambda n, c: n + c)
    found = matched.select("host", "page", F.array_intersect("hashes", "known").alias("found"),
                           (lost >= AT_RISK * size).alias("at_risk")).where("size(found) > 0").checkpoint()
    at_risk = found.where("at_risk").select("page").distinct()
    copies = near_copy_groups(texts.select(page, "text").join(at_risk, "page"), id_column="page")
    groups = copies.select(F.col("doc_id").alias("page"), F.col("class_id").alias("group")).distinct()
    counted = (found.join(groups, "page", "left")
               .select("host", F.coalesce("group", "page").alias("page"), F.explode("found").alias("line_hash")))
    return _frequent(counted, totals, max_ratio, min_pages)


def line_hashes(text_column: str) -> F.Column:
    """A hash per line, null for blank lines."""
    return F.transform(F.split(text_column, "\n"), lambda line: F.when(_bare(line) != "", F.xxhash64(_bare(line))))


def _with_known(rows: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """Rows with their host's known lines, or null. The lines are broadcast, or else rows of large hosts are spread over tasks."""
    if size <= BROADCAST_LINES:
        return rows.join(F.broadcast(known), "host", "left")
    return hot_key_join(rows, known, "host", spread=[c for c in rows.columns if c != "host"][:1], how="left")


def drop_boilerplate(documents: DataFrame, max_ratio: float = 0.01, min_pages: int = 5,
                     host_column: str = "source", text_column: str = "text",
                     dropped_column: str | None = None) -> DataFrame:
    """The same rows and columns, the text without its host's boilerplate lines.

    Every row stays, also if all its lines go (the text is then empty); null
    text stays null; other lines and their order stay. dropped_column, if given,
    is a new column with the number of lines removed.

    A host has few such lines: at most the lines of an average page divided by
    max_ratio. They are gathered per host, counted, and broadcast to the pages
    while there are at most BROADCAST_LINES of them in all.
    """
    if dropped_column in documents.columns:
        raise ValueError(f"documents has a column {dropped_column}")
    checkpoint_root(documents.sparkSession)
    names = documents.columns
    known = (boilerplate_lines(documents, max_ratio, min_pages, host_column, text_column)
             .groupBy("host").agg(F.collect_set("line_hash").alias("known")).checkpoint())
    size = known.agg(F.sum(F.size("known"))).first()[0] or 0
    rows = documents.select(F.struct(*[f"`{c}`" for c in names]).alias("row"), _host(host_column).alias("host"))
    rows = _with_known(rows, known, size)
    text = F.col("row").getField(text_column)
    split = F.split(text, "\n")
    # Texts are split again only on hosts that have boilerplate.
    kept = F.filter(split, lambda line: (_bare(line) == "") | ~F.array_contains("known", F.xxhash64(_bare(line))))
    clean = F.when(F.col("known").isNull() | text.isNull(), text).otherwise(F.array_join(kept, "\n"))
    out = rows.withColumn("clean", clean)
    columns = [F.col("clean").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in names]
    if dropped_column:
        lost = F.size(split) - F.size(F.split("clean", "\n")) + ((F.col("clean") == "") & (text != "")).cast("int")
        columns.append(F.coalesce(lost, F.lit(0)).cast("long").alias(dropped_column))
    return out.select(*columns)
