"""Link keywords to documents: keyword hit -> link -> thread -> document.

A keyword search returned links; each link resolves to a thread (its trimmed
link), and a thread holds documents. A keyword reaching a thread reaches
every document of it, so the keyword set of a document is the keyword set of
its thread. Working at thread level keeps the link tables out of the
document-sized joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termscope.functions.text import terms
from termscope.operators.skew import hot_key_join


def resolve_links(index: DataFrame, links: DataFrame) -> DataFrame:
    """One row per index row whose link exists: link_id, keyword, trimmed_link_id."""
    return (index.select("link_id", "keyword")
            .join(links.select("link_id", "trimmed_link_id"), "link_id", "inner")
            .select("link_id", "keyword", "trimmed_link_id"))


def thread_keywords(index: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct (trimmed_link_id, keyword) pairs, both non-null."""
    idx = index.where(F.col("keyword").isNotNull()).select("link_id", "keyword")
    lnk = links.where(F.col("trimmed_link_id").isNotNull()).select("link_id", "trimmed_link_id")
    return idx.join(lnk, "link_id").select("trimmed_link_id", "keyword").distinct()


def thread_keyword_sets(index: DataFrame, links: DataFrame) -> DataFrame:
    """Per thread: its distinct keywords sorted by code point, and their number.

    A set is bounded by the number of distinct keywords, never by the corpus.
    """
    return (thread_keywords(index, links)
            .groupBy("trimmed_link_id")
            .agg(F.sort_array(F.collect_list("keyword")).alias("keywords"))
            .select("trimmed_link_id", "keywords", F.size("keywords").cast("int").alias("n_keywords")))


def keyword_membership(index: DataFrame, links: DataFrame, content: DataFrame) -> DataFrame:
    """One row per distinct (keyword, content_index) reached through links and threads.

    Each document has one thread and the (thread, keyword) pairs are distinct,
    so the pairs come out distinct without another shuffle. The hot thread's
    documents are spread over several tasks.
    """
    docs = content.where(F.col("trimmed_link_id").isNotNull()).select("content_index", "trimmed_link_id")
    pairs = thread_keywords(index, links)
    return (hot_key_join(docs, pairs, "trimmed_link_id", spread=["content_index"])
            .select("keyword", "content_index"))


def current_tokens(tokens: DataFrame) -> DataFrame:
    """The current token row per document: latest written_at, then greatest clean_tokens.

    A struct maximum orders by written_at first, then by clean_tokens with null
    lowest, and aggregates partially before the shuffle.
    """
    return (tokens.groupBy("content_index")
            .agg(F.max(F.struct("written_at", "clean_tokens")).alias("_cur"))
            .select("content_index", F.col("_cur.clean_tokens").alias("clean_tokens"),
                    F.col("_cur.written_at").alias("written_at")))


def current_doc_tokens(tokens: DataFrame) -> DataFrame:
    """current_tokens plus n_versions, the distinct (clean_tokens, written_at) seen per document."""
    versions = tokens.select("content_index", "clean_tokens", "written_at").distinct()
    return (versions.groupBy("content_index")
            .agg(F.max(F.struct("written_at", "clean_tokens")).alias("_cur"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select("content_index", F.col("_cur.clean_tokens").alias("clean_tokens"),
                    F.col("_cur.written_at").alias("written_at"), "n_versions"))


def upsert_current_tokens(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new token rows into a current-token table keyed by content_index.

    The latest written_at wins (ties: greatest clean_tokens); a late row with
    an older written_at changes nothing. Applying updates in any split or
    order gives the same table as current_tokens over all rows.
    """
    cols = ["content_index", "clean_tokens", "written_at"]
    rows = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return current_tokens(rows)


def class_corpus(membership: DataFrame, current: DataFrame) -> DataFrame:
    """Membership pairs whose document has a current token row, with its clean_tokens."""
    return (membership.join(current.select("content_index", "clean_tokens"), "content_index")
            .select("keyword", "content_index", "clean_tokens"))


def linked_tokens(tokens: DataFrame, content: DataFrame) -> DataFrame:
    """Token rows enriched with their document's trimmed_link_id (inner join on content_index)."""
    return (tokens.select("content_index", "clean_tokens", "written_at")
            .join(content.select("content_index", "trimmed_link_id"), "content_index")
            .select("content_index", "clean_tokens", "written_at", "trimmed_link_id"))


def thread_term_counts(current: DataFrame, content: DataFrame) -> DataFrame:
    """Term occurrences per (thread, term) over documents with a current token row.

    Threads whose tokenized documents hold no term keep one row with a null
    token and n = 0, so that their keywords still count as classes.
    """
    docs = content.where(F.col("trimmed_link_id").isNotNull()).select("content_index", "trimmed_link_id")
    doc_terms = current.select("content_index", terms("clean_tokens").alias("_terms")).join(docs, "content_index")
    return (doc_terms.select("trimmed_link_id", F.explode_outer("_terms").alias("token"))
            .groupBy("trimmed_link_id", "token")
            .agg(F.count("token").alias("n")))
