"""One job per operator over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fingerprints, language, manifest, near_copies, neighbours, packing, page_text, passages, piece_tokens
from . import pseudonyms, site_lines, token_counts, whitening
from .byte_tokens import read_definition

KEY_SETTING = "spark.termscope.pseudonymKey"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_definition() -> str:
    return read_definition(_tokenizer("byte_bpe_50k.json"))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key named in the session's settings, else a new one: values then stay linked within one run."""
    named = spark.sparkContext.getConf().get(KEY_SETTING, None)
    return named.encode()[:64] if named else secrets.token_bytes(32)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), byte_definition())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, to plan budgets and find those beyond a context of 512."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), byte_definition())


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's piece ids and of the text they decode to."""
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as f:
        return piece_tokens.round_trip(_table(spark, tables_dir, "documents"), f.read())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copy_groups(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. A quarter of the documents, by checksum of the id, is never learned from."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = language.train(documents.where(~held_out))
    found = language.identify(documents.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many pages of their source carry."""
    return site_lines.drop_boilerplate(_table(spark, tables_dir, "documents"), dropped_column="lines_dropped")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables_dir, "pages")
    return page_text.extract_text(pages, page_text.train(pages))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.fingerprint_edits(_table(spark, tables_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymize(_table(spark, tables_dir, "documents"), pseudonym_key(spark),
                                   count_column="values_replaced")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that are left, as a checksum, after passages of 50 words known from earlier ones go."""
    cleaned = passages.drop_repeated_passages(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and a check that finds rows with a changed length.

    For the check, n_chars counts as changed by one in about a seventh of the
    documents, picked by the checksum of their ids.
    """
    documents = _table(spark, tables_dir, "documents")
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    digest = manifest.row_digest(*map(F.col, names))
    changed = manifest.row_digest(*[F.col(n) + 1 if n == "n_chars" else F.col(n) for n in names])
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    proved = manifest.manifest(documents, digest, keep={"seen": F.when(picked, changed)})
    steps = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return (proved.withColumn("folded_root", manifest.fold(F.coalesce("seen", "leaf"), F.col("proof")))
            .select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(steps, 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors along the 16 leading whitened components of the table."""
    return whitening.whitened_components(_table(spark, tables_dir, "embeddings"))
