"""From raw documents to packed training sequences.

Each stage reads what the stage before it wrote. All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termscope.llm import language, near_copies, packing, pseudonyms, queries, site_lines
from termscope.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that their labels name; others and texts without letters go.

    If no text with letters has a label, there is no language to learn, and all texts with letters stay.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    models = language.train(lettered)
    if models is None:
        return lettered
    found = language.identify(docs, models, prefix="_language_")
    return found.where("NOT _language_rejected").select(*[f"`{c}`" for c in docs.columns])


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many pages of their source carry."""
    return site_lines.drop_boilerplate(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each(docs)


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal values replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymize(docs, queries.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, queries.byte_definition())


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_site_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("personal values", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        out = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
