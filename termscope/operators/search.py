"""Search posts for questions in plain words, ranked by BM25.

A post is reduced to its length and its counts of the questions' words inside
the scan, so neither its text nor its other words are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termscope.functions.text import WORD
from termscope.sources.tables import bounded_broadcast

SATURATION, LENGTH_WEIGHT = 1.2, 0.75
SCORE_DECIMALS = 9


def words(text: Column | str) -> Column:
    """The words of a text in lower case, in order: its tokens that hold a letter or number."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def search_posts(content: DataFrame, questions: Sequence[str], k: int = 50) -> DataFrame:
    """question, rank, content_index, score and content of the k best posts for each distinct question.

    Posts without a word of the question are never listed. Equal scores (to 9
    decimals) rank by content_index.
    """
    spark = content.sparkSession
    asked = (spark.createDataFrame([(q,) for q in set(questions)], "question string")
             .select("question", F.explode(F.array_distinct(words("question"))).alias("word")).collect())
    terms = spark.createDataFrame(asked, "question string, word string")
    wanted = F.array(*[F.lit(w) for w in sorted({r.word for r in asked})]).cast("array<string>")
    posts = (content.select("content_index", words("content").alias("words"))
             .select("content_index", F.size("words").alias("len"),
                     F.filter("words", lambda w: F.array_contains(wanted, w)).alias("hits"))
             .where("len > 0").checkpoint())
    size = posts.agg(F.count(F.lit(1)).alias("n"), F.avg("len").alias("avg")).select(F.struct("n", "avg")).scalar()
    hits = (posts.where(F.size("hits") > 0)
            .select("content_index", "len", "hits", F.explode(F.array_distinct("hits")).alias("word"))
            .select("content_index", "len", "word",
                    F.size(F.filter("hits", lambda w: w == F.col("word"))).alias("f")))
    rarity = (hits.groupBy("word").agg(F.count(F.lit(1)).alias("df")).withColumn("size", size)
              .select("word", F.log(1 + (F.col("size.n") - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"),
                      F.col("size.avg").alias("avg")))
    weighted = terms.join(rarity, "word")
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("len") / F.col("avg")
    part = F.col("idf") * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    order = Window.partitionBy("question").orderBy(F.round("score", SCORE_DECIMALS).desc(), "content_index")
    best = (hits.join(F.broadcast(weighted), "word")  # one row per word of a question
            .groupBy("question", "content_index").agg(F.sum(part).alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return (content.select("content_index", "content").join(bounded_broadcast(best), "content_index")
            .select("question", "rank", "content_index", "score", "content"))
