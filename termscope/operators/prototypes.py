"""Entity tags for words that the phrase dictionary lacks, from word vectors.

Each entity type has a prototype: the mean direction of the vectors of its
one-word phrases. A word without a dictionary tag takes the entity whose
prototype is nearest, if it is near enough.

A word's vector does not depend on where it stands, so the vocabulary is
compared with the prototypes once, and tokens only look their word up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termscope.operators.annotate import phrase_words
from termscope.sources import tables as dicts
from termscope.sources.tables import bounded_broadcast

MIN_COSINE = 0.4
TIE_DECIMALS = 9


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _unit(vector: Column) -> Column:
    """The vector scaled to length 1; null for vectors without a direction."""
    length = F.sqrt(_dot(vector, vector))
    return F.when((length > 0) & ~F.isnan(length), F.transform(vector, lambda x: x / length))


def word_directions(word_vectors: DataFrame) -> DataFrame:
    """word and direction (its vector scaled to length 1) of every word whose vector isn't all zeros."""
    vector = F.col("embedding").cast("array<double>")
    return (dicts.vector_lookup(word_vectors).select("word", _unit(vector).alias("direction"))
            .where("direction IS NOT NULL"))


def entity_prototypes(entity_phrases: DataFrame, directions: DataFrame) -> DataFrame:
    """entity and prototype (scaled to length 1) of every entity with a one-word phrase that has a direction.

    A word listed for several entities counts for each, and once for each.
    """
    words = (entity_phrases.where("phrase IS NOT NULL AND entity IS NOT NULL")
             .select("entity", phrase_words("phrase").alias("words")).where(F.size("words") == 1)
             .select("entity", F.col("words")[0].alias("word")).distinct())
    means = (words.join(directions, "word").select("entity", F.posexplode("direction").alias("at", "x"))
             .groupBy("entity", "at").agg(F.avg("x").alias("x")))
    return (means.groupBy("entity").agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("parts"))
            .select("entity", _unit(F.transform("parts", lambda p: p["x"])).alias("prototype"))
            .where("prototype IS NOT NULL"))


def nearest_entities(directions: DataFrame, prototypes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """word, entity and similarity of every word with a prototype at a cosine of at least min_cosine.

    Of prototypes that are equally near, the entity that comes first by name wins.
    There is one prototype per entity type, so all of them fit in one row.
    """
    every = prototypes.agg(F.collect_list(F.struct("entity", "prototype"))).scalar()

    def compared(p: Column) -> Column:
        similarity = _dot(F.col("direction"), p["prototype"])
        return F.struct((-F.round(similarity, TIE_DECIMALS)).alias("far"), p["entity"].alias("entity"),
                        similarity.alias("similarity"))

    usable = F.filter(F.transform("every", compared), lambda c: c["similarity"].isNotNull())
    return (directions.withColumn("every", every).select("word", F.array_min(usable).alias("best"))
            .select("word", "best.entity", "best.similarity").where(F.col("similarity") >= min_cosine))


def tag_by_prototype(tagged: DataFrame, entity_phrases: DataFrame, word_vectors: DataFrame,
                     min_cosine: float = MIN_COSINE) -> DataFrame:
    """Tagged clean tokens with similarity; tokens outside all entities become B- plus the nearest entity.

    similarity is null for tokens that keep their tag.
    """
    directions = word_directions(word_vectors)
    nearest = (nearest_entities(directions, entity_prototypes(entity_phrases, directions), min_cosine)
               .select(F.col("word").alias("_word"), F.col("entity").alias("_entity"), "similarity"))
    word = F.when(F.col("tag") == "O", F.lower("normal"))
    return (tagged.withColumn("_word", word).join(bounded_broadcast(nearest), "_word", "left")
            .withColumn("tag", F.coalesce(F.concat(F.lit("B-"), "_entity"), "tag"))
            .select(*tagged.columns, "similarity"))
