"""Joins that split hot keys.

One thread of the corpus holds about a tenth of all documents, and a single
key may hold a third of all rows of a larger corpus. A plain shuffle join
sends every row of such a key to one task. ``hot_key_join`` spreads the rows
of hot keys (keys holding at least ``1 / max_hot`` of the rows) over
``salts`` sub-keys, and replicates the matching rows of the other side once
per sub-key. Other keys join as usual.

Hot keys are found before the join by one small job: a per-key count, of
which only the largest ``max_hot`` keys and the total reach the driver. The
join then tests keys against that literal list, so its plan does not repeat
the counting. A caller may count keys on a cheaper table that has the same
skew (for example documents per thread instead of terms per thread).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_key_values(rows: DataFrame, key: str, max_hot: int = 64, weight: str | None = None) -> list:
    """Keys holding at least 1/max_hot of the rows with a non-null key; at most max_hot values.

    With weight, a row counts as its weight (for rows that stand for several).
    Only the max_hot largest counts and the total are collected.
    """
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(size.alias("_cnt"))
    top = (counts.orderBy(F.col("_cnt").desc()).limit(max_hot)
           .select(key, "_cnt", counts.select(F.sum("_cnt")).scalar().alias("_total"))
           .collect())
    return [r[key] for r in top if r["_cnt"] * max_hot >= r["_total"]]


def hot_key_join(big: DataFrame, small: DataFrame, key: str, spread: list[str],
                 how: str = "inner", salts: int = 32, max_hot: int = 64,
                 hot: list | None = None) -> DataFrame:
    """Join big to small on key, splitting hot keys of big over several tasks.

    spread names the columns of big whose hash picks a row's sub-key; they
    should vary within a hot key (a document id, a term). how is "inner" or
    "left" (big on the left). hot gives the hot keys when the caller has
    counted them already.
    """
    if how not in ("inner", "left"):
        raise ValueError("hot_key_join supports inner and left joins")
    if hot is None:
        hot = hot_key_values(big, key, max_hot)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    big_s = big.withColumn(SALT, F.when(is_hot, F.pmod(F.xxhash64(*spread), F.lit(salts)))
                           .otherwise(F.lit(0)).cast("int"))
    small_s = small.withColumn(SALT, F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1)))
                                               .otherwise(F.array(F.lit(0)))))
    return big_s.join(small_s, [key, SALT], how).drop(SALT)
