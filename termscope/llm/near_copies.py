"""Group near copies with ProbMinHash signatures.

A text is the set of its five-word shingles, however often they occur. A shingle
weighs as much as its words have letters, so a run of short, common words says
less about a text than one of long words. Each shingle sends a Poisson process of
arrivals, with its weight as rate, to the slots of the signature; a slot keeps its
first arrival. Arrivals come in order, so a shingle stops once they are later than
every slot's. Two texts agree in a slot with a probability equal to the
probability Jaccard similarity of their weighted sets.

Signatures are cut into bands. Texts that share a band are compared exactly,
and texts linked by a similarity of at least the threshold form a group.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .tasks import map_batches, sized_slices, slices, texts_of
from .words import LETTERS, mix, shingles, sized_hashes

BANDS, ROWS = 25, 5
# A bucket is large if it holds more pairs per text that lie in different groups.
PAIRS_PER_TEXT = 4
# A difference is usual if more than one in so many texts of a family has it.
USUAL_PARTS = 32
_FIRST = np.uint64((1 << 64) - 1)


def _saved(df: DataFrame) -> DataFrame:
    """df, written as Parquet and read again.

    Unlike after checkpoint(), joins know how small a table is, so that most steps need no shuffle for it.
    """
    path = work_dir(df.sparkSession, "near_copies", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], slots: int) -> np.ndarray:
    """ProbMinHash signatures of weighted sets of 64-bit elements, a row each.

    All sets advance together: a round draws the next arrival of every element
    that may still come first somewhere. A slot keeps the smallest pair of
    arrival time (as the bits of a 32-bit float) and element.
    """
    first = np.full(len(sets) * slots, _FIRST)
    owner = np.repeat(np.arange(len(sets)), [len(e) for e, _ in sets])
    if not len(owner):
        return first.reshape(len(sets), slots)
    element = np.concatenate([e for e, _ in sets])
    rate = np.concatenate([w for _, w in sets]).astype(np.float64)
    time, state = np.zeros(len(element)), element.copy()
    while len(element):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / rate
        slot = (mix(state) % np.uint64(slots)).astype(np.int64)
        arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
                   | element >> np.uint64(32))
        np.minimum.at(first, owner * slots + slot, arrival)
        latest = first.reshape(len(sets), slots).max(1)[owner]
        live = arrival < latest
        element, rate, time, state, owner = element[live], rate[live], time[live], state[live], owner[live]
    return first.reshape(len(sets), slots) & np.uint64(0xFFFFFFFF)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each group of ``rows`` slots, different from band to band."""
    bands = signature.shape[1] // rows
    parts = signature[:, :bands * rows].reshape(len(signature), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def weighted_shingles(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles and their weights: the letters of their words."""
    found, at = np.unique(shingles(words, width), return_index=True)
    letters = np.append(0, np.cumsum((words & LETTERS).astype(np.int64)))
    return found, letters[np.minimum(at + width, len(words))] - letters[at]


def _text_key(words: np.ndarray) -> bytes | None:
    """128 bits that stand for a sequence of words."""
    return xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None


def _signed(df: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """id, node (the key of the text's words) and band keys of each text; null for texts without words."""
    def sign(batches):
        for batch in sized_slices(batches, "text"):
            words = [sized_hashes(t) for t in texts_of(batch, 1)]
            sets = [weighted_shingles(w, width) for w in words]
            keys = band_keys(signatures(sets, bands * rows), rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array(map(_text_key, words), pa.binary()),
                 pa.array([k if len(w) else None for k, w in zip(keys, words)], pa.list_(pa.int64()))],
                ["id", "node", "bands"])

    return map_batches(df, sign, "id long, node binary, bands array<long>")


def _shingle_sets(df: DataFrame, width: int) -> DataFrame:
    """node and its distinct shingles as sorted 32-bit hashes."""
    def find(batches):
        for batch in sized_slices(batches, "text"):
            words = [sized_hashes(t) for t in texts_of(batch, 0)]
            sets = [np.unique((shingles(w, width) >> np.uint64(32)).astype("<u4")).tobytes() for w in words]
            yield pa.RecordBatch.from_arrays([pa.array(map(_text_key, words), pa.binary()), pa.array(sets, pa.binary())],
                                             ["node", "shingles"])

    return map_batches(df, find, "node binary, shingles binary")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the shingles of both: x of a, y of b."""
    return (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").select("a", "b", "x", "y"))


def _reaches(common: int, union: int, threshold: float) -> bool:
    """Whether common / union is at least the threshold, whatever the last digit of their product."""
    return common >= threshold * union - 1e-9


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the Jaccard similarity threshold."""
    def compare(batches):
        for batch in slices(batches, 1024):
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
                if not _reaches(min(len(x), len(y)), max(len(x), len(y)), threshold):
                    keep.append(False)
                    continue
                both = np.concatenate((x, y))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(_reaches(common, len(both) - common, threshold))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_batches(_with_sets(pairs, sets), compare, "a binary, b binary")


def differences(lead: np.ndarray, own: np.ndarray, threshold: float) -> tuple[bool, np.ndarray, int, int]:
    """Whether two sorted sets are similar, the differences of ``own`` from ``lead``, and how many count: few and more.

    Similar sets x and y differ in at most s * (|x| + |y|) elements, where s is
    (1 - threshold) / (1 + threshold). So they share many of their differences
    from the lead, and one of these is among the first of both, in any order
    common to all. How many are first depends on how far the other set is from
    the lead at least: ``few`` are enough to meet sets that are not similar to
    the lead, ``more`` to meet all. Elements that the lead lacks come first, as
    other sets rarely have them.
    """
    s = (1 - threshold) / (1 + threshold)
    extra, missing = np.setdiff1d(own, lead, True), np.setdiff1d(lead, own, True)
    common = len(own) - len(extra)
    found = np.concatenate((extra, missing))
    apart = len(found) - s * len(own)
    # The other set's distance beyond s times its size is more than s * len(lead), or at least -s * len(lead).
    few = len(found) - math.floor((apart + s * len(lead)) / 2 + 1e-9)
    more = len(found) - max(1, math.ceil((apart - s * len(lead)) / 2 - 1e-9)) + 1
    return _reaches(common, len(lead) + len(extra), threshold), found, max(0, few), max(0, more)


def _with_usual(beside: DataFrame, parts: int) -> DataFrame:
    """Nodes beside their leads a, with usual: what more than 1 / parts of the lead's nodes have in ``apart``, rarest first.

    Its length depends on how far the nodes are from their lead, not on their number.
    """
    counts = beside.select("a", F.explode("apart").alias("shingle")).groupBy("a", "shingle").agg(F.count(F.lit(1)).alias("n"))
    usual = F.transform(F.sort_array(F.collect_list(F.struct("n", "shingle"))), lambda u: u["shingle"])
    usual = (counts.join(beside.groupBy("a").agg(F.count(F.lit(1)).alias("all")), "a").where(F.col("n") * parts > F.col("all"))
             .groupBy("a").agg(usual.alias("usual")))
    return beside.join(usual, "a", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<int>")))


def _central(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node b with the centre of those that had the same lead.

    The centre is the node nearest to the set of shingles that most of them hold.
    A family of edited texts has its original there, if that is among them.
    """
    def compare(batches):
        for batch in slices(batches, 1024):
            apart = [np.setxor1d(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), True).view("<i4")
                     for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(apart, pa.list_(pa.int32()))],
                                             ["a", "b", "apart"])

    found = _saved(map_batches(_with_sets(pairs, sets), compare, "a binary, b binary, apart array<int>"))
    distance = F.size("apart") - 2 * F.size(F.array_intersect("apart", "usual"))
    centres = (_with_usual(found, 2).groupBy("a")
               .agg(F.min(F.struct(distance.alias("distance"), F.col("b").alias("node"))).alias("centre")))
    return found.select("a", "b").join(centres, "a").select(F.col("centre.node").alias("a"), "b").distinct()


def _beside_leads(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Each node b next to its lead a: whether they are similar, and b's first ``differences`` from a.

    Those to meet all texts are only given for a node that is not similar to its lead. Differences that many nodes
    have come last, so that few nodes meet in one that says little.
    """
    def compare(batches):
        for batch in slices(batches, 1024):
            found = [differences(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), threshold)
                     for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            similar, apart, few, more = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(similar, pa.bool_()),
                 pa.array([d.view("<i4") for d in apart], pa.list_(pa.int32())), pa.array(few, pa.int32()), pa.array(more, pa.int32())],
                ["a", "b", "similar", "apart", "few", "more"])

    found = _saved(map_batches(_with_sets(pairs, sets), compare,
                               "a binary, b binary, similar boolean, apart array<int>, few int, more int"))
    ordered = F.concat(F.array_except("apart", "usual"), F.array_intersect("usual", "apart"))
    return (_with_usual(found, USUAL_PARTS).withColumn("apart", ordered)
            .select("a", "b", "similar", F.slice("apart", 1, F.col("few")).alias("few"),
                    F.when(~F.col("similar"), F.slice("apart", 1, F.col("more"))).alias("more")))


def _narrower_buckets(beside: DataFrame) -> DataFrame:
    """Buckets (bucket, node) that hold every similar pair of nodes which had one lead and are both not similar to it."""
    return beside.where("NOT similar").select("a", "b", F.explode("few").alias("shingle")).select(
        F.xxhash64("a", "shingle").alias("bucket"), F.col("b").alias("node"))


def _pairs_across(beside: DataFrame) -> DataFrame:
    """Pairs (a, b) that hold every similar pair of nodes which had one lead and of which one is similar to it."""
    near = beside.where("similar").select("a", F.col("b").alias("x"), F.explode("few").alias("shingle"))
    far = beside.where("NOT similar").select("a", F.col("b").alias("y"), F.explode("more").alias("shingle"))
    return near.join(far, ["a", "shingle"]).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _distinct_buckets(members: DataFrame) -> DataFrame:
    """Members (bucket, node) without buckets of one node, and with one bucket for each set of nodes."""
    key = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"key{seed}") for seed in (0, 1)]
    kept = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), *key).where("n > 1")
            .groupBy("n", "key0", "key1").agg(F.min("bucket").alias("bucket")))
    return members.join(kept.select("bucket"), "bucket", "left_semi")


def join_groups(groups: DataFrame, links: DataFrame, steps: int | None = None) -> DataFrame:
    """Give linked nodes one group: groups (node, component) after following links (a, b).

    In each step, a node takes the smallest component among its own and its
    neighbours', or the one which that node was in. Ends after ``steps`` steps,
    or else when nothing changes; all nodes that links connect then share their
    smallest component. Nodes of one component are connected after any step.
    """
    both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
    while steps is None or steps > 0:
        known = groups.select("node", "component")
        near = (both.join(known.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
                .withColumnRenamed("a", "node"))
        taken = known.join(near, "node", "left").withColumn("next", F.least("component", "near"))
        roots = known.select(F.col("node").alias("next"), F.col("component").alias("root"))
        groups = _saved(taken.join(roots, "next").select("node", F.least("next", "root").alias("component"),
                                                        F.col("component").alias("old")))
        if steps is not None:
            steps -= 1
        elif groups.where("component <> old").isEmpty():
            break
    return groups.select("node", "component")


def near_copy_groups(documents: DataFrame, threshold: float = 0.8, width: int = 5, bands: int = BANDS,
                     rows: int = ROWS, rounds: int = 2, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """doc_id, class_id (the smallest doc_id of its group of near copies) and text_id, a row per input row.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of at least the threshold; a group is all that links connect.
    text_id is the smallest doc_id with the very same words. Null texts and
    texts without words are never copies. Rows without an id are left out; rows
    that repeat an id fall in one group if their texts do.

    Copies with the same words are one node. Nodes of a small bucket that lie in
    different groups are compared with each other. In a large one, all are
    first compared with one lead, a text that shares many buckets with others.
    After that, only texts that differ from the lead in the same places can be
    similar; they meet in narrower buckets. After ``rounds`` such rounds, all
    buckets count as small.
    """
    texts = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"),
                             F.col(f"`{text_column}`").cast("string").alias("text")).where("id IS NOT NULL")
    signed = _saved(_signed(texts, width, bands, rows))
    named = _saved(signed.where("node IS NOT NULL").groupBy("node")
                   .agg(F.min("id").alias("text_id"), F.min("bands").alias("bands")))
    members = named.select("node", F.explode("bands").alias("bucket"))
    members = _saved(_distinct_buckets(members))
    nodes = _saved(members.select("node").distinct())
    sources = named.join(nodes, "node", "left_semi").select(F.col("text_id").alias("id"))
    sets = _shingle_sets(texts.join(sources, "id", "left_semi").select("text"), width)
    sets = _saved(sets.dropDuplicates(["node"]))
    links = across = members.sparkSession.createDataFrame([], "a binary, b binary")
    groups = nodes.withColumn("component", F.col("node"))
    for turn in range(rounds + 1):
        placed = members.join(groups, "node")
        per_group = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
        open_buckets = (per_group.groupBy("bucket")
                        .agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("all"),
                             F.sum(F.col("n") * F.col("n")).alias("within"))
                        .where("groups > 1")
                        .select("bucket", "all", ((F.col("all") - F.col("within") / F.col("all")) / 2
                                                  > PAIRS_PER_TEXT).alias("large")))
        placed = _saved(placed.join(open_buckets, "bucket"))
        large = placed.where("large")
        if turn == rounds or large.isEmpty():
            break
        beside = _saved(_beside_leads(_central(_leads(large), sets), sets, threshold))
        links = _saved(links.unionByName(beside.where("similar AND a <> b").select("a", "b")))
        across = _saved(across.unionByName(_pairs_across(beside)))
        groups = join_groups(groups, links, 2)
        members = _distinct_buckets(placed.where("NOT large").select("bucket", "node")
                                    .unionByName(_narrower_buckets(beside)))
    found = _similar(_pairs_between_groups(placed).unionByName(_between_groups(across, groups)), sets, threshold)
    groups = join_groups(groups, _saved(links.unionByName(found)))
    keyed = named.select("node", "text_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = keyed.groupBy("component").agg(F.min("text_id").alias("class_id"))
    keyed = keyed.join(smallest, "component").select("node", "text_id", "class_id")
    return (signed.select("id", "node").join(keyed, "node", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("text_id", "id").alias("text_id")))


def _leads(placed: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node b with the lead a of each of its buckets.

    A bucket's lead is the node that shares most buckets with others, among its
    members and those they meet elsewhere. So a family of texts has few leads,
    also in buckets that its original is not in.
    """
    rows = placed.select("bucket", "node")
    best = placed.groupBy("node").agg(F.sum("all").alias("shared")).select("node", F.struct("shared", "node").alias("lead"))
    inside = rows.join(best, "node").groupBy("bucket").agg(F.max("lead").alias("lead"))
    met = rows.join(inside, "bucket").groupBy("node").agg(F.max("lead").alias("lead"))
    lead = rows.join(met, "node").groupBy("bucket").agg(F.max("lead").alias("lead"))
    return rows.join(lead, "bucket").select(F.col("lead.node").alias("a"), F.col("node").alias("b")).distinct()


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) whose nodes lie in different groups."""
    return (pairs.distinct().join(groups.select(F.col("node").alias("a"), F.col("component").alias("p")), "a")
            .join(groups.select(F.col("node").alias("b"), F.col("component").alias("q")), "b")
            .where("p <> q").select("a", "b"))


def _pairs_between_groups(placed: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket but not a group. A pair is made in the first bucket that it shares."""
    sides = placed.select("bucket", "component").distinct()
    pairs = (sides.select("bucket", F.col("component").alias("p"))
             .join(sides.select("bucket", F.col("component").alias("q")), "bucket").where("p < q"))
    own = placed.groupBy("node").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
    rows = placed.select("bucket", "component", "node").join(own, "node")
    x = rows.select("bucket", F.col("component").alias("p"), F.col("node").alias("x"), F.col("buckets").alias("x_buckets"))
    y = rows.select(F.col("bucket").alias("y_bucket"), F.col("component").alias("y_component"), F.col("node").alias("y"),
                    F.col("buckets").alias("y_buckets"))
    first = F.element_at(F.array_intersect("x_buckets", "y_buckets"), 1) == F.col("bucket")
    return (pairs.join(x, ["bucket", "p"])
            .join(y, (F.col("bucket") == F.col("y_bucket")) & (F.col("q") == F.col("y_component")) & first)
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))


def one_of_each(documents: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The rows of documents without near copies: each group keeps the row with its smallest id.

    Of rows that repeat that id, one stays. Columns are those of documents; rows
    without an id stay.
    """
    groups = near_copy_groups(documents, threshold, id_column=id_column, text_column=text_column)
    groups = _saved(groups.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count(F.lit(1)).alias("n")))
    names = documents.columns
    rows = documents.select(F.struct(*[f"`{c}`" for c in names]).alias("row"))
    key = F.col("row").getField(id_column).cast("long")
    gone = groups.where("doc_id <> class_id").select("doc_id")
    rows = rows.join(gone, key == gone["doc_id"], "left_anti")
    repeated = groups.where("doc_id = class_id AND n > 1").select("doc_id")
    if not repeated.isEmpty():
        once = Window.partitionBy(key).orderBy(F.xxhash64("row"))
        several = (rows.join(repeated, key == repeated["doc_id"], "left_semi")
                   .withColumn("k", F.row_number().over(once)).where("k = 1").select("row"))
        rows = rows.join(repeated, key == repeated["doc_id"], "left_anti").unionByName(several)
    return rows.select(*[F.col("row").getField(c).alias(c) for c in names])
