"""Near-duplicate documents by b-bit MinHash.

Documents are compared as sets of word shingles. One pass over the texts keeps,
of each set, the minima of many hash functions: hashed together in bands, they
find candidates; their lowest bits, packed into a few integers, estimate a
candidate's similarity by counting bits. What survives the estimate is confirmed
on the full sets, so the result has no false link.

A group of copies never turns into all its pairs. Texts with the same set are one
class from the start. Every class of a band's bucket is first compared with the
bucket's smallest class only, then, if still apart from it, with a random one. Most
buckets are then joined up. Classes that are still apart are compared by how they
differ from what most of their surroundings share. These differences are few, and they
say exactly how similar two classes are; so a large group of texts that resemble each
other, but not enough, leaves few pairs to confirm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.llm.columns import unused
from hearthlog.llm.components import components
from hearthlog.llm.staging import staged
from hearthlog.llm.words import BLANKS, byte_table, mix, shingle_sets, tidy

#: Of two texts at a similarity of 0.85, one pair in two million shares no band.
BANDS, ROWS = 25, 5
MINIMA = BANDS * ROWS
#: Low bits kept of each minimum, and the integers that hold one bit of all.
BITS, LANES = 2, -(-MINIMA // 64)
#: Most rows of two or three integers that are sent whole to every executor, so that
#: the texts they ask for needn't be shuffled. About 64 MB.
SMALL_ROWS = 4_000_000
#: Standard errors that an estimate may fall short of the similarity asked for.
SLACK = 5

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 4096
#: Documents whose signatures are made at once.
_SIGNED = 1000

SIGNATURES = "doc_id long, row_key long, n_shingles long, node long, bands array<long>, bits array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    least = np.full(MINIMA, ~np.uint64(0))
    for begin in range(0, len(shingles), _STEP):
        part = (shingles[begin : begin + _STEP, None] ^ _SEEDS[0]) * _SEEDS[1]
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _signatures(size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(BLANKS)
        for batch in (whole[at : at + _SIGNED] for whole in batches for at in range(0, whole.num_rows, _SIGNED)):
            counts, nodes, least = [], [], []
            for shingles in shingle_sets(batch.column("text"), table, size):
                counts.append(len(shingles))
                nodes.append(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0])
                least.append(minima(shingles))
            rows = np.array(least, np.uint64).reshape(-1, MINIMA)
            empty = np.array(counts, np.int64) == 0
            mixed = mix(rows)
            bands = mix(mixed.reshape(-1, BANDS, ROWS).cumsum(axis=2)[:, :, -1] + np.arange(BANDS, dtype=np.uint64))
            low = np.zeros((len(rows), BITS, LANES * 64), np.uint8)
            for bit in range(BITS):
                low[:, bit, :MINIMA] = (mixed >> np.uint64(bit)) & np.uint64(1)
            bits = np.packbits(low, axis=2).reshape(len(rows), -1).view(np.int64)
            lists = lambda x: pa.ListArray.from_arrays(
                np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(np.ascontiguousarray(x).ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("row_key"), pa.array(counts, pa.int64()),
                 pa.array(np.array(nodes, np.uint64).view(np.int64), mask=empty), lists(bands), lists(bits)],
                ["doc_id", "row_key", "n_shingles", "node", "bands", "bits"],
            )

    return work


def signatures(docs: DataFrame, size: int = 5) -> DataFrame:
    """Set size, class (null without words), band hashes and packed low bits of
    each document. Equal sets have the same class."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), row_key(docs).alias("row_key"))
    return rows.mapInArrow(tidy(_signatures(size)), SIGNATURES)


def row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity of two sets from their packed bits. Different minima agree in
    all kept bits once in 2**BITS, which is taken out again."""
    differ = F.lit(0)
    for lane in range(LANES):
        planes = [F.col(left)[k].bitwiseXOR(F.col(right)[k]) for k in range(lane, BITS * LANES, LANES)]
        differ = differ + F.bit_count(reduce(lambda x, y: x.bitwiseOR(y), planes))
    chance = 0.5**BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def _worth_checking(percent: int) -> Column:
    """Pairs (columns of a_, b_) that may reach the similarity by their sizes and
    by the estimate."""
    share = percent / 100
    agree = share + (1 - share) * 0.5**BITS
    error = (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - 0.5**BITS)
    fits = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
    return fits & (estimated_similarity("a_bits", "b_bits") >= share - SLACK * error)


def _confirm(size: int, percent: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(BLANKS)
        for batch in batches:
            pairs = zip(shingle_sets(batch.column("a_text"), table, size), shingle_sets(batch.column("b_text"), table, size))
            linked = []
            for left, right in pairs:
                shared = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return work


def _small(keys: DataFrame) -> DataFrame:
    """Written keys, broadcast if there are few enough; else Spark shuffles both sides."""
    return F.broadcast(keys) if keys.count() <= SMALL_ROWS else keys


def _texts(nodes: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text) of a document of each class asked for. With many classes this
    shuffles every text, so it is done once, for all classes that share a band."""
    asked = staged(nodes.distinct().join(classes.select("node", "row_key"), "node"), "asked")
    found = docs.select(row_key(docs).alias("row_key"), "text").join(_small(asked), "row_key")
    return staged(found.dropDuplicates(["row_key", "node"]).select("node", "text"), "texts")


def _shingles(size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(BLANKS)
        for batch in batches:
            for group, shingles in zip(batch.column("group"), shingle_sets(batch.column("text"), table, size)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(shingles), group.as_py())), pa.array(shingles.view(np.int64))], ["group", "shingle"])

    return work


def _differences(size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, none = byte_table(BLANKS), np.zeros(0, np.int64)
        for batch in batches:
            found = [
                np.setxor1d(shingles.view(np.int64), core.values.to_numpy() if core.is_valid else none, assume_unique=True)
                for shingles, core in zip(shingle_sets(batch.column("text"), table, size), batch.column("core"))
            ]
            ends = np.cumsum([0, *map(len, found)])
            lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate([none, *found])))
            yield pa.RecordBatch.from_arrays([*batch.select(["node", "root", "group", "size"]).columns, lists.cast(pa.list_(pa.int64()))],
                                             ["node", "root", "group", "size", "differences"])

    return work


def _surroundings(split: DataFrame) -> DataFrame:
    """(node, group) of all classes in `split`: those that share a bucket, directly or
    through others, are one group."""
    hubs = split.groupBy("band").agg(F.min("node").alias("hub"))
    found = components(staged(split.join(hubs, "band").select(F.col("hub").alias("a"), F.col("node").alias("b")), "links"))
    return split.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("root", "node").alias("group"))


def compare_differences(apart: DataFrame, texts: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of classes in `apart` (node, root, group, size) that are linked for
    certain, and those that have to be confirmed, among classes of one group and of
    different roots.

    Shingles that most of a group has are its core. The sets a and b differ in as many
    shingles as their differences from the core do, so with D for the number of those,
    they are linked if (100 + percent) * (D(a) + D(b) - 2 * common differences) is at
    most (100 - percent) * (size of a + size of b). `over` is a class's share of that:
    D * (100 + percent) - size * (100 - percent). If over(a) + over(b) isn't above 0, no
    common difference is needed. The class with the least `over` then is linked to both,
    and stands in for all such pairs. Any other pair needs a certain number of common
    differences, so it must share one among the first few of each, the rarest first.
    """
    whole, rest = 100 + percent, 100 - percent
    own = texts.join(apart, "node")
    members = apart.groupBy("group").agg(F.count("*").alias("members"))
    held = own.select("group", "text").mapInArrow(tidy(_shingles(size)), "group long, shingle long").groupBy("group", "shingle").agg(F.count("*").alias("n"))
    core = staged(held.join(members, "group").where("2 * n > members").groupBy("group").agg(F.collect_list("shingle").alias("core")), "cores")
    differing = own.join(core, "group", "left").select("node", "root", "group", "size", "text", "core").mapInArrow(
        tidy(_differences(size)), "node long, root long, group long, size long, differences array<long>")
    over = F.size("differences") * whole - F.col("size") * rest
    differing = staged(differing.withColumn("over", over), "differences")

    least = differing.groupBy("group").agg(F.min(F.struct("over", "node", "root")).alias("least"))
    placed = differing.join(least, "group").withColumn("near", F.col("over") + F.col("least.over") <= 0)
    certain = staged(placed.where("near and root != least.root").select(F.col("least.node").alias("a"), F.col("node").alias("b"), "root", F.col("least.root").alias("new")), "links")

    moved = certain.groupBy("root").agg(F.min("new").alias("new"))
    # Whoever is near the least class only lacks links to classes that aren't.
    partner = F.when(F.col("near"), 1 - F.col("least.over")).otherwise(F.col("least.over"))
    needed = F.greatest(F.ceil((F.col("over") + partner) / (2 * whole)), F.lit(1))
    open_ = placed.withColumn("needed", needed).where(F.size("differences") >= F.col("needed")).join(moved, "root", "left")
    each = staged(open_.select("node", F.coalesce("new", "root").alias("root"), "group", "size", "over", "needed", F.explode("differences").alias("shingle")), "shingles")
    common = each.groupBy("group", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    node = Window.partitionBy("node")
    ranked = each.join(common, ["group", "shingle"]).withColumns({"shared": F.count("*").over(node), "rank": F.row_number().over(node.orderBy("n", "shingle"))})
    # What follows a shingle in both orders, and itself, is all that two sets can still share.
    ranked = ranked.withColumn("left", F.col("shared") - F.col("rank") + 1).where("left >= needed")
    prefix = staged(ranked.select("group", "shingle", "node", "root", "size", "over", "left"), "prefixes")
    side = lambda name: prefix.select("group", "shingle", F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("root", "size", "over", "left")))
    enough = F.least("a_left", "b_left") * (2 * whole) >= F.col("a_over") + F.col("b_over")
    fits = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
    open_pairs = side("a").join(side("b"), ["group", "shingle"]).where(F.expr("a < b and a_root != b_root") & enough & fits)
    return certain.select("a", "b"), open_pairs.select("a", "b").distinct()


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of classes (a, b) that the full sets confirm."""
    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"{name}_text"))
    both = side("a").join(_small(pairs), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text")
    return both.mapInArrow(tidy(_confirm(size, percent)), "a long, b long")


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that sizes and estimate leave. Signatures join the distinct
    pairs only: they are too wide to be shuffled once a band."""
    side = lambda name: classes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"{name}_size"), F.col("bits").alias(f"{name}_bits"))
    return staged(pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(_worth_checking(percent)).select("a", "b"), "pairs")


def _split(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """(band, node, root) of the buckets whose classes have several roots."""
    placed = staged(buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return placed.join(several.select("band"), "band")


def _other_hubs(split: DataFrame) -> DataFrame:
    """Each class with a random class of its bucket, if that has another root. Buckets
    draw by one of four orders, so that a group of copies has few such hubs."""
    order = F.xxhash64("node", F.pmod("band", F.lit(4)))
    hubs = split.groupBy("band").agg(F.min(F.struct(order.alias("order"), "node", "root")).alias("hub"))
    pairs = split.join(hubs, "band").where("root != hub.root")
    return pairs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    return staged(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links), "links")


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets overlap by `percent` or
    more of their union, directly or through others.

    Returns for each row doc_id, n_shingles, component_id (the smallest doc_id of
    its group), kept (whether it is that document), and `group`, which tells
    groups apart where ids are null or repeated. Words are runs of anything but
    ASCII white space, A-Z folded to lower case. A null, empty or blank text has
    no shingles and forms a group of its own; so does a text shorter than a
    shingle, unless another has the same words. Rows with the same id and text
    share a group, and all of them are kept where their id is the smallest.
    """
    marked = staged(signatures(docs, size), "signatures")
    classes = staged(
        marked.where("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.min_by(F.struct("row_key", "n_shingles", "bands", "bits"), "row_key").alias("first")
        ).select("node", "doc_id", "first.*"),
        "classes",
    )
    members = classes.select("node", F.explode("bands").alias("band"))
    ends = members.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    buckets = staged(members.join(ends.select("band", "hub"), "band"), "buckets")
    texts = _texts(buckets.select("node"), classes, docs)
    first = _links(_likely(buckets.where("hub < node").select(F.col("hub").alias("a"), F.col("node").alias("b")), classes, percent), texts, size, percent)
    roots = components(staged(first, "links"))

    buckets = buckets.select("band", "node")
    second = _links(_likely(_other_hubs(_split(buckets, roots)), classes, percent), texts, size, percent)
    roots = components(_joined(roots, second))

    split = staged(_split(buckets, roots).select("band", "node", "root"), "open")
    apart = split.select("node", "root").distinct().join(_surroundings(split), "node").join(classes.select("node", F.col("n_shingles").alias("size")), "node")
    certain, rest = compare_differences(staged(apart, "apart"), texts, size, percent)
    roots = components(_joined(roots, _links(staged(rest, "pairs"), texts, size, percent).union(certain)))

    placed = classes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = staged(placed.join(least, "root").select("node", F.col("root").alias("group"), "component_id"), "groups")
    return (
        marked.select("doc_id", "row_key", "n_shingles", "node").join(named, "node", "left")
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                F.coalesce("group", "row_key").alias("group"), "row_key")
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with its own
    columns. Of repeated rows one stays; so does every text without words."""
    marked = near_duplicates(docs, percent, size)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    name = unused(docs, "row_key")
    first = staged(marked.groupBy("group").agg(F.min(order)["row_key"].alias(name)).select(name), "first")
    return docs.withColumn(name, row_key(docs)).join(first, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
