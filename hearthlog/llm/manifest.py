"""A manifest of a table as a tree of hashes, with a proof for every row.

Rows are leaves, ordered within their group. Every 16 neighbours become one node, until
one is left for the group; the groups' nodes are joined up in the same way. The last
node, the root, stands for the whole table: whoever knows it can check any single row
by the hashes beside its way up.

A node is labelled with the interval of leaf ranks that it covers. Its ancestors are the
nodes whose intervals contain its own, and what a parent's interval holds besides it
are its siblings. All of it is Spark's own functions. No task sees more of a group than
its share, and proofs are only ever shuffled once for 16 leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.llm.staging import staged

#: Nodes that are joined to one.
FAN_OUT = 16

_NO_STEPS = "array<struct<left:string,right:string>>"


def row_digest(values: list[Column]) -> Column:
    """Hash of a row: of each value as text, with its length in bytes before it, so that
    no two rows read the same. A null is a dash."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by the hashes left and right of its way up."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One hash for all hashes of a proof, from the leaf's siblings upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, key, digest, row) as nodes: `low` and `high` bound the ranks that a
    node covers in its tree, and `size` is the tree's number of leaves. Spark sorts the
    table over all tasks; places within a task then only need the counts before it."""
    order = ["tree", "key", "digest"]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = staged(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "leaves")
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    low = F.col("place") + F.col("shift")
    return placed.join(runs, ["tree", "part"]).select("tree", "size", low.alias("low"), (low + 1).alias("high"), "digest", "row")


def _bucket(level: int) -> Column:
    """Number of the node of a level whose interval contains a node's."""
    return F.floor(F.col("low") / F.lit(FAN_OUT**level)).cast("long")


def _joined(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of a level, with those below them as `children`. The only leaf of a
    tree stands for itself."""
    columns = [c for c in nodes.columns if c not in ("tree", "size")]
    children = F.sort_array(F.collect_list(F.struct(*columns)))
    made = nodes.groupBy("tree", "size", _bucket(level).alias("bucket")).agg(children.alias("children"))
    text = F.array_join(F.transform("children", lambda c: c["digest"]), "")
    return made.select(
        "tree", "size", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
        F.when(F.col("size") == 1, text).otherwise(F.sha2(text, 256)).alias("digest"), "children")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above the leaves, level by level, until every tree is one node."""
    levels = [staged(_joined(_ranked(leaves), 1), "nodes")]
    while not (rest := levels[-1].where("high - low < size")).isEmpty():
        levels.append(staged(_joined(rest.drop("children"), len(levels) + 1), "nodes"))
    return levels


def _whole(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of every tree's last node."""
    return reduce(DataFrame.union, (level.where("high - low = size").select("tree", "digest") for level in levels))


def _step(children: Column, low: Column, high: Column) -> Column:
    """The hashes left and right of an interval within its parent's."""
    text = lambda side: F.array_join(F.transform(F.filter(children, side), lambda c: c["digest"]), "")
    return F.struct(text(lambda c: c["high"] <= low).alias("left"), text(lambda c: c["low"] >= high).alias("right"))


def _proved(levels: list[DataFrame], trees: DataFrame) -> DataFrame:
    """The leaves (digest, row) with their proof and the other columns of `trees`, which
    has the proof of each tree's last node. From the top down, every node meets the one
    node of the next level whose interval contains its own."""
    named = [c for c in trees.columns if c not in ("tree", "proof")]
    upper = None
    for level in range(len(levels), 0, -1):
        nodes = levels[level - 1]
        found = nodes.where("high - low = size").join(trees, "tree").select(*nodes.columns, "proof", *named)
        if upper is not None:
            above = upper.select("tree", _bucket(level + 1).alias("bucket"), F.col("low").alias("above_low"), F.col("high").alias("above_high"), F.col("children").alias("beside"), "proof", *named)
            inner = nodes.where("high - low < size").withColumn("bucket", _bucket(level + 1)).join(above, ["tree", "bucket"]).where("above_low <= low and high <= above_high")
            proof = F.concat(F.array(_step(F.col("beside"), F.col("low"), F.col("high"))), F.col("proof"))
            found = found.union(inner.select(*nodes.columns, proof.alias("proof"), *named))
        upper = staged(found, "proofs") if level > 1 else found
    leaves = upper.select("size", "children", "proof", *named, F.explode("children").alias("leaf"))
    own = F.when(F.col("size") > 1, F.array(_step(F.col("children"), F.col("leaf.low"), F.col("leaf.high")))).otherwise(F.array().cast(_NO_STEPS))
    return leaves.select("leaf.digest", "leaf.row", F.concat(own, F.col("proof")).alias("proof"), *named)


def inclusion_proofs(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """The rows with `subroot`, the last node of their group, `root`, that of the whole
    table, and `proof`: the hashes left and right of the row's way to the root, from its
    own siblings upwards. Columns of these names are replaced.

    `leaf` names the column with each row's hash. Within a group, leaves ascend by
    `key`, nulls first, rows with the same key by hash; groups ascend as UTF-8 bytes,
    null first. Repeated rows are leaves of their own. All columns must be sortable. An
    empty table has no root and returns no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    lower = _levels(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")))
    upper = _levels(_whole(lower).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row")))
    root = _whole(upper).select("tree", F.array().cast(_NO_STEPS).alias("proof"), F.col("digest").alias("root"))
    trees = staged(_proved(upper, root).select("row.tree", "proof", F.col("digest").alias("subroot"), "root"), "subroots")
    return _proved(lower, trees).select("row.*", "subroot", "root", "proof")


def audit(rows: DataFrame, recorded: list[str], found: list[str], group: str, key: str) -> DataFrame:
    """Which rows are still as they were when the manifest was made?

    The columns `recorded` are those the manifest was made of; `found` names in the same
    order what the rows hold now. Returns key, `leaf`, `subroot`, `root` and `proof` as
    recorded, `folded_root`, where the row leads as it is now, and `verified`, whether
    that is the root. Nulls, empty and repeated rows are handled as in inclusion_proofs.
    """
    leaf = row_digest([F.col(c) for c in recorded])
    now = row_digest([F.col(c) for c in found])
    proved = inclusion_proofs(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf.alias("leaf"), now.alias("now")), "group", "key")
    checked = proved.withColumn("folded_root", folded(F.col("now"), F.col("proof")))
    return checked.select(F.col("key").alias(key), "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
