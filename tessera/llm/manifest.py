"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows of a group (a source, a shard) are the leaves of a tree in which every three
consecutive nodes have one parent; the groups' roots are the leaves of one more tree,
whose root stands for the whole dataset. Each level is one window over its nodes: lag
and lead columns of fixed offsets, masked by a node's slot in its run and by the run's
length, hold the siblings, and the first node of a run makes the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.operators.indexing import consecutive_index

FAN_OUT = 3
#: Nodes sorted together; a multiple of the fan-out, so that no run is cut.
NODES_PER_WINDOW = FAN_OUT * 4096

PATH = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values in hex: each as its UTF-8 byte count, ':' and text, '-' if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests of each node's siblings before and after it, each side joined."""
    run = Window.partitionBy("tree", F.expr(f"position div {NODES_PER_WINDOW}")).orderBy("position")
    slot, following = F.col("position") % FAN_OUT, F.col("size") - F.col("position") - 1

    def sibling(value: Column, present: Column) -> Column:
        return F.when(present, value).otherwise("")

    return nodes.select(
        "*",
        F.concat(sibling(F.lag("digest", 2).over(run), slot == 2),
                 sibling(F.lag("digest", 1).over(run), slot >= 1)).alias("before"),
        F.concat(sibling(F.lead("digest", 1).over(run), (slot <= 1) & (following >= 1)),
                 sibling(F.lead("digest", 2).over(run), (slot == 0) & (following >= 2))).alias("after"),
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Every level of the trees from the leaves up, each stored; the last holds only roots.

    ``leaves`` has tree, position (from 0), size (leaves of the tree) and digest. A tree's
    root has size 1 and isn't carried further.
    """
    levels = [stored(_with_siblings(leaves), "manifest-level")]
    longest = leaves.agg(F.max("size")).first()[0] or 0
    while longest > 1:
        parents = levels[-1].where((F.col("size") > 1) & (F.col("position") % FAN_OUT == 0)).select(
            "tree", F.expr(f"position div {FAN_OUT}").alias("position"),
            F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        levels.append(stored(_with_siblings(parents), "manifest-level"))
        longest = -(-longest // FAN_OUT)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    tops = [level.where("size = 1").select("tree", F.col("digest").alias("top")) for level in levels]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.unionByName(more)
    return roots


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Leaves with the siblings on their way up; ``above`` continues the path of each tree's root.

    ``above`` has tree, path and further columns, which all leaves of the tree get. Paths are
    handed down level by level, so a join's keys are runs, never whole trees.
    """
    carried = [c for c in above.columns if c != "tree"]
    handed = None
    for level in reversed(levels):
        here = level.where("size = 1").join(above, "tree")
        if handed is not None:
            below = level.where("size > 1").withColumn("_up", F.expr(f"position div {FAN_OUT}"))
            step = F.array(F.struct("before", "after"))
            here = here.unionByName(
                below.join(handed, ["tree", "_up"]).drop("_up").withColumn("path", F.concat(step, "path"))
            )
        handed = here.select("tree", F.col("position").alias("_up"), *carried)
    return here.drop("before", "after")


def build_manifest(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """The subroot, the root and the proof path of every row.

    ``digest`` names the column of leaf digests. Leaves of a ``group`` ascend by ``order``, then by
    digest, so repeated rows give the same root in any order; a null group is one of its own and
    comes first, a null ``order`` too. Groups ascend by their bytes. The result has ``row`` (all input
    columns), subroot, root and path: per level the siblings before and after. No rows give no rows.
    """
    named = rows.select(F.struct("*").alias("row"), F.col(digest).alias("digest"),
                        F.col(group).alias("group"), F.col(order).alias("order"))
    placed = consecutive_index(
        named, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.asc("digest")], "index"
    )
    trees = placed.groupBy("group").agg(F.min("index").alias("tree"), F.count("*").alias("size"))
    same = F.col("group").eqNullSafe(F.col("of"))
    leaves = placed.join(trees.withColumnRenamed("group", "of"), same).select(
        "tree", (F.col("index") - F.col("tree")).alias("position"), "size", "digest", "row"
    )
    levels = _levels(leaves)
    # The groups' roots, in the order of the groups, are the leaves of the tree above.
    roots = consecutive_index(_roots(levels), [F.asc("tree")], "position")
    subroots = roots.select(F.lit(0).alias("tree"), "position", F.lit(roots.count()).cast("long").alias("size"),
                            F.col("top").alias("digest"), F.col("tree").alias("of"))
    upper = _levels(subroots)
    top = _roots(upper).select("tree", F.col("top").alias("root"), F.array().cast(PATH).alias("path"))
    above = _proofs(upper, top).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _proofs(levels, stored(above, "manifest-roots")).select("row", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 in hex of all siblings of a path, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(digest: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a path; the dataset's root if the leaf is genuine."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
