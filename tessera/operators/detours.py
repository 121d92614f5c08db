"""Two-hop detours around the links of a directed graph.

A detour of a link closes a triangle with it. Triangles are found at their vertex with the
fewest links: each vertex lists only those neighbours that have more links than itself (ties by
id), and no such list is longer than the square root of twice the number of links, however many
links a hub has. Two linked vertices then share a triangle with every vertex that both list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import materialize


def _if(flag: str, items: Column) -> Column:
    return F.coalesce(F.when(F.col(flag), items), F.array())


def detour_counts(links: DataFrame) -> DataFrame:
    """``(src, dst, detour_count)`` for every link: the vertices w with links src to w and w to dst.

    ``links`` holds ordered pairs (src, dst) and no link from a vertex to itself. Repeated pairs make one link.
    """
    linked = materialize(
        links.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.bool_or(F.col("src") < F.col("dst")).alias("ab"), F.bool_or(F.col("src") > F.col("dst")).alias("ba"))
    )
    degrees = linked.select(F.explode(F.array("a", "b")).alias("v")).groupBy("v").agg(F.count("*").alias("n"))

    def degree(end: str) -> DataFrame:
        return degrees.select(F.col("v").alias(end), F.col("n").alias(f"{end}_links"))

    ranked = linked.join(degree("a"), "a").join(degree("b"), "b")
    a_first = F.col("a_links") <= F.col("b_links")  # a has the lesser id
    # ``up``: the vertex with fewer links has a link to the other one; ``down``: the reverse.
    pairs = materialize(ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("low"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("high"),
        F.when(a_first, F.col("ab")).otherwise(F.col("ba")).alias("up"),
        F.when(a_first, F.col("ba")).otherwise(F.col("ab")).alias("down"),
    ))
    lists = pairs.groupBy("low").agg(
        F.collect_list(F.when(F.col("up"), F.col("high"))).alias("to"),
        F.collect_list(F.when(F.col("down"), F.col("high"))).alias("from"),
    )

    def listed(end: str) -> DataFrame:
        return lists.select(F.col("low").alias(end), F.col("to").alias(f"{end}_to"), F.col("from").alias(f"{end}_from"))

    def found(src: Column, dst: Column, n: Column) -> Column:
        return F.struct(src.alias("src"), dst.alias("dst"), n.cast("long").alias("n"))

    low, high, none, one = F.col("low"), F.col("high"), F.lit(0), F.lit(1)
    # The list of the vertex with more links travels to the other one: it is mostly the shorter
    # list, and a hub that lists nobody drops out with all its pairs.
    shared = pairs.join(listed("high"), "high").join(listed("low"), "low").select(
        "low", "high", "up", "down",
        F.array_intersect("low_to", "high_to").alias("both_to"),
        F.array_intersect("low_from", "high_from").alias("both_from"),
        F.size(F.array_intersect("low_to", "high_from")).alias("over_up"),
        F.size(F.array_intersect("high_to", "low_from")).alias("over_down"),
    )
    detours = shared.select(F.explode(F.concat(
        _if("up", F.array(found(low, high, F.col("over_up")))),
        _if("down", F.array(found(high, low, F.col("over_down")))),
        _if("up", F.transform("both_to", lambda w: found(low, w, one))),
        _if("down", F.transform("both_to", lambda w: found(high, w, one))),
        _if("down", F.transform("both_from", lambda w: found(w, low, one))),
        _if("up", F.transform("both_from", lambda w: found(w, high, one))),
    )).alias("d")).select("d.*").where("n > 0")
    every = detours.unionByName(pairs.select(F.explode(F.concat(
        _if("up", F.array(found(low, high, none))), _if("down", F.array(found(high, low, none))),
    )).alias("d")).select("d.*"))
    return every.groupBy("src", "dst").agg(F.sum("n").alias("detour_count"))
