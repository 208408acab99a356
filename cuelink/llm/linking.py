"""Groups of near-duplicates from shared buckets, without comparing all pairs of a bucket.

Items that share a bucket may be alike.  Each is first compared with the most
central item of its bucket, the one that shares buckets with the most items.
It tends to be what the others were copied from, so the many copies of a large
group join at once, also when they are less like each other.
While many items of a bucket still lie outside its largest group, all of them
are compared with one more item, another one in each bucket; a copy shares many
buckets with its group and so meets many of its members.  The few that are left
outside are then compared with all of the bucket's items of other groups, so no
link within a bucket is missed.  Fingerprints rule out unlikely pairs before the exact comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuelink.llm.texts import written
from cuelink.operators.graph import connected_components

#: With at most so many items outside its largest group, a bucket is compared in full: its pairs grow with its size only.
FEW = 16


def distance(a: Column, b: Column, longs: int) -> Column:
    """How many bits of two fingerprints of so many longs differ."""
    bits = [F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(longs)]
    return sum(bits[1:], bits[0])


def linked_groups(
    items: DataFrame,
    alike: Callable[[Column, Column], Column],
    verified: Callable[[DataFrame], Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """(node, component): the least node each linked node can reach; nodes without links are left out.

    ``items`` has node (long), fingerprint (longs) and buckets (longs), one row
    per node.  ``alike`` tells from two fingerprints whether the pair is worth
    the exact comparison.  ``verified`` gets the nodes that share a bucket and returns
    the exact comparison, a function that keeps the true ones of pairs (a, b).
    """
    members = items.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = written(members.join(shared, "bucket"))
    central = members.groupBy("node").agg(F.sum("size").alias("company"))
    hubs = members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("company", "node"))["node"].alias("hub"))
    prints = written(items.join(members.select("node").distinct(), "node").select("node", "fingerprint"))
    true_pairs = verified(prints.select("node"))

    def compared(met: DataFrame) -> DataFrame:
        """The true links among items and the hubs (node, hub) they meet."""
        pairs = met.where(F.col("node") != F.col("hub")).select(
            F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        return written(true_pairs(
            pairs.join(prints.select(F.col("node").alias("a"), F.col("fingerprint").alias("fa")), "a")
            .join(prints.select(F.col("node").alias("b"), F.col("fingerprint").alias("fb")), "b")
            .where(alike(F.col("fa"), F.col("fb"))).select("a", "b")))

    def unsettled(groups: DataFrame) -> DataFrame:
        """(bucket, node, component, main, outside) of buckets with several groups; outside counts the items not in the main one."""
        placed = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
        mixed = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
            F.max(F.struct("n", "component"))["component"].alias("main"), (F.sum("n") - F.max("n")).alias("outside")
        ).where("outside > 0")
        return written(placed.join(mixed, "bucket"))

    edges = compared(members.join(hubs, "bucket"))
    groups = components(edges)
    mixed = unsettled(groups)
    crowd, before = _crowd(mixed), None
    turn = 0
    while crowd and (before is None or 2 * crowd <= before):
        turn += 1
        crowded = mixed.where(F.col("outside") > FEW)
        order = F.xxhash64("bucket", "node", F.lit(turn))
        hubs = crowded.groupBy("bucket").agg(
            F.min(F.struct(order.alias("order"), F.col("node").alias("hub"), F.col("component").alias("of"))).alias("h")
        ).select("bucket", "h.hub", "h.of")
        more = compared(crowded.join(hubs, "bucket").where(F.col("component") != F.col("of")))
        edges = edges.unionByName(more)
        groups = components(edges)
        mixed = unsettled(groups)
        crowd, before = _crowd(mixed), crowd

    mixed = mixed.join(prints, "node")
    left = mixed.where(F.col("component") != F.col("main")).select(
        "bucket", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("fingerprint").alias("fa"))
    right = mixed.select(
        "bucket", F.col("node").alias("b"), F.col("component").alias("cb"), F.col("fingerprint").alias("fb"))
    rest = left.join(right, "bucket").where(
        (F.col("ca") != F.col("cb")) & alike(F.col("fa"), F.col("fb"))
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = written(true_pairs(rest))
    return components(edges.unionByName(more)) if more.take(1) else groups


def _crowd(mixed: DataFrame) -> int:
    """How many items of buckets with more than a few outside their largest group are outside."""
    return mixed.where((F.col("outside") > FEW) & (F.col("component") != F.col("main"))).count()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with a link (a, b): the least node it can reach."""
    ends = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    nodes = ends.select(F.col("src").alias("node")).union(ends.select("dst")).distinct()
    return connected_components(nodes, ends)
