"""Connected components of catalog graphs, as iterative DataFrame jobs.

Links come from groups ("these songs share a key and a writer"); instead of
all pairs of a group, every member is linked to the group's least member,
which keeps the same components with one edge per member.  Components are
found by min-label propagation with pointer jumping: every round each node
takes the least label among itself and its neighbours, then the label of its
label.  Each round is a join and a two-phase aggregate, and the labels are
stored as a table in the shared folder so the plan never grows with the rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuelink.operators.analytics import song_tokens
from cuelink.operators.blocking import lookup_pairs
from cuelink.session import work_dir
from cuelink.sources.tables import store_table


def star_edges(members: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Edges (src, dst) from every member of a group to the group's least member."""
    least = members.groupBy(*group_cols).agg(F.min(node).alias("_hub"))
    joined = members.join(least, group_cols)
    return (
        joined.where(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, work: str | None = None
) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``
    (direction does not matter).  Every round's labels are stored as a
    table under ``work`` (by default a new folder in the shared folder), so
    each round starts from files.  Returns (node, component).
    """
    spark = nodes.sparkSession
    work = work or work_dir(spark, "components")
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct()
    both = store_table(both, f"{work}/edges")
    labels = store_table(
        nodes.select(F.col("node"), F.col("node").alias("label")).distinct(), f"{work}/round=0"
    )
    for i in count(1):
        offered = both.join(labels.select(F.col("node").alias("src"), "label"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        spread = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("node").alias("_l"), F.col("label").alias("_ll"))
        jumped = spread.join(hop, spread["label"] == hop["_l"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label")
        )
        jumped = store_table(jumped, f"{work}/round={i}")
        changed = (
            jumped.join(labels.select("node", F.col("label").alias("_old")), "node")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def _with_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")


def catalog_duplicate_clusters(lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songs linked by a shared index key and a shared writer token, closed transitively."""
    codes = catalog.select(F.col("database_song_code").alias("node")).where(F.col("node").isNotNull()).distinct()
    keyed = lookup_pairs(lookup).join(codes, F.col("lookup_song_code") == F.col("node")).select(
        "lookup_key", F.col("node").alias("code")
    )
    tokens = song_tokens(catalog).select(F.col("database_song_code").alias("code"), "writer_token")
    members = keyed.join(tokens, "code").select("lookup_key", "writer_token", "code").distinct()
    edges = star_edges(members, ["lookup_key", "writer_token"], "code")
    labelled = _with_sizes(connected_components(codes, edges))
    return labelled.where(F.col("size") >= 2).select(
        F.col("node").alias("database_song_code"),
        F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )


def writer_collaboration_components(catalog: DataFrame) -> DataFrame:
    """Writer tokens connected through songs they share, closed transitively."""
    pairs = song_tokens(catalog)
    nodes = pairs.select(F.col("writer_token").alias("node")).distinct()
    edges = star_edges(pairs, ["database_song_code"], "writer_token")
    labelled = _with_sizes(connected_components(nodes, edges))
    return labelled.select(
        F.col("node").alias("writer_token"),
        F.col("component").alias("component_id"),
        F.col("size").alias("component_size"),
    )
