"""Density clustering (DBSCAN) as joins, aggregates and connected components.

Core points come from the degree of each point in the radius join. Clusters
are the connected components of core-to-core edges. A cluster is named by its
smallest core id and a border point takes the smallest adjacent cluster, so
labels do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.components import connected_components
from caseflow.operators.neighbours import radius_pairs
from caseflow.runtime import checkpoint_dir

NOISE = -1


def dbscan_from_edges(ids: DataFrame, edges: DataFrame, min_points: int) -> DataFrame:
    """Cluster labels from the within-radius edges of the points.

    ``ids`` holds ``id`` for every point; ``edges`` holds ``(src, dst)`` in both
    directions without self-pairs. A point is core when it has at least
    ``min_points - 1`` neighbours (it counts itself). Returns ``(id, cluster,
    is_core)``, noise labelled -1.
    """
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    cores = degree.where(F.col("deg") + 1 >= min_points).select(F.col("src").alias("id"))
    core_edges = edges.join(cores.withColumnRenamed("id", "src"), "src", "left_semi") \
        .join(cores.withColumnRenamed("id", "dst"), "dst", "left_semi")
    comps = connected_components(core_edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))) \
        .select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    core_labels = cores.join(comps, "id", "left").select("id", F.coalesce("cluster", "id").alias("cluster"))
    border = edges.join(cores.withColumnRenamed("id", "src"), "src", "left_anti") \
        .join(core_labels.withColumnRenamed("id", "dst"), "dst") \
        .groupBy(F.col("src").alias("id")).agg(F.min("cluster").alias("border_cluster"))
    out = ids.join(core_labels.withColumn("is_core", F.lit(True)), "id", "left").join(border, "id", "left")
    return out.select(
        "id", F.coalesce("cluster", "border_cluster", F.lit(NOISE)).cast("int").alias("cluster"),
        F.coalesce("is_core", F.lit(False)).alias("is_core"))


def dbscan(pts: DataFrame, eps: float, min_points: int, key: str = "id") -> DataFrame:
    """DBSCAN over a point table (see ``neighbours.points``) with long ``key`` ids."""
    edges = radius_pairs(pts, pts, eps, key, exclude_same=key)
    return dbscan_from_edges(pts.select(F.col(key).alias("id")), edges.drop("distance"),
                             min_points)


def spanning_forest(edges: DataFrame) -> DataFrame:
    """The minimum spanning forest of ``(a, b, weight)``, ties going to the smaller ids.

    Each round, every tree takes its lightest edge to another tree, so the
    number of trees that can still grow at least halves.
    """
    checkpoint_dir(edges.sparkSession)
    open_edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "weight") \
        .groupBy("a", "b").agg(F.min("weight").alias("weight")).withColumns({"ta": F.col("a"), "tb": F.col("b")})
    forest = edges.select("a", "b", "weight").limit(0)
    while True:
        open_edges = open_edges.checkpoint()
        if open_edges.isEmpty():
            return forest
        taken = open_edges.select(F.explode(F.array("ta", "tb")).alias("tree"),
                                  F.struct("weight", "a", "b").alias("edge")) \
            .groupBy("tree").agg(F.min("edge").alias("edge")).select("edge.a", "edge.b", "edge.weight").distinct()
        forest = forest.unionByName(taken).checkpoint()
        trees = connected_components(forest)
        open_edges = open_edges.drop("ta", "tb") \
            .join(trees.toDF("a", "ta"), "a").join(trees.toDF("b", "tb"), "b").where("ta <> tb")


def dbscan_sweep(pts: DataFrame, radii: Sequence[float], min_points: int,
                 key: str = "id") -> DataFrame:
    """Number of clusters and of noise points, ``(eps, n_clusters, n_noise)``, for every radius.

    A point becomes core at the distance of its ``min_points - 1``-th neighbour,
    and two core points join at their distance or when the later one becomes
    core. So the spanning forest over these weights holds every clustering at
    once: at a radius there are as many clusters as core points, less the
    forest's edges up to it. Points count once, not once per radius.
    """
    radii = sorted(map(float, radii))
    edges = radius_pairs(pts, pts, radii[-1], key, exclude_same=key).checkpoint()
    ids = pts.select(F.col(key).alias("id"))
    nearest = Window.partitionBy("src").orderBy("distance")
    core = ids.withColumn("core", F.lit(0.0)) if min_points <= 1 else \
        edges.withColumn("_k", F.row_number().over(nearest)).where(F.col("_k") == min_points - 1) \
        .select(F.col("src").alias("id"), F.col("distance").alias("core"))
    reach = edges.join(core.toDF("dst", "dst_core"), "dst") \
        .withColumn("weight", F.greatest("distance", "dst_core"))
    joined = reach.where("src < dst").join(core.toDF("src", "src_core"), "src") \
        .select(F.col("src").alias("a"), F.col("dst").alias("b"), F.greatest("weight", "src_core").alias("weight"))
    covered = reach.select(F.col("src").alias("id"), F.col("weight").alias("at")) \
        .unionByName(core.select("id", F.col("core").alias("at"))).groupBy("id").agg(F.min("at").alias("at"))
    changes = core.select(F.col("core").alias("at"), F.lit(1).alias("clusters"), F.lit(0).alias("noise")) \
        .unionByName(spanning_forest(joined).select(F.col("weight").alias("at"), F.lit(-1).alias("clusters"),
                                                    F.lit(0).alias("noise"))) \
        .unionByName(covered.select("at", F.lit(0).alias("clusters"), F.lit(-1).alias("noise")))
    steps = F.array(*map(F.lit, radii))
    first = changes.groupBy(F.size(F.filter(steps, lambda r: r < F.col("at"))).alias("pos")) \
        .agg(F.sum("clusters").alias("clusters"), F.sum("noise").alias("noise"))
    table = ids.groupBy().agg(F.count(F.lit(1)).alias("n")).select("n", F.posexplode(steps).alias("pos", "eps"))
    so_far = Window.orderBy("pos")
    return table.join(first, "pos", "left").select(
        "eps", F.coalesce(F.sum("clusters").over(so_far), F.lit(0)).cast("long").alias("n_clusters"),
        (F.col("n") + F.coalesce(F.sum("noise").over(so_far), F.lit(0))).cast("long").alias("n_noise"))


def density_outliers(pts: DataFrame, eps: float, min_points: int, key: str = "id") -> DataFrame:
    """``(id, is_outlier)``: not core and within ``eps`` of no core point.

    Needs no clustering: a point is an outlier exactly when it is not core
    and has no core neighbour.
    """
    edges = radius_pairs(pts, pts, eps, key, exclude_same=key)
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    cores = degree.where(F.col("deg") + 1 >= min_points).select(F.col("src").alias("id"))
    near_core = edges.join(cores.withColumnRenamed("id", "dst"), "dst", "left_semi") \
        .select(F.col("src").alias("id"))
    covered = cores.unionByName(near_core).distinct().withColumn("covered", F.lit(True))
    return pts.select(F.col(key).alias("id")).join(covered, "id", "left") \
        .select("id", F.col("covered").isNull().alias("is_outlier"))
