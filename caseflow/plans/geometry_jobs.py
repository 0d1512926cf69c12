"""Component, neighbour and density jobs over the scaled days of the
national feature table.

Each day is a point: its 22 features, forward-filled and robust-scaled. The
first two principal-component scores of the same points serve as grid
coordinates for the distance joins; they are an orthonormal projection, so
the joins stay exact.
"""

from __future__ import annotations

from pyspark.ml.feature import BucketedRandomProjectionLSH, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators import density as dn
from caseflow.operators import neighbours as nb
from caseflow.operators import pca
from caseflow.operators import profile as pf
from caseflow.plans.feature_jobs import FEATURES, model_features
from caseflow.runtime import checkpoint_dir
from caseflow.sources import tables

# DBSCAN settings: the neighbourhood radius and the minimum neighbourhood size (self included).
EPS, MIN_POINTS = 3.0, 3
# Radii of the sweep: 0.3 to 4.9 in steps of 0.1, as exact tenths.
SWEEP_RADII = tuple(k / 10 for k in range(3, 50))
# Neighbours per day in the neighbour graph.
NEIGHBOURS = 3
N_COMPONENTS = 4


def scaled_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """``date``, ``id`` (0-based date rank), ``new_cases`` and the 22 robust-scaled features.

    The rank is a window over the day table, whose size is set by the
    calendar. The day table is materialised before its quartiles are taken, so
    the line list is processed once, and again with the ids for all consumers.
    """
    checkpoint_dir(spark)
    table = model_features(spark, base_dir).checkpoint()
    scaled = pf.robust_scale_wide(table, ["date", "new_cases"], FEATURES)
    ranked = scaled.withColumn("id", (F.row_number().over(Window.orderBy("date")) - 1).cast("long"))
    return ranked.select("date", "id", "new_cases", *FEATURES).checkpoint()


def fitted_components(days: DataFrame) -> pca.Components:
    """Principal components of the scaled days."""
    return pca.fit_components(days, FEATURES)


def day_points(days: DataFrame, comps: pca.Components) -> DataFrame:
    """Point table of the days, gridded on their first two component scores."""
    with_grid = days.select("date", "id", *FEATURES, comps.score(0).alias("g1"),
                            comps.score(1).alias("g2"))
    return nb.points(with_grid, "id", FEATURES, ["g1", "g2"], extra=["date"])


def _dates(days: DataFrame, col: str) -> DataFrame:
    return days.select(F.col("id").alias(col), F.col("date").alias(f"{col}_date"))


def component_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated scores of each day on the first four principal components."""
    days = scaled_days(spark, base_dir)
    return fitted_components(days).scores(days, ["date"], N_COMPONENTS)


def component_scores_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the dated component scores as CSV with a header."""
    scores = component_scores(spark, base_dir)
    return tables.write_and_reload_delimited(
        scores, tables.job_output_path(spark, base_dir, "component_scores"))


def pca_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of the 22 features on the first four components."""
    comps = fitted_components(scaled_days(spark, base_dir))
    return pca.loadings_table(spark, comps, N_COMPONENTS)


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance share of every component and its running total."""
    return pca.variance_table(spark, fitted_components(scaled_days(spark, base_dir)))


def radius_distance_join(spark: SparkSession, base_dir: str, radius: float = EPS) -> DataFrame:
    """Every ordered pair of different days within ``radius`` of each other."""
    days = scaled_days(spark, base_dir)
    pts = day_points(days, fitted_components(days))
    pairs = nb.radius_pairs(pts, pts, radius, "id", exclude_same="id")
    return pairs.join(_dates(days, "src"), "src").join(_dates(days, "dst"), "dst") \
        .select(F.col("src_date").alias("src"), F.col("dst_date").alias("dst"), "distance")


def _knn_graph(spark: SparkSession, base_dir: str, k: int) -> DataFrame:
    days = scaled_days(spark, base_dir)
    pts = day_points(days, fitted_components(days))
    edges = nb.knn_pairs(pts, pts, k, "id", exclude_same="id")
    return edges.join(_dates(days, "src"), "src").join(_dates(days, "dst"), "dst") \
        .select(F.col("src_date").alias("src"), "rank", F.col("dst_date").alias("dst"),
                "distance")


def nearest_neighbour_graph(spark: SparkSession, base_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """Edges from each day to its ``k`` nearest other days, ranked."""
    return _knn_graph(spark, base_dir, k)


def neighbour_distance_curve(spark: SparkSession, base_dir: str,
                             k: int = NEIGHBOURS) -> DataFrame:
    """All k-nearest-neighbour distances in ascending order, numbered from 0."""
    edges = _knn_graph(spark, base_dir, k)
    return edges.select(
        (F.row_number().over(Window.orderBy("distance")) - 1).cast("long").alias("position"),
        "distance")


def dbscan_labels(spark: SparkSession, base_dir: str, eps: float = EPS,
                  min_points: int = MIN_POINTS) -> DataFrame:
    """Cluster label and core flag of every day; noise is -1."""
    days = scaled_days(spark, base_dir)
    pts = day_points(days, fitted_components(days))
    labels = dn.dbscan(pts, eps, min_points)
    return labels.join(days.select("id", "date"), "id").select("date", "cluster", "is_core")


def dbscan_radius_sweep(spark: SparkSession, base_dir: str,
                        min_points: int = MIN_POINTS) -> DataFrame:
    """Number of clusters and of noise days for each radius of the sweep."""
    days = scaled_days(spark, base_dir)
    pts = day_points(days, fitted_components(days))
    return dn.dbscan_sweep(pts, SWEEP_RADII, min_points)


def density_outliers(spark: SparkSession, base_dir: str, eps: float = EPS,
                     min_points: int = MIN_POINTS) -> DataFrame:
    """Days within no core day's radius, flagged, with their total count."""
    days = scaled_days(spark, base_dir)
    pts = day_points(days, fitted_components(days))
    flags = dn.density_outliers(pts, eps, min_points)
    total = F.count(F.when(F.col("is_outlier"), F.lit(1))).over(Window.partitionBy())
    return flags.join(days.select("id", "date"), "id").select(
        "date", "is_outlier", total.alias("n_outliers"))


def density_outlier_report(spark: SparkSession, base_dir: str, eps: float = EPS,
                           min_points: int = MIN_POINTS) -> DataFrame:
    """Cluster labels and outlier flags of the days beside their first two scores."""
    days = scaled_days(spark, base_dir)
    comps = fitted_components(days)
    labels = dn.dbscan(day_points(days, comps), eps, min_points)
    scores = comps.scores(days, ["id", "date"], 2)
    return labels.join(scores, "id").select(
        "date", "cluster", "is_core", (F.col("cluster") == dn.NOISE).alias("is_outlier"),
        "pc_1", "pc_2")


def approximate_neighbours(spark: SparkSession, base_dir: str, k: int = NEIGHBOURS,
                           radius: float = 2 * EPS, bucket_length: float = EPS,
                           tables_count: int = 4, seed: int = 0) -> DataFrame:
    """Approximate ``k`` nearest days by random-projection hashing.

    Candidate pairs share a hash bucket in at least one of the hash tables
    and lie within ``radius``; the ``k`` closest candidates of each day are
    kept. Days with fewer than ``k`` candidates get their exact neighbours
    instead, however far away. For the others, exactness is traded for a join
    whose cost grows with bucket sizes instead of with all pairs.
    """
    days = scaled_days(spark, base_dir)
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="v").transform(days) \
        .select("id", "date", "v")
    lsh = BucketedRandomProjectionLSH(inputCol="v", outputCol="h", bucketLength=bucket_length,
                                      numHashTables=tables_count, seed=seed).fit(vec)
    pairs = lsh.approxSimilarityJoin(vec, vec, radius, distCol="distance") \
        .select(F.col("datasetA.date").alias("src"), F.col("datasetB.date").alias("dst"),
                "distance").where(F.col("src") != F.col("dst"))
    w = Window.partitionBy("src").orderBy("distance", "dst")
    near = pairs.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= k).select("src", "rank", "dst", "distance").checkpoint()
    full = near.where(F.col("rank") == k).select("src")
    pts = day_points(days, fitted_components(days))
    alone = pts.join(full, pts["date"] == full["src"], "left_anti")
    exact = nb.knn_pairs(alone, pts, k, "id", exclude_same="id")
    exact = exact.join(_dates(days, "src"), "src").join(_dates(days, "dst"), "dst") \
        .select(F.col("src_date").alias("src"), "rank", F.col("dst_date").alias("dst"), "distance")
    return near.join(full, "src", "left_semi").unionByName(exact)


def component_scatter_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of the annotated component plot: two scores and the day of the month per date."""
    return component_scores_export(spark, base_dir).select(
        "date", "pc_1", "pc_2", F.substring(F.date_format("date", "dd/MM/yyyy"), 1, 2).alias("label"))
