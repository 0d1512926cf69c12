"""Exact distance joins and nearest neighbours without a cross join.

Points carry a feature vector and a few grid coordinates that are an
orthonormal projection of it (principal-component scores, or a subset of the
features themselves). A projection never lengthens a distance, so two points
within radius ``r`` fall in the same or adjacent grid cells of width ``r``.
The join is therefore an equi-join on cell keys followed by an exact filter on
the full distance: no pair within the radius is lost, and far-apart points are
never paired.

Nearest neighbours are searched from coarse grid cells to fine ones. A cell
knows how many reference points it holds and the box around their features, so
it bounds their distances from both sides. Cells that are nearer at their
farthest corner and together hold ``k`` points give each query point a radius
of its own; whatever lies beyond it is dropped before the next, finer grid. In
the end a query point meets the points of a few small cells, be it in a dense
crowd or far from everything.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A grid is fine enough when no cell holds more reference points than this.
CELL_POINTS = 32
MOST_HALVINGS = 20


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared differences of two equal-length arrays, in index order."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0), lambda acc, x: acc + x)


def points(df: DataFrame, key: str, features: Sequence[str], grid: Sequence[str],
           extra: Sequence[str] = ()) -> DataFrame:
    """Shape rows as points: ``key``, ``vec`` (the features), ``g`` (grid coordinates)."""
    return df.select(
        key, *extra,
        F.array(*[F.col(c).cast("double") for c in features]).alias("vec"),
        F.array(*[F.col(c).cast("double") for c in grid]).alias("g"))


def _cell_key(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda x: x.cast("string")), ",")


def _cells(g: Column, width: float) -> Column:
    return F.transform(g, lambda x: F.floor(x / F.lit(width)))


def _neighbour_keys(g: Column, width: float, dims: int) -> Column:
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=dims)]
    cells = _cells(g, width)
    shifted = F.transform(F.array(*[F.array(*[F.lit(x) for x in o]) for o in offsets]),
                          lambda o: _cell_key(F.zip_with(cells, o, lambda c, d: c + d)))
    return F.explode(shifted)


def radius_pairs(left: DataFrame, right: DataFrame, radius: float, key: str,
                 exclude_same: str | None = None, dims: int | None = None) -> DataFrame:
    """All pairs ``(src, dst, distance)`` with Euclidean distance <= ``radius``.

    ``left`` and ``right`` are point tables from ``points``. Pairs whose
    ``exclude_same`` values are equal are dropped (the key itself drops
    self-pairs; a fold column drops same-fold pairs).
    """
    if dims is None:
        dims = len(left.select("g").first()["g"]) if not left.isEmpty() else 1
    width = radius if radius > 0 else 1e-12
    l_cols = [F.col(key).alias("src"), F.col("vec").alias("l_vec")]
    r_cols = [F.col(key).alias("dst"), F.col("vec").alias("r_vec")]
    if exclude_same:
        l_cols.append(F.col(exclude_same).alias("l_ex"))
        r_cols.append(F.col(exclude_same).alias("r_ex"))
    lhs = left.select(*l_cols, _neighbour_keys(F.col("g"), width, dims).alias("cell"))
    rhs = right.select(*r_cols, _cell_key(_cells(F.col("g"), width)).alias("cell"))
    pairs = lhs.join(rhs, "cell")
    if exclude_same:
        pairs = pairs.where(~F.col("l_ex").eqNullSafe(F.col("r_ex")))
    dist = F.sqrt(squared_distance(F.col("l_vec"), F.col("r_vec")))
    return pairs.select("src", "dst", dist.alias("distance")) \
        .where(F.col("distance") <= F.lit(radius))


def _box_distances(vec: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """Distances from a point to the nearest and the farthest point of a box."""
    beside = F.zip_with(F.zip_with(low, vec, lambda a, x: a - x), F.zip_with(vec, high, lambda x, b: x - b),
                        lambda a, b: F.greatest(a, b, F.lit(0.0)))
    across = F.zip_with(F.zip_with(low, vec, lambda a, x: F.abs(a - x)),
                        F.zip_with(high, vec, lambda b, x: F.abs(b - x)), lambda a, b: F.greatest(a, b))
    length = [F.sqrt(F.aggregate(side, F.lit(0.0), lambda acc, x: acc + x * x)) for side in (beside, across)]
    return length[0], length[1]


def _finest_grid(refs: DataFrame, low: list[float], span: float) -> int:
    """Times to halve the cells until each holds ``CELL_POINTS`` at most, or none gets smaller by it."""
    depth = F.explode(F.sequence(F.lit(0), F.lit(MOST_HALVINGS))).alias("depth")
    cell = F.transform(F.zip_with("g", F.array(*map(F.lit, low)), lambda x, a: x - a),
                       lambda x: F.floor(x / F.lit(span) * F.pow(F.lit(2.0), F.col("depth"))))
    fullest = refs.select("g", depth).groupBy("depth", cell.alias("cell")).count() \
        .groupBy("depth").agg(F.max("count").alias("n")).orderBy("depth").collect()
    enough = max(CELL_POINTS, fullest[-1]["n"])
    return next(row["depth"] for row in fullest if row["n"] <= enough)


def knn_pairs(queries: DataFrame, refs: DataFrame, k: int, key: str,
              exclude_same: str | None = None) -> DataFrame:
    """The ``k`` nearest reference points of each query point, exactly.

    Returns ``(src, rank, dst, distance)`` with ranks 1..k ordered by
    distance, ties broken by the smaller ``dst``. Query points with fewer
    than ``k`` candidates get fewer rows. Pairs with equal ``exclude_same``
    do not count.
    """
    if refs.isEmpty() or queries.isEmpty():
        return queries.select(F.col(key).alias("src"), F.lit(0).alias("rank"), F.col(key).alias("dst"),
                              F.lit(0.0).alias("distance")).limit(0)
    dims, size = refs.select(F.size("g"), F.size("vec")).first()
    ends = refs.agg(*[f(F.col("g")[i]) for f in (F.min, F.max) for i in range(dims)]).first()
    low = list(ends[:dims])
    span = max(max(b - a for a, b in zip(low, ends[dims:])) * (1 + 1e-9), 1e-12)
    depth = _finest_grid(refs, low, span)

    # Only a few points share the key, but a fold may hold any share of a cell.
    apart = exclude_same if exclude_same != key else None
    needed = k if exclude_same != key else k + refs.groupBy(key).count().agg(F.max("count")).first()[0]
    same = F.col(apart) if apart else F.lit(0)
    place = F.transform(F.zip_with("g", F.array(*map(F.lit, low)), lambda x, a: x - a),
                        lambda x: F.floor(x / F.lit(span / 2 ** depth)))
    cols = [F.col(key).alias("dst"), F.col("vec").alias("_r"), same.alias("_r_same"), place.alias("cell")]
    if exclude_same == key:
        cols[2] = F.col(key).alias("_r_same")
    points_in = refs.select(*cols)
    boxes = refs.groupBy(place.alias("cell"), same.alias("_box_same")).agg(
        F.count(F.lit(1)).alias("_n"), F.array(*[F.min(F.col("vec")[i]) for i in range(size)]).alias("_low"),
        F.array(*[F.max(F.col("vec")[i]) for i in range(size)]).alias("_high"))
    levels = [boxes]
    for _ in range(0, depth, 2):
        halves = min(2, depth - 2 * (len(levels) - 1))
        up = F.transform("cell", lambda c: F.floor(c / F.lit(2 ** halves)))
        levels.append(levels[-1].groupBy(up.alias("cell"), "_box_same").agg(
            F.sum("_n").alias("_n"), F.array(*[F.min(F.col("_low")[i]) for i in range(size)]).alias("_low"),
            F.array(*[F.max(F.col("_high")[i]) for i in range(size)]).alias("_high")))
        levels[-2] = levels[-2].withColumn("_up", up)

    own = F.col(exclude_same) if exclude_same else F.lit(None)
    near = queries.select(F.col(key).alias("src"), F.col("vec").alias("_q"), own.alias("_q_same"),
                          F.array(*[F.lit(0).cast("long")] * dims).alias("_up"))
    levels[-1] = levels[-1].withColumn("_up", F.array(*[F.lit(0).cast("long")] * dims))
    for level in reversed(levels):
        nearest, farthest = _box_distances(F.col("_q"), F.col("_low"), F.col("_high"))
        near = near.join(level, "_up")
        if apart:
            near = near.where(~F.col("_q_same").eqNullSafe(F.col("_box_same")))
        by_reach = Window.partitionBy("src").orderBy("_far")
        near = near.select("src", "_q", "_q_same", F.col("cell").alias("_up"), "_n",
                           nearest.alias("_near"), farthest.alias("_far")) \
            .withColumn("_held", F.sum("_n").over(by_reach)) \
            .withColumn("_reach", F.min(F.when(F.col("_held") >= needed, F.col("_far")))
                        .over(Window.partitionBy("src"))) \
            .where(F.col("_reach").isNull() | (F.col("_near") <= F.col("_reach") * (1 + 1e-9))) \
            .select("src", "_q", "_q_same", "_up").distinct()
    pairs = near.join(points_in, near["_up"] == points_in["cell"])
    if exclude_same:
        pairs = pairs.where(~F.col("_q_same").eqNullSafe(F.col("_r_same")))
    order = Window.partitionBy("src").orderBy("distance", "dst")
    return pairs.select("src", "dst", F.sqrt(squared_distance(F.col("_q"), F.col("_r"))).alias("distance")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("src", F.col("rank").cast("int").alias("rank"), "dst", "distance")
