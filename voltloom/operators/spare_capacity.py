"""Find the nearest neighbours that could take each overloaded transformer's excess load.

This is an exact k-nearest-neighbour join that limits fan-out in dense districts. Each overloaded
transformer searches only the smallest radius guaranteed to contain enough candidates, and
co-located candidates that can never be selected are pruned before the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions import geo
from voltloom.functions.exact import to_fixed_point, int_to_fixed_point
from voltloom.sources.scratch import checkpointed

# Search radii to try, as fractions of the maximum distance.
_RADIUS_STEPS = (1 / 64, 1 / 16, 1 / 4, 1)
_LOCATION_SHARDS = 256


def capacity_margins(snapshots: DataFrame, locations: DataFrame) -> DataFrame:
    """Return maximum capacity minus peak load for transformers with both values and a location."""
    return (
        snapshots.groupBy("transformer_id")
        .agg(
            F.max("capacity_kva").alias("capacity_kva"),
            F.max("load_kw").alias("load_kw"),
        )
        .where("capacity_kva > 0 AND load_kw IS NOT NULL")
        .join(locations.dropna(subset=["latitude", "longitude"]), "transformer_id")
        .select(
            "transformer_id",
            geo.make_point().alias("place"),
            (
                int_to_fixed_point(F.col("capacity_kva")) - to_fixed_point("load_kw")
            ).alias("margin_kw"),
        )
    )


def nearest_spare_capacity(
    snapshots: DataFrame, locations: DataFrame, k: int = 3, max_distance_m: int = 2000
) -> DataFrame:
    """Return each overloaded transformer's `k` nearest neighbours whose margin covers its excess.

    Distances are rounded to whole metres and ties go to the smaller id. A transformer with no
    such neighbour within `max_distance_m` gets one row with nulls.
    """
    margins = checkpointed(capacity_margins(snapshots, locations))
    overloaded = margins.where("margin_kw < 0").selectExpr(
        "transformer_id", "place", "-margin_kw AS excess_kw"
    )
    candidates = margins.where("margin_kw > 0").selectExpr(
        "transformer_id AS neighbour_id", "place AS spot", "margin_kw AS spare_kw"
    )
    shard = F.pmod(F.xxhash64("neighbour_id"), F.lit(_LOCATION_SHARDS))
    candidates = _prune_dominated_candidates(
        _prune_dominated_candidates(candidates, k, shard), k
    )

    radii = F.lit(
        sorted({max(1, round(max_distance_m * step)) for step in _RADIUS_STEPS})
    )
    radius = F.col("radius_m")
    candidate_cells = candidates.withColumn("radius_m", F.explode(radii)).withColumn(
        "cell", geo.get_grid_cell(F.col("spot"), radius)
    )
    with_radius = _with_search_radius(overloaded, candidate_cells, radii, k)
    search_cells = geo.explode_nearby_cells(with_radius, radius + 0.5, radius)
    distance = F.floor(geo.distance_m(F.col("place"), F.col("spot")) + 0.5)
    distance_window = Window.partitionBy("transformer_id").orderBy(
        "distance_m", "neighbour_id"
    )
    neighbours = (
        search_cells.join(candidate_cells, ["radius_m", "cell"])
        .where("outranked_up_to_kw < excess_kw AND excess_kw <= spare_kw")
        .withColumn("distance_m", distance)
        .where(F.col("distance_m") <= F.least(radius, F.lit(max_distance_m)))
        .withColumn("rank_no", F.row_number().over(distance_window))
        .where(F.col("rank_no") <= k)
        .select("transformer_id", "rank_no", "neighbour_id", "distance_m", "spare_kw")
    )
    return overloaded.drop("place").join(neighbours, "transformer_id", "left")


def _prune_dominated_candidates(
    candidates: DataFrame, k: int, *shard: Column
) -> DataFrame:
    """Drop candidates that are outranked by `k` co-located candidates for every possible excess.

    At the same location smaller ids rank first, so a candidate is outranked up to the kth largest
    margin among the preceding ids. The running nth largest is the running maximum of each margin
    capped at the (n-1)th largest before it.
    """
    preceding_window = (
        Window.partitionBy("spot", *shard)
        .orderBy("neighbour_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_largest = F.zeroifnull(
        F.max(F.least("spare_kw", "outranked_up_to_kw")).over(preceding_window)
    )
    candidates = candidates.withColumn("outranked_up_to_kw", F.col("spare_kw"))
    for _ in range(k):
        candidates = candidates.withColumn("outranked_up_to_kw", next_largest)
    return candidates.where("outranked_up_to_kw < spare_kw")


def _with_search_radius(
    overloaded: DataFrame, candidate_cells: DataFrame, radii: Column, k: int
) -> DataFrame:
    """Add the smallest radius_m with `k` eligible candidates in the row's cell, or the largest."""
    capacity_window = Window.partitionBy("radius_m", "cell").orderBy(F.desc("spare_kw"))
    kth_largest_margins = (
        candidate_cells.withColumn("position", F.row_number().over(capacity_window))
        .where(F.col("position") == k)
        .select("radius_m", "cell", "spare_kw")
    )
    sufficient_radius = F.when(
        F.col("spare_kw") >= F.col("excess_kw"), F.col("radius_m")
    )
    return (
        overloaded.withColumn("radius_m", F.explode(radii))
        .withColumn("cell", geo.get_grid_cell(F.col("place"), F.col("radius_m")))
        .join(kth_largest_margins, ["radius_m", "cell"], "left")
        .groupBy(overloaded.columns)
        .agg(F.coalesce(F.min(sufficient_radius), F.max("radius_m")).alias("radius_m"))
    )
