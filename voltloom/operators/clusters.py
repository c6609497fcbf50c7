"""Single-linkage spatial clustering of breaker trips and transformers.

Points are bucketed into grid cells small enough that all points in a cell are linked, so a dense
spot collapses to one graph node. Two cells share an edge if any pair of their points is within
range. A semi-join stops at the first match, so the pairs are never materialised. The clusters are
the connected components of the resulting graph.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.functions import geo
from voltloom.functions.clock import MINUTE, to_micros, micros_between, period_index
from voltloom.operators.components import connected_components
from voltloom.operators.joins import lookup, with_location
from voltloom.operators.outages import distinct_trips
from voltloom.sources.scratch import checkpointed


def outage_hotspots(
    events: DataFrame, locations: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Cluster trip-prone transformers into maintenance hotspots, linking those within `radius_m`.

    A transformer is trip-prone if its trip count is at least the mean among those that tripped.
    Transformers without coordinates are excluded. A hotspot's id is its smallest transformer_id.
    """
    radius = F.lit(float(radius_m))
    trip_counts = (
        distinct_trips(events)
        .groupBy("transformer_id")
        .agg(F.count("*").alias("trip_count"))
    )
    trip_prone = trip_counts.where(
        F.col("trip_count") >= trip_counts.agg(F.avg("trip_count")).scalar()
    )
    members = checkpointed(
        _with_geo_point(trip_prone, locations)
        .where(F.col("place").isNotNull())
        .withColumn("node", geo.get_grid_cell(F.col("place"), radius))
    )
    points = members.select("node", "place").distinct()
    candidates = geo.explode_nearby_cells(points, radius, radius).withColumnRenamed(
        "cell", "target"
    )
    link_condition = geo.distance_m(F.col("here.place"), F.col("there.place")) <= radius
    clustered = _with_component(
        members, _build_edges(candidates, points, link_condition)
    )
    hotspots = clustered.groupBy("component").agg(
        F.min("transformer_id").alias("hotspot_id"),
        F.count("*").alias("hotspot_size"),
        F.sum("trip_count").alias("hotspot_trips"),
    )
    return lookup(clustered, hotspots, ["component"]).drop("component")


def outage_incidents(
    events: DataFrame,
    locations: DataFrame,
    radius_m: float = 1000,
    max_gap: timedelta = MINUTE,
) -> DataFrame:
    """Cluster trips into incidents, linking those within `radius_m` and `max_gap` of each other.

    An incident is identified by its earliest trip. Trips of a transformer without coordinates link
    only to each other. Each graph node is one grid cell in one time bucket of length `max_gap`.
    """
    radius = F.lit(float(radius_m))
    point = F.col("place")
    sentinel_cell = geo.make_sentinel_cell(F.col("transformer_id"))
    cell = F.when(point.isNotNull(), geo.get_grid_cell(point, radius)).otherwise(
        sentinel_cell
    )
    node = F.struct(
        period_index("trip_time", max_gap).alias("slot"), cell.alias("cell")
    )
    trips = distinct_trips(events).withColumnRenamed("event_time", "trip_time")
    members = checkpointed(_with_geo_point(trips, locations).withColumn("node", node))

    points = members.groupBy("node", "place").agg(
        F.min("trip_time").alias("first_time"), F.max("trip_time").alias("last_time")
    )
    candidates = (
        geo.explode_nearby_cells(points.where(point.isNotNull()), radius, radius)
        .unionByName(points.where(point.isNull()).select("*", "node.cell"))
        .withColumn("slot", F.explode(F.sequence("node.slot", F.col("node.slot") + 1)))
        .withColumn("target", F.struct("slot", "cell"))
    )
    distance = F.zeroifnull(geo.distance_m(F.col("here.place"), F.col("there.place")))
    gap_micros = micros_between("here.last_time", "there.first_time")
    link_condition = (gap_micros <= to_micros(max_gap)) & (distance <= radius)
    clustered = _with_component(
        members, _build_edges(candidates, points, link_condition)
    )

    first_trip = F.min(F.struct("trip_time", "transformer_id"))
    incidents = clustered.groupBy("component").agg(
        first_trip["trip_time"].alias("incident_start"),
        first_trip["transformer_id"].alias("origin_transformer_id"),
        F.count("*").alias("incident_trips"),
        F.count_distinct("transformer_id").alias("incident_transformers"),
    )
    return lookup(clustered, incidents, ["component"]).drop("component")


def _with_geo_point(df: DataFrame, locations: DataFrame) -> DataFrame:
    return with_location(df, locations.withColumn("place", geo.make_point()), "place")


def _build_edges(
    candidates: DataFrame, points: DataFrame, link_condition: Column
) -> DataFrame:
    """Build an edge from each candidate's node to its target if any point in the target matches.

    `link_condition` must refer to the candidate as `here` and to the target's point as `there`.
    """
    forward_candidates = candidates.where(F.col("target") > F.col("node")).alias("here")
    join_condition = (F.col("here.target") == F.col("there.node")) & link_condition
    matched = forward_candidates.join(
        points.alias("there"), join_condition, "left_semi"
    )
    return matched.selectExpr("node AS a", "target AS b")


def _with_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    return checkpointed(
        lookup(members, connected_components(edges), ["node"])
        .withColumn("component", F.coalesce("component", "node"))
        .drop("node", "place")
    )
