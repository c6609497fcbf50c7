"""Compute the metrics requested by parsed questions.

Questions have few distinct grains, such as "outage count by area and date". The gold tables are
pre-aggregated to each grain in use, then joined to the questions on the meter, transformer or area
that a question names. Network-wide metrics are salted across shards instead, and each network-wide
question is replicated to every shard, so that a measure is not skewed onto a single join key.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import utc_date
from voltloom.operators.joins import broadcast_if_small
from voltloom.operators.skew import task_count
from voltloom.questions.metrics import (
    MEASURES,
    Measure,
    counts_outages,
    get_measure_attribute,
)
from voltloom.sources.catalog import DIM_LOCATIONS, GOLD, TRANSFORMER_HEALTH, Table
from voltloom.sources.scratch import checkpointed

NUM_SHARDS = 32

# Both sides of the join must have exactly this type, or Spark would reshuffle one of them.
_GRAIN_SCHEMA = "struct<measure: string, scope: string, by: string>"
_SCOPES = ("meter", "transformer", "area")
# Dimensions that metrics can be grouped by, mapped to their column names.
_DIMENSIONS = {
    "meter": "meter_id",
    "transformer": "transformer_id",
    "area": "area_name",
    "band": "service_band",
    "day": "date",
    "time": "time",
}
_FILTER_CONDITION = """
    (first_date IS NULL OR date IS NULL OR date BETWEEN first_date AND last_date)
    AND (after IS NULL OR time IS NULL OR time >= after AND time < until)
    AND (areas IS NULL OR array_contains(areas, area_name))
    AND (band IS NULL OR band = service_band)
    AND (transformer IS NULL OR transformer = string(transformer_id))
    AND (meter IS NULL OR meter = string(meter_id))
    AND (array_contains(except_areas, area_name) OR except_band = service_band
        OR except_transformer = string(transformer_id) OR except_meter = string(meter_id)
    ) IS NOT TRUE
    AND (date IS NOT NULL OR NOT daily)"""


def compute_metrics(
    questions: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return (asked, subject, value, rank_no) rows for the valid questions that have data."""
    questions = checkpointed(_with_join_keys(questions))
    grains = questions.groupBy("grain").agg(F.max("leaders").alias("leaders")).collect()
    if not grains:
        return questions.selectExpr(
            "asked", "string(NULL) subject", "0D value", "0 rank_no"
        )

    values = checkpointed(
        _aggregate_values(
            _join_summaries(questions, [row.grain for row in grains], read_table)
        )
    )
    sort_key = F.when(F.col("highest_wins"), -F.col("value")).otherwise(F.col("value"))
    rank_window = Window.partitionBy("asked").orderBy(
        sort_key, F.col("subject").try_cast("long"), "subject"
    )
    # A constant rank limit lets Spark prune each partition to its top N rows before the shuffle.
    ranked = (
        values.where("leaders IS NOT NULL AND subject IS NOT NULL")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= max(row.leaders or 1 for row in grains))
        .where("rank_no <= leaders")
    )
    unranked = values.where("leaders IS NULL AND (value != 0 OR NOT roll_call)")
    results = ranked.unionByName(unranked, allowMissingColumns=True)
    return results.select("asked", "subject", "value", "rank_no")


def _with_join_keys(questions: DataFrame) -> DataFrame:
    """Add each question's `grain`, and explode the question into one row per join `key`."""
    distinct_count_column = get_measure_attribute(
        lambda measure: measure.value if measure.kind == "members" else ""
    )
    dimension_refs = {
        **{
            name: F.coalesce(name, f"except_{name}")
            for name in ("meter", "transformer", "band")
        },
        "area": F.coalesce("place", "except_place"),
        "day": F.coalesce("period", F.when(F.col("daily"), "daily")),
        "time": F.col("after"),
    }
    split_by = F.col("split_by")
    required_dimensions = (
        F.when(
            dimension_refs[name].isNotNull()
            | (split_by == name)
            | (distinct_count_column == column),
            name,
        )
        for name, column in _DIMENSIONS.items()
    )
    scope_keys = {
        name: F.when(F.col(name).isNotNull(), F.array(name)) for name in _SCOPES[:2]
    }
    scope_keys["area"] = F.col("areas")
    scope = F.coalesce(
        *(F.when(scope_keys[name].isNotNull(), name) for name in _SCOPES), F.lit("all")
    )
    shards = F.sequence(F.lit(0), F.lit(NUM_SHARDS - 1)).cast("array<string>")
    grain = F.struct(
        "measure",
        scope.alias("scope"),
        F.concat_ws(",", *required_dimensions).alias("by"),
    )
    return (
        questions.drop("question")
        .withColumn("grain", grain.cast(_GRAIN_SCHEMA))
        .withColumn("key", F.explode(F.coalesce(*scope_keys.values(), shards)))
        .withColumn("key", F.xxhash64("grain", "key"))
    )


def _join_summaries(
    questions: DataFrame,
    grains: Sequence[Row],
    read_table: Callable[[Table], DataFrame],
) -> DataFrame:
    """Join each question to the summaries that match its filters, rolled up to its grain.

    Gold rows fan out by measure and grain after Spark has sized its tasks, so the partition count
    is set explicitly. Range partitioning co-locates the rows that are aggregated together.
    """
    join_keys = checkpointed(questions.select("key").distinct())
    grain_counts = Counter(grain.measure for grain in grains)
    measures = [measure for measure in MEASURES if measure.name in grain_counts]
    summaries = checkpointed(
        reduce(DataFrame.unionByName, _build_summaries(measures, read_table))
    )
    row_counts = summaries.groupBy("measure").count().collect()
    num_partitions = task_count(
        questions.sparkSession,
        sum(grain_counts[name] * count for name, count in row_counts),
    )
    if num_partitions > 1:
        partition_columns = (
            "measure",
            "area_name",
            "transformer_id",
            "meter_id",
            "date",
        )
        summaries = summaries.repartitionByRange(num_partitions, *partition_columns)
    rolled_up = (
        _explode_by_grain(summaries, grains)
        .join(broadcast_if_small(join_keys, join_keys.count()), "key", "left_semi")
        .groupBy("key", "grain", *_DIMENSIONS.values())
        .agg(*_summary_merge_exprs())
    )
    if num_partitions > 1:
        rolled_up = rolled_up.repartition(num_partitions, "key", "grain")
        questions = questions.repartition(num_partitions, "key", "grain")
    return rolled_up.join(questions, ["key", "grain"]).where(_FILTER_CONDITION)


def _explode_by_grain(summaries: DataFrame, grains: Sequence[Row]) -> DataFrame:
    """Explode each summary into one row per grain of its measure, nulling unused dimensions."""
    grain_literals = (
        f"struct('{g.measure}' measure, '{g.scope}' scope, '{g.by}' by)" for g in grains
    )
    measure_grains = F.expr(
        f"filter(array({', '.join(grain_literals)}), it -> it.measure = measure)"
    )
    masked_dimensions = {
        column: F.when(F.col("grain.by").contains(name), F.col(column))
        for name, column in _DIMENSIONS.items()
    }
    scope_keys = (
        F.when(F.col("grain.scope") == name, _dimension_as_string(name))
        for name in _SCOPES
    )
    shard = F.pmod(F.hash(*_DIMENSIONS.values()), F.lit(NUM_SHARDS)).cast("string")
    return (
        summaries.withColumn(
            "grain", F.explode(measure_grains.cast(f"array<{_GRAIN_SCHEMA}>"))
        )
        .withColumns(masked_dimensions)
        .withColumn("key", F.xxhash64("grain", F.coalesce(*scope_keys, shard)))
    )


def _build_summaries(
    measures: list[Measure], read_table: Callable[[Table], DataFrame]
) -> Iterator[DataFrame]:
    """Yield a DataFrame for each required table, with a partial aggregate per row and measure.

    Known transformers and monitored windows zero-fill the outage measures, so that rankings include
    the transformers and days that had no outage.
    """

    def build_summary(measure: Measure, value: str, peak: str | None = None) -> Column:
        return F.expr(f"""struct('{measure.name}' AS measure, double({value}) AS total,
            bigint({value} IS NOT NULL) AS count, double({peak or value}) AS high,
            double({value}) AS low)""")

    for table in (*GOLD, DIM_LOCATIONS):
        table_measures = [m for m in measures if m.table == table]
        summaries = [
            build_summary(m, "1" if m.kind == "members" else m.value, m.peak)
            for m in table_measures
        ]
        if table in (DIM_LOCATIONS, TRANSFORMER_HEALTH):
            summaries += [
                build_summary(measure, "0")
                for measure in filter(counts_outages, measures)
            ]
        if summaries:
            time = (
                F.col(table.filed_by)
                if table.filed_by
                else F.lit(None).cast("timestamp")
            )
            fallbacks = {
                "time": time,
                "date": utc_date(time),
                "meter_id": F.lit(None).cast("long"),
            }
            derived_columns = {
                name: expr
                for name, expr in fallbacks.items()
                if name not in table.schema.names
            }
            derived_columns["service_band"] = F.upper(F.trim("service_band"))
            df = read_table(table).withColumns(derived_columns)
            yield df.select(*_DIMENSIONS.values(), F.inline(F.array(*summaries)))


def _dimension_as_string(dimension: str) -> Column:
    return F.col(_DIMENSIONS[dimension]).cast("string")


def _summary_merge_exprs() -> list[Column]:
    agg_funcs = {"total": F.sum, "count": F.sum, "high": F.max, "low": F.min}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _aggregate_values(joined: DataFrame) -> DataFrame:
    """Aggregate by day or entity for daily and distinct metrics, then by question and subject."""
    dimensions = {name: _dimension_as_string(name) for name in _DIMENSIONS}
    subject = F.coalesce(
        *(F.when(F.col("split_by") == name, expr) for name, expr in dimensions.items())
    )
    is_distinct_count = get_measure_attribute(lambda measure: measure.kind == "members")
    item_key = F.when(F.col("daily"), dimensions["day"]).when(
        is_distinct_count, F.coalesce(dimensions["meter"], dimensions["transformer"])
    )
    value = F.when(is_distinct_count, F.count_if(F.col("total") > 0)).otherwise(
        F.expr("""CASE aggregate WHEN 'total' THEN sum(total)
            WHEN 'mean' THEN try_divide(sum(total), if(daily, count(total), sum(count)))
            WHEN 'maximum' THEN max(if(daily, total, high))
            WHEN 'minimum' THEN min(if(daily, total, low)) END""")
    )
    question_columns = [
        "asked",
        "measure",
        "aggregate",
        "daily",
        "leaders",
        "highest_wins",
        "roll_call",
    ]
    return (
        joined.groupBy(
            *question_columns, subject.alias("subject"), item_key.alias("item")
        )
        .agg(*_summary_merge_exprs())
        .groupBy(*question_columns, "subject")
        .agg(F.round(value, 4).alias("value"))
        .where(F.col("value").isNotNull())
    )
