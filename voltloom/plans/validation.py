"""Split raw meter readings into clean and quarantine tables using the plausibility rules."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltloom.operators import rules
from voltloom.operators.readings import PLAUSIBILITY_RULES
from voltloom.sources.catalog import INGESTION_TIME_COLUMN, METER_READINGS, Table
from voltloom.sources.warehouse import Warehouse
from voltloom.streaming.sinks import append_to

CLEAN_READINGS = Table(
    "silver", "clean_readings", METER_READINGS.columns, filed_by=INGESTION_TIME_COLUMN
)
IMPLAUSIBLE_READINGS = Table(
    "quarantine", "implausible_readings", f"{METER_READINGS.columns}, reasons string"
)


def split_readings(
    warehouse: Warehouse,
    raw_df: DataFrame,
    every: timedelta | None = None,
    large_files: bool = False,
) -> Iterator[StreamingQuery]:
    """Start the clean and quarantine streams, which together write each input row exactly once."""
    invalid_df = rules.filter_invalid(raw_df, PLAUSIBILITY_RULES, "reasons")
    yield append_to(
        warehouse,
        CLEAN_READINGS,
        rules.filter_valid(raw_df, PLAUSIBILITY_RULES),
        every,
        large_files,
    )
    yield append_to(warehouse, IMPLAUSIBLE_READINGS, invalid_df, every)
