"""Supported measures and the regex patterns that identify them in a question."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltloom.sources.catalog import (
    AREA_DEMAND,
    BILLING_SUMMARY,
    OUTAGE_LOG,
    TRANSFORMER_HEALTH,
    Table,
)


@dataclass(frozen=True)
class Measure:
    """A `value` expression over a gold table, with `usual` as its default aggregate.

    `kind` determines which aggregations are supported:

    - "amount": additive; its mean, minimum and maximum are computed over daily totals.
    - "length": a duration; additive, but also has a mean, minimum and maximum over individual rows.
    - "level": non-additive; its maximum comes from the `peak` column if one is set.
    - "members": a distinct count; supports no other aggregation.
    """

    name: str
    words: str
    table: Table
    value: str
    unit: str = ""
    kind: str = "amount"
    usual: str = "total"
    peak: str | None = None
    higher_is_better: bool = False


def _make_level_measure(
    name: str, words: str, table: Table, value: str, unit: str, **kwargs
) -> Measure:
    return Measure(name, words, table, value, unit, "level", "mean", **kwargs)


_OUTAGE = "(?:outage|trip|blackout|power cut|interruption)s?"
_COUNT_OF = "(?:how many|number of|count of)"
_ENERGY = "(?:energy|electricity)"
_PERCENT_SUFFIX = "(?: percent(?:age)?)?"
_HIGHER_IS_BETTER = {"higher_is_better": True}

# Order matters: a question resolves to the first measure whose pattern matches.
MEASURES = (
    Measure(
        "number of transformers with outages",
        f"(?:{_COUNT_OF} |(?<=most |fewest ))transformers (?:(?:with|had|have)(?: an)? {_OUTAGE})",
        OUTAGE_LOG,
        "transformer_id",
        kind="members",
    ),
    Measure(
        "number of active meters",
        f"{_COUNT_OF} (?:active )?meters(?: (?:were|are) active)?|active meters|meter count",
        BILLING_SUMMARY,
        "meter_id",
        kind="members",
        **_HIGHER_IS_BETTER,
    ),
    Measure(
        "outage duration",
        f"{_OUTAGE} (?:duration|length|minutes)|(?:duration|length) of (?:the |an )?{_OUTAGE}"
        f"|(?<=longest |shortest |how long [a-z]{{2,4}} the (?:average|typical) ){_OUTAGE}"
        f"|how long (?:did|do|does|is|are|was|were) (?:the |an )?{_OUTAGE}(?: last)?",
        OUTAGE_LOG,
        "duration_minutes",
        "min",
        "length",
        "mean",
    ),
    Measure("downtime", "down ?time", OUTAGE_LOG, "duration_minutes", "min"),
    Measure("outage count", f"(?:{_COUNT_OF} )?{_OUTAGE}(?: count)?", OUTAGE_LOG, "1"),
    Measure(
        "time offline",
        "(?:time |minutes )?offline(?: time| minutes)?",
        TRANSFORMER_HEALTH,
        "offline_minutes",
        "min",
    ),
    Measure(
        "energy cost",
        f"(?:{_ENERGY} )?(?:costs?|bills?|revenue|spen[dt]|pay)(?: (?:of|on|for) {_ENERGY})?",
        BILLING_SUMMARY,
        "estimated_cost_naira",
        "naira",
    ),
    _make_level_measure(
        "uptime",
        f"(?:uptime|availability){_PERCENT_SUFFIX}",
        TRANSFORMER_HEALTH,
        "uptime_pct",
        "%",
        **_HIGHER_IS_BETTER,
    ),
    _make_level_measure(
        "headroom",
        "headroom|spare capacity",
        AREA_DEMAND,
        "headroom_kva",
        "kVA",
        **_HIGHER_IS_BETTER,
    ),
    _make_level_measure(
        "15-minute voltage",
        "voltage",
        AREA_DEMAND,
        "avg_voltage_v",
        "V",
        **_HIGHER_IS_BETTER,
    ),
    _make_level_measure(
        "meter-day power factor",
        "power factor",
        BILLING_SUMMARY,
        "avg_power_factor",
        "",
        **_HIGHER_IS_BETTER,
    ),
    _make_level_measure(
        "15-minute demand", "demand", AREA_DEMAND, "total_load_kw", "kW"
    ),
    _make_level_measure(
        "load percentage",
        f"(?:load|utili[sz]ation){_PERCENT_SUFFIX}",
        TRANSFORMER_HEALTH,
        "avg_load_pct",
        "%",
        peak="peak_load_pct",
    ),
    Measure(
        "energy use",
        f"(?:how many )?(?:{_ENERGY}|kwh)(?: consumption| usage)?|consumption|usage",
        BILLING_SUMMARY,
        "total_kwh",
        "kWh",
    ),
)


def get_measure_attribute(getter: Callable[[Measure], str | bool]) -> Column:
    """Look up an attribute of the row's `measure`, or return null if it has no measure."""
    map_entries = (
        F.lit(item) for measure in MEASURES for item in (measure.name, getter(measure))
    )
    return F.create_map(*map_entries)[F.col("measure")]


def counts_outages(measure: Measure) -> bool:
    """Return whether the measure is 0 rather than null when there are no outages."""
    return measure.table == OUTAGE_LOG and measure.kind != "length"
