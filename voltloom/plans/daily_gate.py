"""Load a feed into silver as one all-or-nothing update per ingestion date.

This suits backfills, where one invalid day should not block the others. It populates the fact
tables instead of the streaming jobs, so it needs a warehouse that they do not write to;
`Medallion.refresh` then builds gold from the fact tables as usual.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import utc_date
from voltloom.operators import rules
from voltloom.operators.joins import broadcast_if_small
from voltloom.plans.definitions import Feed
from voltloom.sources.catalog import Table
from voltloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyQualityGate:
    """Validates a feed's daily updates before loading its fact table, and records the results."""

    warehouse: Warehouse
    feed: Feed

    @cached_property
    def fact(self) -> Table:
        """The fact table, with one partition per committed update."""
        fact = self.feed.fact
        return Table(
            fact.layer, fact.name, fact.stored_columns, partitioned_by=("day",)
        )

    @cached_property
    def verdicts(self) -> Table:
        """The table of validation results for each update in the last load."""
        columns = "update_date date, row_count bigint, violating_rows bigint, broken_rules string"
        return Table("quarantine", f"verdicts_{self.feed.fact.name}", columns)

    def load(self, raw: DataFrame) -> None:
        """Commit each day of `raw` whose rows are all valid, and reject the other days entirely.

        Each day must be complete in `raw`, because it overwrites that day's partition. After the
        valid days are written, a RuleViolation is raised if any were rejected, listing each with
        its failed rules. All days are validated in one pass and written in another.
        """
        conformed = self.feed.conform(raw).withColumn("day", utc_date("ingestion_time"))
        self.warehouse.replace(self.verdicts, self._check(conformed))
        rejected_days = self.warehouse.read(self.verdicts).where(
            F.col("violating_rows") > 0
        )
        violations = dict(rejected_days.select("update_date", "broken_rules").collect())
        same_day = F.col("day").eqNullSafe(F.col("update_date"))
        valid_rows = conformed.join(
            broadcast_if_small(rejected_days, len(violations)), same_day, "left_anti"
        )
        with rules.reporting_violations():
            self.warehouse.replace_partitions(
                self.fact, rules.enforce(valid_rows, self.feed.rules)
            )
        if violations:
            details = "; ".join(
                f"{day} breaks {violations[day]}" for day in sorted(violations, key=str)
            )
            raise rules.RuleViolation(
                f"Refused updates of {self.feed.log.name}: {details}"
            )

    def report(self) -> DataFrame:
        """Return the last load's validation results with each day's current silver row count."""
        committed_counts = (
            self.warehouse.read(self.fact)
            .groupBy(F.col("day").alias("update_date"))
            .count()
        )
        results = self.warehouse.read(self.verdicts)
        return results.join(committed_counts, "update_date", "left").select(
            F.lit(self.feed.log.name).alias("feed"),
            *results.columns,
            F.zeroifnull("count").alias("committed_rows"),
        )

    def _check(self, df: DataFrame) -> DataFrame:
        failed_rules = (
            F.when(~F.bool_and(rules.keeps(rule)), name)
            for name, rule in sorted(self.feed.rules.items())
        )
        return df.groupBy(F.col("day").alias("update_date")).agg(
            F.count("*").alias("row_count"),
            F.count_if(~rules.passes_all(self.feed.rules)).alias("violating_rows"),
            F.concat_ws(",", *failed_rules).alias("broken_rules"),
        )
