"""Validate primary key, not-null, foreign key and string length constraints, which Parquet does not enforce."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.schemas import RUN_TEXT_LIMITS, STATION_TEXT_LIMITS
from dockpulse.session import materialize
from dockpulse.sources.store import Table

CONSTRAINT_VIOLATIONS = Table("offending_rows")

PRIMARY_KEYS = {
    "stations": "station_id",
    "station_status": "id",
    "ingestion_runs": "run_id",
}
REQUIRED_COLUMNS = {
    "stations": ("station_id", "first_seen_at", "last_updated_at"),
    "station_status": ("id", "station_id", "snapshot_ts", "ingested_at"),
    "ingestion_runs": ("run_id", "source", "started_at", "status"),
}
TEXT_LIMITS = {
    "stations": STATION_TEXT_LIMITS,
    "station_status": {},
    "ingestion_runs": RUN_TEXT_LIMITS,
}
# Parent tables referenced by station_status, by rule. The join key has the same name on both sides.
FOREIGN_KEYS = {"station_reference": "stations", "run_reference": "ingestion_runs"}


def find_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each violation's table, ``rule``, ``row_key`` and number of affected ``rows``."""
    violations = []
    for name, key in PRIMARY_KEYS.items():
        df = tables[name].withColumns(
            {"table_name": F.lit(name), "row_key": F.col(key), "rows": F.lit(1)}
        )

        checks = {
            "not_null": F.greatest(
                *(F.col(column).isNull() for column in REQUIRED_COLUMNS[name])
            )
        }
        checks |= {
            f"{column}_length": F.length(column) > limit
            for column, limit in TEXT_LIMITS[name].items()
        }
        violated_rules = F.array_compact(
            F.array(*(F.when(condition, rule) for rule, condition in checks.items()))
        )
        violations.append(
            df.where(reduce(or_, checks.values())).withColumn(
                "rule", F.explode(violated_rules)
            )
        )

        key_counts = df.groupBy("table_name", "row_key").agg(F.count("*").alias("rows"))
        invalid_keys = key_counts.where(F.col("row_key").isNull() | (F.col("rows") > 1))
        violations.append(invalid_keys.withColumn("rule", F.lit("primary_key")))

        if name == "station_status":
            for rule, parent in FOREIGN_KEYS.items():
                violations.append(
                    _find_orphan_rows(
                        df, tables[parent], PRIMARY_KEYS[parent]
                    ).withColumn("rule", F.lit(rule))
                )
    return reduce(
        DataFrame.union,
        (df.select("table_name", "rule", "row_key", "rows") for df in violations),
    )


def summarize_constraints(
    tables: dict[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Count the rows checked and the violations per table and rule, including rules with no violations."""
    checked = []
    for name in PRIMARY_KEYS:
        rule_columns = {"primary_key": "*", "not_null": "*"} | {
            f"{column}_length": column for column in TEXT_LIMITS[name]
        }
        if name == "station_status":
            rule_columns |= {
                rule: PRIMARY_KEYS[parent] for rule, parent in FOREIGN_KEYS.items()
            }
        count_exprs = (
            F.count(column).alias(rule) for rule, column in rule_columns.items()
        )
        counts = tables[name].agg(F.lit(name).alias("table_name"), *count_exprs)
        checked.append(
            counts.unpivot("table_name", list(rule_columns), "rule", "rows_checked")
        )
    violation_counts = violations.groupBy("table_name", "rule").agg(
        F.sum("rows").alias("violations")
    )
    return (
        reduce(DataFrame.union, checked)
        .join(violation_counts, ["table_name", "rule"], "left")
        .fillna(0, "violations")
    )


def _find_orphan_rows(child: DataFrame, parent: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in the parent table.

    Only distinct keys are anti-joined with the parent. The missing keys are materialized so the planner can see that
    they are few and find their rows without shuffling the history.
    """
    missing_keys = (
        child.select(join_key)
        .dropna()
        .distinct()
        .join(parent.select(join_key), join_key, "left_anti")
    )
    return child.join(materialize(missing_keys), join_key, "left_semi")
