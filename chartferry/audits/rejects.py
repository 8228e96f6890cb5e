"""Pre-load validation that finds every row the target would reject."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.columns import union_tagged
from chartferry.operators.validation import RejectedRowError, find_rule_violations
from chartferry.run import Run, open_dry_run
from chartferry.schema.rules import ACCEPTANCE_RULES, Rules
from chartferry.schema.target import TARGET_TABLES
from chartferry.session import map_concurrently
from chartferry.sources.export import DECLARED_TABLES


def split_rejected(
    df: DataFrame, key: str, rejects_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into accepted rows and rejected rows with their ``reasons``, dropping none."""
    reason = F.concat_ws(": ", "column_name", "reason")
    reasons_df = rejects_df.groupBy(F.col("row_id").alias(key)).agg(
        F.sort_array(F.collect_set(reason)).alias("reasons")
    )
    return df.join(reasons_df, key, "left_anti"), df.join(reasons_df, key)


def screen_tables(
    run: Run, rules: Mapping[str, Rules] = ACCEPTANCE_RULES, strict: bool = False
) -> DataFrame:
    """Validate tables against their rules and return one row per record and violated rule.

    Rejected rows are written to the ``quarantine/<table>`` reports. If ``strict`` is set, any
    violation then raises :class:`RejectedRowError`. No target table is written.
    """
    tables = {
        name: (run.target if name in TARGET_TABLES else run.source)[name]
        for name in rules
    }
    violations = {
        name: find_rule_violations(tables[name], DECLARED_TABLES[name].key, rules[name])
        for name in rules
    }
    rejects_df = run.target.report("rejects").replace(
        union_tagged(violations, "table_name")
    )

    def quarantine_rejects(name: str) -> None:
        table_rejects_df = rejects_df.filter(F.col("table_name") == name)
        _, quarantine_df = split_rejected(
            tables[name], DECLARED_TABLES[name].key, table_rejects_df
        )
        run.target.report(f"quarantine/{name}").replace(quarantine_df)

    map_concurrently(run.spark, quarantine_rejects, rules)
    if strict and (first_reject := rejects_df.orderBy(*rejects_df.columns).first()):
        raise RejectedRowError(*first_reject)
    return rejects_df


def find_rejects(spark: SparkSession, export_dir: str) -> DataFrame:
    """Validate an export and return each rule violation with its table, row and column."""
    return screen_tables(open_dry_run(spark, export_dir))
