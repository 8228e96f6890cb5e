"""Forecast the large loads from row counts, without assigning ids or writing data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.lineage import source_key
from chartferry.operators.columns import map_columns, union_all, union_tagged
from chartferry.operators.grouping import total
from chartferry.operators.joins import filter_new_rows
from chartferry.plans.appointments import filter_surgeries
from chartferry.plans.contacts import pending_contacts
from chartferry.plans.patient_contacts import LINKS_TABLE, pending_links
from chartferry.plans.patients import count_fan_out_rows, pending_patients
from chartferry.run import Run, open_dry_run


def forecast_loads(run: Run) -> DataFrame:
    """Return the row count and id range that each large load would add if run in isolation."""
    source, target = run.source, run.target
    visits = source["appointment"]
    fan_out_counts = count_fan_out_rows(run, pending_patients(run, source["patient"]))
    forecasts = {
        "contacts": _forecast_consecutive_ids(pending_contacts(run), rows=F.count("*")),
        "patients": _forecast_consecutive_ids(fan_out_counts, rows=total("copies")),
        LINKS_TABLE: _forecast_consecutive_ids(
            pending_links(source, target), rows=F.count("*")
        ),
        "appointments": _forecast_ids_with_gaps(
            visits, target["appointments"], "src_appointment_id"
        ),
        "surgeries": _forecast_ids_with_gaps(
            filter_surgeries(visits, run.settings),
            target["surgeries"],
            "src_surgery_id",
        ),
    }
    current_stats = {
        name: target[name].agg(
            F.count("*").alias("rows_now"), F.max("id").alias("highest")
        )
        for name in forecasts
    }
    all_stats = union_all(
        union_tagged(stats, "target_table") for stats in (current_stats, forecasts)
    )
    merged = all_stats.groupBy("target_table").agg(
        *(F.max(name).alias(name) for name in all_stats.columns[1:])
    )
    max_id = F.coalesce("highest", F.lit(0))
    has_work = F.col("rows_to_add") > 0
    return map_columns(
        merged,
        "target_table",
        "rows_now",
        max_id_now=max_id,
        has_work=has_work,
        rows_to_add="rows_to_add",
        first_id=F.when(has_work, max_id + F.col("first_place")),
        last_id=F.when(has_work, max_id + F.col("last_place")),
    )


def _forecast_consecutive_ids(pending: DataFrame, rows: Column) -> DataFrame:
    return map_columns(pending, rows_to_add=rows, first_place=F.lit(1), last_place=rows)


def _forecast_ids_with_gaps(
    visits: DataFrame, table: DataFrame, lineage_column: str
) -> DataFrame:
    """Return the count and rank range of pending keys. A key's rank is the count of keys <= it."""
    keys = map_columns(visits, key="appointment_id")
    pending = filter_new_rows(
        keys, map_columns(table, key=source_key(F.col(lineage_column))), "key"
    )
    row_count, min_key, max_key = pending.agg(
        F.count("*"), F.min("key"), F.max("key")
    ).collect()[0]
    return map_columns(
        keys,
        rows_to_add=F.lit(row_count),
        first_place=F.count_if(F.col("key") <= F.lit(min_key)),
        last_place=F.count_if(F.col("key") <= F.lit(max_key)),
    )


def plan_migration(spark: SparkSession, export_dir: str) -> DataFrame:
    """Forecast the five large loads for an export."""
    return forecast_loads(open_dry_run(spark, export_dir))
