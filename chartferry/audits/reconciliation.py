"""Post-load source-to-target reconciliation reports for sign-off."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.links import get_raw_document_links
from chartferry.functions.dates import date_of
from chartferry.functions.lineage import is_unedited, source_key
from chartferry.functions.text import strict_names
from chartferry.operators.columns import map_columns, union_all, union_tagged
from chartferry.operators.grouping import one_row_each, total
from chartferry.operators.skew import spread_join
from chartferry.plans.appointments import filter_surgeries
from chartferry.plans.patients import with_person
from chartferry.run import Run, open_dry_run
from chartferry.schema.target import TARGET_TABLES

# Maps each chart item type to the target tables it can be loaded into.
CHART_ITEMS = {
    "appointments": ("appointments",),
    "links": ("patient_contact_details",),
    "documents": ("letters", "scan_documents"),
}


def key_accounts(run: Run) -> DataFrame:
    """Reconcile source keys against target rows for the five large entities."""
    source = run.source
    source_dfs = {
        "patients": source["patient"].select("patient_id"),
        "contacts": source["referrals"].select("referrals_id"),
        "patient_contact_details": source["patient_referrals_tie"].select(
            "patient_referrals_tie_id"
        ),
        "appointments": source["appointment"].select("appointment_id"),
        "surgeries": filter_surgeries(source["appointment"], run.settings).select(
            "appointment_id"
        ),
    }
    source_keys = {
        name: df.toDF("key").withColumn("side", F.lit("source"))
        for name, df in source_dfs.items()
    }
    lineage = {name: F.col(TARGET_TABLES[name].lineage) for name in source_dfs}
    target_keys = {
        name: map_columns(
            run.target[name],
            key=source_key(lineage[name]),
            side=F.when(lineage[name].isNull(), "native").otherwise("migrated"),
        )
        for name in source_dfs
    }
    combined_df = union_all(
        [
            union_tagged(source_keys, "target_table"),
            union_tagged(target_keys, "target_table"),
            one_row_each(run.spark, target_table=source_dfs),
        ]
    )
    sides = ("source", "native", "migrated")
    key_counts_df = combined_df.groupBy("target_table", "key").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in sides)
    )
    in_source = F.col("source") > 0
    load_count = F.col("migrated")
    return key_counts_df.groupBy("target_table").agg(
        F.count_if(in_source).alias("source_rows"),
        F.count_if(in_source & (load_count == 0)).alias("pending"),
        F.count_if(in_source & (load_count == 1)).alias("loaded_once"),
        F.count_if(in_source & (load_count > 1)).alias("loaded_repeatedly"),
        total(load_count + F.col("native")).alias("target_rows"),
        total("native").alias("native_rows"),
        total(F.when(in_source, load_count)).alias("matched_rows"),
        total(F.when(~in_source, load_count)).alias("source_gone_rows"),
    )


def monthly_totals(run: Run) -> DataFrame:
    """Compare monthly counts, cancellations and note lengths of source and migrated appointments."""

    def select_metrics(
        df: DataFrame, day: Column, status_col: str, notes_col: str
    ) -> DataFrame:
        return map_columns(
            df,
            first_day=F.trunc(day, "month"),
            rows=F.lit(1),
            cancelled=(F.col(status_col) == run.settings.cancelled_status).cast("int"),
            note_chars=F.length(notes_col),
        )

    source_df = run.source["appointment"]
    migrated_df = run.target["appointments"].dropna(subset="src_appointment_id")
    sides = {
        "source": select_metrics(
            source_df, date_of(F.col("start_at")), "appointmentstatus_id", "notes"
        ),
        "target": select_metrics(
            migrated_df,
            F.col("appointment_date"),
            "appointment_status_id",
            "appointment_notes",
        ),
    }
    metrics = ("rows", "cancelled", "note_chars")
    totals = {
        f"{side}_{metric}": total(F.when(F.col("side") == side, F.col(metric)))
        for metric in metrics
        for side in sides
    }
    by_month = union_tagged(sides, "side").groupBy("first_day")
    month_label = F.regexp_replace(F.col("first_day").cast("string"), "-01$", "")
    return by_month.agg(*(expr.alias(name) for name, expr in totals.items())).select(
        F.coalesce(month_label, F.lit("unknown")).alias("month"),
        *totals,
        _all_equal("source", "target", metrics).alias("balanced"),
    )


def chart_arrivals(run: Run) -> DataFrame:
    """Count each source patient's items and how many were loaded to one of their target charts."""
    source, target = run.source, run.target
    source_items = {
        "appointments": map_columns(
            source["appointment"], "patient_id", key="appointment_id"
        ),
        "links": map_columns(
            source["patient_referrals_tie"],
            "patient_id",
            key="patient_referrals_tie_id",
        ),
        "documents": map_columns(
            get_raw_document_links(source), "patient_id", key="attached_file_id"
        ).distinct(),
    }
    target_items_df = union_all(
        map_columns(
            target[name],
            item=F.lit(item),
            key=source_key(F.col(TARGET_TABLES[name].lineage)),
            chart="patient_id",
        )
        for item, tables in CHART_ITEMS.items()
        for name in tables
    )
    charts_df = map_columns(target["patients"], chart="id", patient_id="src_patient_id")
    join_keys = ["item", "key", "patient_id"]
    loaded_keys_df = (
        spread_join(target_items_df, charts_df, "chart").select(*join_keys).distinct()
    )
    flagged_items_df = union_tagged(source_items, "item").join(
        loaded_keys_df.withColumn("arrived", F.lit(True)), join_keys, "left"
    )

    counts = {"target_copies": F.count("chart")}
    for item in CHART_ITEMS:
        counts[f"source_{item}"] = F.count_if(F.col("item") == item)
        counts[f"arrived_{item}"] = F.count_if(
            (F.col("item") == item) & F.col("arrived")
        )
    patients_df = map_columns(source["patient"], "patient_id", known=F.lit(True))
    patient_counts_df = (
        union_all([patients_df, charts_df, flagged_items_df])
        .groupBy("patient_id")
        .agg(
            F.bool_or("known").alias("known"),
            *(expr.alias(name) for name, expr in counts.items()),
        )
    )
    is_complete = (F.col("target_copies") > 0) & _all_equal(
        "source", "arrived", tuple(CHART_ITEMS)
    )
    return patient_counts_df.filter("known").select(
        "patient_id", *counts, is_complete.alias("complete")
    )


def patient_drift(run: Run) -> DataFrame:
    """Return one row per migrated patient field that differs from its current source value."""
    names = strict_names(F.col("first_name"), F.col("middle_name"), F.col("last_name"))
    fields = {
        "first_name": names.given,
        "surname": F.col("last_name"),
        "dob": F.col("birthday"),
        "mobile": F.col("phone3"),
        "emails": F.col("email"),
    }
    expected_df = map_columns(
        with_person(run.source),
        src_patient_id="patient_id",
        **{f"source_{name}": expr for name, expr in fields.items()},
    )
    actual_df = map_columns(
        run.target["patients"],
        "id",
        "src_patient_id",
        *fields,
        edited_in_target=~is_unedited(),
    )
    value_pairs = [
        F.struct(
            F.col(f"source_{name}").cast("string").alias("source_value"),
            F.col(name).cast("string").alias("target_value"),
        ).alias(name)
        for name in fields
    ]
    unpivoted_df = spread_join(actual_df, expected_df, "src_patient_id").unpivot(
        ["id", "src_patient_id", "edited_in_target"], value_pairs, "column_name", "pair"
    )
    flat_df = unpivoted_df.select(
        "id", "column_name", "src_patient_id", "pair.*", "edited_in_target"
    )
    return flat_df.filter("NOT source_value <=> target_value")


def _all_equal(left: str, right: str, metrics: tuple[str, ...]) -> Column:
    return F.expr(
        " AND ".join(f"{left}_{metric} = {right}_{metric}" for metric in metrics)
    )


def reconcile_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count an export's records that are loaded, pending, duplicated or missing from the source."""
    return key_accounts(open_dry_run(spark, export_dir))


def reconcile_appointment_months(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compare an export's monthly appointment totals."""
    return monthly_totals(open_dry_run(spark, export_dir))


def reconcile_patient_charts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check each patient chart in an export for completeness."""
    return chart_arrivals(open_dry_run(spark, export_dir))


def detect_patient_drift(spark: SparkSession, export_dir: str) -> DataFrame:
    """List the migrated patient fields in an export that have drifted from the source."""
    return patient_drift(open_dry_run(spark, export_dir))
