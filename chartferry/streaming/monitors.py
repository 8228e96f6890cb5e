"""Stateful streaming queries that monitor file arrivals and daily change volume."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartferry.functions.dates import date_of
from chartferry.functions.files import base_name, is_at_sharded_path
from chartferry.operators.columns import map_columns
from chartferry.operators.skew import find_hot_values
from chartferry.run import Run, open_dry_run
from chartferry.settings import Settings
from chartferry.sources import storage
from chartferry.sources.files import list_exported_files
from chartferry.streaming.feeds import replay_as_stream, start

CHANGE_VOLUME = "change_volume"
SALT_BUCKETS_PER_PARTITION = 4


def join_register_to_files(
    register: DataFrame, files: DataFrame, hot: list[str], lanes: int
) -> DataFrame:
    """Join register rows to stored files on hash, salting hot keys to reduce skew.

    Either side may arrive arbitrarily late, so both stay in the state store indefinitely; only
    names and sizes are stored. Rows with a ``hot`` hash are spread over ``lanes`` salt buckets and
    the matching file is replicated to every bucket. All other rows and files are stored once.
    """
    path = F.col("file_path")
    num_buckets = F.when(F.col("hash").isin(hot), lanes).otherwise(1)
    salted_register = register.withColumn(
        "lane", F.pmod(F.hash("attached_file_id"), num_buckets)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted_files = files.withColumn("hash", base_name(path)).withColumn(
        "lane", all_salts
    )
    return map_columns(
        salted_register.join(salted_files, ["hash", "lane"]),
        "attached_file_id",
        "file_path",
        "file_name",
        "size_bytes",
        in_place=is_at_sharded_path(path),
    )


def start_file_match_stream(
    run: Run, register: DataFrame, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each matching register row and file to :func:`copy_queue` once both have arrived.

    ``files`` is a stream of ``file_path`` and ``size_bytes``. Hot hashes are detected in the source
    register on the first start and persisted, because rows already in state cannot be re-salted.
    """
    spark = run.spark
    checkpoint_dir = f"{run.target.root}/streams/files"
    if not storage.exists(spark, salt_config_path := f"{checkpoint_dir}-lanes.json"):
        hot_hashes = find_hot_values(run.source["attached_file"], F.col("hash"))
        num_buckets = SALT_BUCKETS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        storage.write_text(
            spark,
            salt_config_path,
            json.dumps({"hot": hot_hashes, "lanes": num_buckets}),
        )
    matches = join_register_to_files(
        register, files, **json.loads(storage.read_text(spark, salt_config_path))
    )
    writer = matches.writeStream.format("parquet")
    return start(
        writer.option("path", f"{run.target.root}/copy_queue"), checkpoint_dir, every
    )


def copy_queue(run: Run) -> DataFrame:
    """Return the file matches queued for copying so far."""
    ddl = (
        "attached_file_id bigint, file_path string, file_name string, size_bytes bigint, "
        "in_place boolean"
    )
    return run.spark.read.schema(ddl).parquet(f"{run.target.root}/copy_queue")


def count_daily_changes(appointments: DataFrame, settings: Settings) -> DataFrame:
    """Count appointments by last-modified date, in total and by category."""
    change_date = date_of(F.coalesce("last_updated", "created"))
    dated = appointments.withColumn("change_date", change_date).dropna(
        subset="change_date"
    )
    return dated.groupBy("change_date").agg(
        F.count("*").alias("changed_rows"),
        F.count_if(F.col("last_updated") > F.col("created")).alias("amended_rows"),
        F.count_if(F.col("created") > F.col("start_at")).alias("back_entered_rows"),
        F.count_if(F.col("appointment_type_id") == settings.surgery_type_id).alias(
            "surgery_rows"
        ),
        F.max("appointment_id").alias("highest_appointment_id"),
    )


def follow_change_volume(
    run: Run, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that keeps the ``change_volume`` report up to date.

    State is only one row per calendar day, so no watermark is needed and no late row is dropped.
    """
    report = run.target.report(CHANGE_VOLUME)
    writer = count_daily_changes(feed, run.settings).writeStream.outputMode("complete")
    checkpoint_dir = f"{run.target.root}/streams/{CHANGE_VOLUME}"
    return start(
        writer.foreachBatch(lambda daily_counts, _: report.replace(daily_counts)),
        checkpoint_dir,
        every,
    )


def stream_file_matches(spark: SparkSession, export_dir: str) -> DataFrame:
    """Replay an export's register and files as two streams and return the final copy queue."""
    run = open_dry_run(spark, export_dir)
    register = replay_as_stream(run.source["attached_file"], "attached_file_id")
    files = replay_as_stream(list_exported_files(run.source["file_store"]), "file_path")
    start_file_match_stream(run, register, files).awaitTermination()
    return copy_queue(run)


def stream_change_volume(spark: SparkSession, export_dir: str) -> DataFrame:
    """Replay an export's appointments as a stream and return the final daily totals."""
    run = open_dry_run(spark, export_dir)
    appointments = replay_as_stream(run.source["appointment"], "appointment_id")
    follow_change_volume(run, appointments).awaitTermination()
    return run.target.report(CHANGE_VOLUME).read()
