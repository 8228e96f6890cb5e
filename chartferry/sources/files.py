"""List and copy files on the executors. Only paths are shuffled, never file contents.

A root is a directory mounted on every executor, or an ``hdfs://``, ``s3://`` or ``gs://`` URI.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from chartferry.functions.dates import seconds_between, timestamp_literal
from chartferry.functions.files import base_name, is_at_sharded_path
from chartferry.operators.columns import map_columns, union_all
from chartferry.operators.packing import pack_by_weight
from chartferry.scratch import new_folder, stage
from chartferry.session import estimate_task_count
from chartferry.sources import file_tasks, listing_tasks, storage, store_clients
from chartferry.sources.export import Export
from chartferry.sources.listing_tasks import SortedNames
from chartferry.sources.store_clients import (
    StoreClient,
    create_store_client,
    get_webhdfs_config_key,
)

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)
cloudpickle.register_pickle_by_value(listing_tasks)
cloudpickle.register_pickle_by_value(store_clients)

ENTRIES_PER_DESCENT = 20_000
# A path is tiny relative to the I/O it triggers, so keep partitions small.
PLAN_BYTES_PER_TASK = 2 << 20
FILES_PER_TASK = 20_000
FILE_BYTES_PER_TASK = 4 << 30

_LISTING_SCHEMA = "file_path string, size_bytes bigint, after string, until string"
_SOURCE_BYTES = "_source_bytes"
_COPY_RESULT_SCHEMA = "status string, size_bytes bigint, sha1 string, detail string"


def get_store_client(spark: SparkSession, root: str) -> StoreClient | None:
    """Return the client for paginated listing and preserving mtimes under ``root``, if any."""
    uri = storage.qualified(spark, root)
    return create_store_client(uri, spark.conf.get(get_webhdfs_config_key(uri), None))


def list_folder(
    spark: SparkSession,
    root: str,
    budget: int = ENTRIES_PER_DESCENT,
    names: SortedNames | None = None,
) -> DataFrame:
    """Recursively list the ``file_path`` and ``size_bytes`` of every file under ``root``.

    Spark's built-in file source omits empty and hidden files and holds the listing in one machine's
    memory. Here, a task that exceeds ``budget`` entries returns its remaining work, whether a deep
    subtree or a flat directory, to be repartitioned; see :mod:`listing_tasks`. ``names`` lists a
    store by key range and can be omitted for the stores supported by :mod:`store_clients`.
    """
    names = names or get_store_client(spark, root)

    def walk(entries_df: DataFrame, descend: bool) -> DataFrame:
        action = partial(
            listing_tasks.walk, budget=budget, names=names, descend=descend
        )
        return _map_file_action(
            entries_df, action, [root], StructType.fromDDL(_LISTING_SCHEMA)
        )

    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' path", "bigint(NULL) size", "'' after"
    )
    pending_df = walk(root_df, descend=False)
    file_dfs = []
    while not file_dfs or not pending_df.isEmpty():
        num_partitions = estimate_task_count(pending_df, PLAN_BYTES_PER_TASK)
        listing_df = stage(
            walk(
                pending_df.repartition(num_partitions, "file_path", "after"),
                descend=True,
            )
        )
        file_dfs.append(
            listing_df.where("size_bytes IS NOT NULL").select("file_path", "size_bytes")
        )
        pending_df = listing_df.where("size_bytes IS NULL")
    return union_all(file_dfs)


def list_exported_files(file_store_df: DataFrame) -> DataFrame:
    """List ``file_path`` and ``size_bytes`` for a directory that was exported as a table."""
    return map_columns(
        file_store_df, "file_path", size_bytes=F.length("file_bytes").cast("bigint")
    )


def repartition_by_file_size(
    df: DataFrame, root: str, path_col: str, along: str | None = None
) -> DataFrame:
    """Repartition ``df`` so that each task reads a similar number of bytes despite file size skew.

    Sizes are fetched from the store first, which is cheap relative to reading the files. Where
    sizes allow, files that share a directory in column ``along`` are adjacent in one partition.
    """
    schema = StructType([*df.schema, StructField(_SOURCE_BYTES, LongType())])
    repartitioned_df = df.repartition(estimate_task_count(df, PLAN_BYTES_PER_TASK))
    add_file_size = partial(file_tasks.measure, place=df.columns.index(path_col))
    sized_df = _map_file_action(repartitioned_df, add_file_size, [root], schema)
    packed_df = pack_by_weight(
        sized_df, _SOURCE_BYTES, FILE_BYTES_PER_TASK, FILES_PER_TASK, along
    )
    return packed_df.drop(_SOURCE_BYTES)


def copy_files(
    plan_df: DataFrame,
    source_root: str,
    target_root: str,
    keep_identical: bool = False,
    store: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Copy each row's ``source_path`` to its ``target_path``, preserving the modification time.

    Returns ``plan_df`` with a ``status`` (copied, missing or error), the ``size_bytes`` and ``sha1``
    read back from the target, and any error ``detail``. A failed copy does not stop the others.
    With ``keep_identical``, an existing target is compared to its source and kept or replaced.
    ``store`` materializes the report once, so reading it does not repeat the copies.
    """
    path_cols = ["source_path", "target_path"]
    reordered_df = plan_df.select(
        *(name for name in plan_df.columns if name not in path_cols), *path_cols
    )
    schema = StructType(
        reordered_df.schema.fields + StructType.fromDDL(_COPY_RESULT_SCHEMA).fields
    )
    repartitioned_df = repartition_by_file_size(
        reordered_df, source_root, "source_path", along="target_path"
    )
    action = partial(file_tasks.copy, keep_identical=keep_identical)
    return store(
        _map_file_action(repartitioned_df, action, [source_root, target_root], schema)
    )


def move_files(moves_df: DataFrame, root: str, quarantine_root: str) -> None:
    """Rename files under ``root``. ``moves_df`` has two columns: the old path and the new path.

    If the new path is null or already exists, the file moves to its old path under
    ``quarantine_root``, which must be on the same file system. Missing files are skipped, so a
    rerun completes the remaining moves.
    """
    repartitioned_df = moves_df.repartition(
        estimate_task_count(moves_df, PLAN_BYTES_PER_TASK), moves_df.columns[0]
    )
    _run_file_action(repartitioned_df, file_tasks.move, [root, quarantine_root])


def hash_files(df: DataFrame, root: str, path_col: str = "file_path") -> DataFrame:
    """Add the ``sha1`` of the full contents of each file in ``path_col``, or null if missing."""
    reordered_df = df.select(
        *(name for name in df.columns if name != path_col), path_col
    )
    schema = StructType(
        reordered_df.schema.fields + StructType.fromDDL("sha1 string").fields
    )
    repartitioned_df = repartition_by_file_size(reordered_df, root, path_col)
    return stage(
        _map_file_action(repartitioned_df, file_tasks.hash_file, [root], schema)
    )


def unpack_files(file_store_df: DataFrame, root: str) -> None:
    """Restore a directory that was exported as a table to files under ``root``."""
    storage.make_folder(file_store_df.sparkSession, root)
    epoch_seconds = seconds_between(
        timestamp_literal(datetime(1970, 1, 1)), F.col("modified_at")
    )
    files_df = map_columns(
        file_store_df, "file_path", "file_bytes", modified=epoch_seconds
    )
    _run_file_action(files_df, file_tasks.unpack, [root])


def _run_file_action(df: DataFrame, action: Callable, roots: list[str]) -> None:
    paths_df = _map_file_action(df, action, roots, StructType.fromDDL("path string"))
    paths_df.write.format("noop").mode("append").save()


def _map_file_action(
    df: DataFrame, action: Callable, roots: list[str], schema: StructType
) -> DataFrame:
    spark, root_specs = df.sparkSession, []
    for root in roots:
        client = get_store_client(spark, root)
        root_specs.append(
            (storage.qualified(spark, root), client and client.put_in_place)
        )
    process_batches = partial(
        file_tasks.for_each_row, action, root_specs, to_arrow_schema(schema)
    )
    return df.mapInArrow(process_batches, schema)


def list_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Restore and list an export's attachments, flagging whether each is at its sharded path."""
    root = new_folder(spark, "attachments")
    unpack_files(Export(spark, export_dir)["file_store"], root)
    return map_columns(
        list_folder(spark, root),
        "file_path",
        file_hash=base_name(F.col("file_path")),
        size_bytes="size_bytes",
        in_place=is_at_sharded_path(F.col("file_path")),
    )
