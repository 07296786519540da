"""File system helpers for working folders on shared storage, and for persisting results to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from itertools import accumulate
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lapledger.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"
# Codec for tables that are mostly IDs. Spark's default codec cannot compress non-repeating strings.
ID_CODEC = "zstd"
SUCCESS_MARKER = "_SUCCESS"
BACKUP_FOLDER = "_replaced"
# Up to this size, compression saves too little space to justify making the files harder to inspect.
SMALL_INPUT_BYTES = 256 * 1024

_shared_root_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_root_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if not configured_dir and not is_local(spark):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lapledger-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out: str | None, name: str) -> str:
    """Return a table's output folder: `out/NAME`, or a new temporary path. `out` itself is never overwritten."""
    return f"{out}/{name}" if out else new_temp_path(spark, name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and truncate its lineage with a reliable checkpoint."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `df` as a temporary Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table has size statistics, so Spark can tell whether it is small enough to broadcast,
    and reads benefit from column pruning.
    """
    folder = new_temp_path(df.sparkSession, "interim")
    file_system, path = _resolve_hadoop_path(df.sparkSession, folder)
    materialized_df = overwrite_parquet(df, folder, *partition_by)
    file_system.deleteOnExit(path)
    return materialized_df


class StagingFolder:
    """Context manager for a staging `folder` under `parent`, hidden from readers and deleted on exit unless committed."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self._own = f"{parent}/_draft-{uuid.uuid4().hex}"
        self.folder = f"{self._own}/rows"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = _resolve_hadoop_path(self.spark, self._own)
        file_system.delete(path, True)


def commit_staged_folders(staging_by_target: Mapping[str, StagingFolder]) -> None:
    """Rename each fully written staging folder to its target path, rolling back all renames if one fails.

    The previous contents of each target are kept as a backup; see `list_backups`.
    """
    rollback_moves = []
    try:
        for folder, staging in staging_by_target.items():
            parent, _, name = folder.rpartition("/")
            backup_moves = (
                [(folder, f"{parent}/{BACKUP_FOLDER}/{name}/{uuid.uuid4().hex}")]
                if exists(staging.spark, folder)
                else []
            )
            for source, destination in [*backup_moves, (staging.folder, folder)]:
                move(staging.spark, source, destination)
                rollback_moves.append((staging.spark, destination, source))
    except BaseException:
        for move_args in reversed(rollback_moves):
            move(*move_args)
        raise
    for folder, staging in staging_by_target.items():
        staging.folder = folder


def replace_folder(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Populate `folder` by calling `write`. If it exists, stage the write first so a failure preserves the old data."""
    if not exists(spark, folder):
        return write(folder)
    folder = qualify_path(spark, folder)
    with StagingFolder(spark, folder.rpartition("/")[0]) as staging:
        write(staging.folder)
        commit_staged_folders({folder: staging})


def list_backups(spark: SparkSession, folder: str) -> list[str]:
    """List the backups of a folder's previous contents. The library does not read them; cleanup is up to the caller."""
    parent, _, name = folder.rpartition("/")
    return [
        f"{parent}/{BACKUP_FOLDER}/{name}/{backup_id}"
        for backup_id in children(spark, f"{parent}/{BACKUP_FOLDER}/{name}")
    ]


def make_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates a `_SUCCESS` marker once all files are committed."""
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def overwrite_parquet(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table in `folder` and read it back."""
    writer = (
        make_overwrite_writer(df).partitionBy(*partition_by)
        if partition_by
        else make_overwrite_writer(df)
    )
    replace_folder(df.sparkSession, folder, writer.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, for processes with a different working directory or default file system."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def is_large_input(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's input files exceeds `SMALL_INPUT_BYTES`."""
    sizes = (get_size_bytes(df.sparkSession, unquote(file)) for file in df.inputFiles())
    return any(total > SMALL_INPUT_BYTES for total in accumulate(sizes))


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    names = (
        (status.getPath().getName() for status in file_system.listStatus(path))
        if file_system.exists(path)
        else ()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def find_data_folders(
    spark: SparkSession, root: str, suffix: str | tuple[str, ...]
) -> list[str]:
    """Recursively find the folders under `root` with data files ending in `suffix`, skipping uncommitted writes."""
    file_system, path = _resolve_hadoop_path(spark, root)
    if not file_system.exists(path):
        return []
    subfolders = []
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if entry.isFile() and name.endswith(suffix):
            return [root]
        if entry.isDirectory() and (
            name == BACKUP_FOLDER or not name.startswith(("_", "."))
        ):
            subfolders.append(f"{root}/{name}")
    return [
        folder
        for child in sorted(subfolders)
        for folder in find_data_folders(spark, child, suffix)
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    file_system, path = _resolve_hadoop_path(spark, destination)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"Could not move {source} to {destination}.")


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file."""
    with StagingFolder(spark, location.rpartition("/")[0]) as staging:
        file_system, path = _resolve_hadoop_path(spark, staging.folder)
        stream = file_system.create(path)
        stream.write(text.encode())
        stream.close()
        move(spark, staging.folder, location)


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_complete_partitions(
    spark: SparkSession, folder: str, column: str
) -> list[str]:
    """Return the values of the fully written `column=value` partitions in `folder`, sorted lexicographically."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{folder}/{column}=*/{SUCCESS_MARKER}"
    )
    markers = file_system.globStatus(pattern) or []
    return sorted(
        marker.getPath().getParent().getName().removeprefix(f"{column}=")
        for marker in markers
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location, so any URI scheme Spark can read is supported."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
