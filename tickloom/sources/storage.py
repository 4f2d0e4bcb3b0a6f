"""Working directories on storage shared by all executors, and file system helpers."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Maximum files per micro-batch, so a failure reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 1_000

# By default, Spark ignores files over a week older than the newest, as restored files often are.
_MAX_FILE_AGE = "100000d"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Storage path of each DataFrame returned by `materialize`.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Other directories that this process wrote and is therefore allowed to delete.
_owned_dirs: set[str] = set()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/tickloom/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back. The files last until the application exits.

    This truncates lineage and survives executor loss. It also gives the planner accurate size
    statistics, so the result is broadcast in a join only if it is small. Upstream shuffle files
    are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    temp_dir = new_temp_path(spark, "intermediate")
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(temp_dir)
    file_system, path = _resolve_hadoop_path(spark, temp_dir)
    file_system.deleteOnExit(path)
    materialized_df = spark.read.schema(df.schema).parquet(temp_dir)
    _materialized_paths[materialized_df] = temp_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        file_system, path = _resolve_hadoop_path(
            df.sparkSession, _materialized_paths.pop(df)
        )
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


def register_owned_dirs(directories: Iterable[str]) -> None:
    """Register `directories` as written by this process."""
    _owned_dirs.update(directories)


def delete_owned_dirs(spark: SparkSession, directories: Iterable[str]) -> None:
    """Delete `directories`, skipping any that this process did not write."""
    for directory in directories:
        if directory in _owned_dirs:
            _owned_dirs.remove(directory)
            file_system, path = _resolve_hadoop_path(spark, directory)
            file_system.delete(path, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that processes each file once, in bounded batches, regardless of its age."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream a Parquet file or directory tree, starting with the existing data."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(schema)
    return reader.parquet(to_glob_pattern(path), recursiveFileLookup=True)


def to_glob_pattern(path: str) -> str:
    """Convert `path` to a glob so a stream accepts a single file or a directory not yet created."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob `pattern`."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def touch(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
