"""Utilities for the cluster's shared storage, accessed through the same Hadoop file systems that Spark uses.

Outputs are written to a staging path and renamed when complete, so readers never see partial output.
Replaced outputs are archived in a sibling `_replaced` folder; retention is the responsibility of the storage
owner. Only one job may write to a given path at a time.

Intermediate data is written to unique paths in the shared scratch folder. It is deleted when the enclosing
`scratch_scope` exits or, if there is none, when the application ends.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_paths: ContextVar[list[str] | None] = ContextVar("scope_paths", default=None)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI that Spark resolves `path` to."""
    return _resolve_path(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. Raise `FileNotFoundError` if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the `uri` of each input file that Spark lists for `rows`. The listing stays in the JVM."""
    spark = rows.sparkSession
    jvm = rows.sparkSession._jvm
    mapper = jvm.com.fasterxml.jackson.databind.ObjectMapper()
    input_files = mapper.convertValue(
        rows._jdf.inputFiles(), jvm.java.util.ArrayList().getClass()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).toDF("uri")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch folder for intermediate data, which is accessible to all executors.

    Uses the session's `spark.checkpoint.dir`, falling back to a folder in the session's warehouse if it is not set.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if folder is None:
        folder = posixpath.join(
            spark.conf.get("spark.sql.warehouse.dir"),
            f"tabletree-scratch-{uuid.uuid4().hex}",
        )
        _remove_at_exit(spark, folder)
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _remove_at_exit(spark: SparkSession, new_folder: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, new_folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def _register_for_cleanup(spark: SparkSession, new_folder: str) -> None:
    paths = _scope_paths.get()
    if paths is None:
        _remove_at_exit(spark, new_folder)
    else:
        paths.append(new_folder)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data in the shared scratch folder."""
    folder = f"{get_scratch_root(spark)}/tabletree-{uuid.uuid4().hex}"
    _register_for_cleanup(spark, folder)
    return f"{folder}/{label}"


def scratch_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and register the checkpoint files for cleanup with other intermediate data."""
    get_scratch_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _register_for_cleanup(
        rows.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


@contextmanager
def _track_scratch_paths(paths: list[str]) -> Iterator[None]:
    token = _scope_paths.set(paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)


@contextmanager
def _cleanup_scope(spark: SparkSession) -> Iterator[list[str]]:
    paths: list[str] = []
    try:
        yield paths
    finally:
        for path in paths:
            file_system, hadoop_path = _resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate data created in the block on exit. Results must be written inside the block."""
    with _cleanup_scope(spark) as paths, _track_scratch_paths(paths):
        yield


@contextmanager
def scratch_result(spark: SparkSession, compute: Callable[[], Any]) -> Iterator[Any]:
    """Yield the result of `compute` and delete its intermediate data on exit. Data created in the block is kept."""
    with _cleanup_scope(spark) as paths:
        with _track_scratch_paths(paths):
            result = compute()
        yield result


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named hidden folder in `parent` and delete it on exit."""
    folder = posixpath.join(parent, f"_temporary-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, target_path = _resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = True) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to `path` if the block succeeds.

    Replacing an output takes multiple renames. If a job fails between them, the next one first restores the old output.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    backup_path = posixpath.join(parent, "_replaced", f"_pending-{name}")

    def archive_or_restore_backup() -> None:
        if exists(spark, backup_path):
            archive_path = posixpath.join(
                parent, "_replaced", f"{name}-{uuid.uuid4().hex}"
            )
            _rename(spark, backup_path, archive_path if exists(spark, path) else path)

    archive_or_restore_backup()
    if not replace and exists(spark, path):
        raise FileExistsError(path)
    with temporary_folder(spark, parent) as folder:
        staging_path = f"{folder}/draft"
        yield staging_path
        if exists(spark, path):
            if not replace:
                raise FileExistsError(path)
            _rename(spark, path, backup_path)
        _rename(spark, staging_path, path)
    archive_or_restore_backup()


@contextmanager
def staged_parts(
    rows: DataFrame, part: Column, parent: str, file_rows: int
) -> Iterator[Callable[[int, str], None]]:
    """Stage `rows` as Parquet partitioned by `part` in one pass, with at most `file_rows` rows per file.

    The data is written to a hidden folder in `parent`. Yields a function that takes a partition ID and moves that
    partition to a new path on the same file system.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, parent) as folder:
        writer = rows.withColumn("_part", part).write.option(
            "maxRecordsPerFile", file_rows
        )
        writer.parquet(f"{folder}/parts", partitionBy="_part")

        def move_partition(partition_id: int, path: str) -> None:
            if exists(spark, staging_path := f"{folder}/parts/_part={partition_id}"):
                _rename(spark, staging_path, path)
            else:
                rows.limit(0).write.parquet(path)

        yield move_partition


def write_json(
    spark: SparkSession, path: str, document: Any, replace: bool = True
) -> None:
    """Publish a small document, such as a run's arguments or metrics, as a single JSON file."""
    with publishing(spark, path, replace) as staging_path:
        file_system, hadoop_path = _resolve_path(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document saved by `write_json`."""
    return json.loads(read_bytes(spark, path))


def save_or_validate_arguments(
    spark: SparkSession, folder: str, arguments: dict[str, Any]
) -> None:
    """Save a job's arguments in `folder` on the first run, and raise `ValueError` if they differ on restart."""
    path = f"{folder}/arguments.json"
    if not exists(spark, path):
        write_json(spark, path, arguments, replace=False)
        return
    saved_args = read_json(spark, path)
    current_args = json.loads(json.dumps(arguments))
    changed_names = sorted(
        name
        for name in saved_args.keys() | current_args.keys()
        if saved_args.get(name) != current_args.get(name)
    )
    if changed_names:
        raise ValueError(
            f"{folder} holds a run with other arguments: {', '.join(changed_names)}"
        )
