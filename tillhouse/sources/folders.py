"""Filesystem operations missing from the DataFrame API, for any storage that Spark can access."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches part files, marker files and partition directories.
_WRITTEN_BY_SPARK = re.compile(r"\.?part-|\.?_|\.spark-staging-|\w+=")
_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LEAST_LISTING_TASKS = 32


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def file_size(spark: SparkSession, file: str) -> int:
    """Return the file size in bytes."""
    fs, path = _get_fs_and_path(spark, file)
    if not (status := fs.getFileStatus(path)).isFile():
        raise IsADirectoryError(file)
    return status.getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def list_files_in_bulk(spark: SparkSession) -> None:
    """Cap file listing parallelism so each task lists many files, unless the session already configures it.

    Given a list of files, as in every micro-batch, Spark would launch one task per file, and each task result
    is several times the size of the file's metadata. This setting does not affect query results.
    """
    if spark.conf.get(_LISTING_SETTING, None) is None:
        spark.conf.set(
            _LISTING_SETTING,
            max(_LEAST_LISTING_TASKS, spark.sparkContext.defaultParallelism),
        )


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def make_temp_dir(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory that is deleted on application exit. Raise if it already exists."""
    fs, path = _get_fs_and_path(spark, f"{parent}/{name}")
    if fs.exists(path):
        raise FileExistsError(f"{parent}/{name}")
    fs.mkdirs(path)
    fs.deleteOnExit(fs.makeQualified(path))
    return fs.makeQualified(path).toString()


def remove_temp_dir(spark: SparkSession, folder: str) -> None:
    """Delete a directory immediately, but only if ``make_temp_dir`` created it in this application."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    fs, path = _get_fs_and_path(spark, file)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small text file."""
    fs, path = _get_fs_and_path(spark, file)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create a marker file. It is empty, so readers can never observe a partial write."""
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one filesystem."""
    fs, path = _get_fs_and_path(spark, source)
    if not fs.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def require_source_outside_output(
    spark: SparkSession, source: str, output: str
) -> None:
    """Raise if ``output`` equals or contains ``source``, since writing there could overwrite the input."""
    if f"{qualify_path(spark, source)}/".startswith(
        qualify_path(spark, output).rstrip("/") + "/"
    ):
        raise ValueError(
            f"The output location {output} must not contain the input {source}."
        )


def require_empty(spark: SparkSession, folder: str) -> str:
    """Raise if ``folder`` has any entries; otherwise return its fully qualified path."""
    if names := list_names(spark, folder):
        raise FileExistsError(f"{folder} must be new or empty, but holds {names[0]}.")
    return qualify_path(spark, folder)


def replacing_output(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer in overwrite mode. Raise if ``folder`` contains anything other than Spark output."""
    if unexpected_names := [
        name
        for name in list_names(rows.sparkSession, folder)
        if not _WRITTEN_BY_SPARK.match(name)
    ]:
        raise FileExistsError(
            f"Not replacing {folder}: {unexpected_names[0]} in it is no earlier output."
        )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
