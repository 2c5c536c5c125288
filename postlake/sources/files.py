"""File operations that Spark has no API for, on any Hadoop file system available to the session."""

from __future__ import annotations

import re
from collections.abc import Container, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Thread pool size for multi-file operations, which are mostly I/O-bound.
MAX_CONCURRENT_REQUESTS = 16


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_dir(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def uri_to_path(uri: str) -> str:
    """Decode a URI returned by ``DataFrame.inputFiles`` into a path."""
    return unquote(uri)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def list_dir(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
    file_system, pattern = resolve_hadoop_path(
        spark, escape_glob(f"{directory}/{prefix}") + "*"
    )
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    )


def write_lines(spark: SparkSession, path: str, lines: Iterable[str] = ()) -> None:
    """Atomically create a small text file. The file must not already exist."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write("".join(f"{line}\n" for line in lines).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def find_smallest_part_file(spark: SparkSession, directory: str) -> str:
    """Return the path of the smallest part file in a directory, which must contain at least one."""
    file_system, pattern = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/part-*"
    )
    return (
        min(file_system.globStatus(pattern), key=lambda status: status.getLen())
        .getPath()
        .toString()
    )


def move_parts(
    spark: SparkSession, source: str, target: str, leave: Container[str] = ()
) -> None:
    """Move part files from subdirectories of ``source`` to the matching ones in ``target``, with one rename per file.

    Paths in ``leave`` are skipped.
    """
    file_system, pattern = resolve_hadoop_path(spark, f"{escape_glob(source)}/*/part-*")
    _, target_root = resolve_hadoop_path(spark, target)
    statuses = file_system.globStatus(pattern) or ()
    if leave:
        statuses = [
            status for status in statuses if status.getPath().toString() not in leave
        ]

    def prepare_move(status: JavaObject) -> tuple[JavaObject, JavaObject]:
        source_path = status.getPath()
        target_path = target_root.suffix(
            "/" + "/".join(source_path.toString().split("/")[-2:])
        )
        file_system.mkdirs(target_path.getParent())
        return source_path, target_path

    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        moves = list(pool.map(prepare_move, statuses))
        if not all(pool.map(lambda move: file_system.rename(*move), moves)):
            raise OSError(f"could not move the files of {source} to {target}")


def parquet_schema(spark: SparkSession, path: str) -> str:
    """Return the schema from a Parquet file's footer as a string."""
    parquet = spark._jvm.org.apache.parquet
    metadata_filter = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    hadoop_conf, (_, hadoop_path) = (
        spark._jsc.hadoopConfiguration(),
        resolve_hadoop_path(spark, path),
    )
    footer = parquet.hadoop.ParquetFileReader.readFooter(
        hadoop_conf, hadoop_path, metadata_filter
    )
    return footer.getFileMetaData().getSchema().toString()
