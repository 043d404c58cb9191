"""Small metadata operations on any file system that Spark can access."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from catalogrec.session import task_count

CHECKSUM_ERROR = "org.apache.hadoop.fs.ChecksumException"
# Listing this many files on the driver takes about as long as starting a Spark job.
MOST_WALKED_FILES = 1000


def join_path(base_path: str, *names: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_sibling_path(spark: SparkSession, file: str, path: str) -> str:
    """Resolve a path against a file's parent directory, leaving absolute paths unchanged."""
    _, hadoop_path = _get_fs_and_path(spark, file)
    return spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), path
    ).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is not a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def folder_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the total size in bytes of each immediate subdirectory, keyed by name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    subdirs = [
        status.getPath()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]
    return {
        subdir.getName(): fs.getContentSummary(subdir).getLength() for subdir in subdirs
    }


def fingerprints(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Return the ``fingerprint`` of each path."""
    return [fingerprint(spark, path) for path in paths]


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash the path, size and modification time of every file at or under a path.

    Returns None if the path does not exist. Tables with many files are fingerprinted by a Spark
    job, which skips hidden files like any other reader of the table.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    file_stats, pending_dirs = [], [hadoop_path]
    while pending_dirs:
        statuses = fs.listStatus(pending_dirs.pop())
        if len(file_stats) + len(pending_dirs) + len(statuses) > MOST_WALKED_FILES:
            return _compute_distributed_fingerprint(spark, path)
        for status in statuses:
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                file_path = status.getPath().toString()
                file_stats.append(
                    (file_path, status.getLen(), status.getModificationTime())
                )
    return sha256(repr(sorted(file_stats)).encode()).hexdigest()


def _compute_distributed_fingerprint(spark: SparkSession, path: str) -> str:
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    combined_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    count, digest = (
        files_df.coalesce(task_count(spark)).agg(F.count("*"), combined_hash).first()
    )
    return f"{count}:{digest}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file, returning an empty dict if it is missing or partially written."""
    if not is_file(spark, path):
        return {}
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        return {}
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() == CHECKSUM_ERROR:
            return {}
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _create(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def passing_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a new directory that is deleted when the context exits."""
    fs, hadoop_path = _create(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _create(spark: SparkSession, path: str):
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path
