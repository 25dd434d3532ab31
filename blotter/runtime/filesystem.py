"""File utilities for any Hadoop-compatible file system available to Spark."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path components to a local path or URI."""
    return "/".join([str(folder).removesuffix("/"), *names])


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_temp_path(path: str) -> str:
    """Return a unique sibling path for staging a write to ``path``."""
    return f"{path}.{uuid4().hex}.draft"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_resolve(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def discard(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder that this run created and no longer needs."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a small text file, failing if it exists unless ``overwrite`` is set."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
