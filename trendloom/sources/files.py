"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it does not exist."""
    file_system, path = get_fs_and_path(spark, directory)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    if not statuses:
        return []
    # Fetch all paths as one string, "{parent/a,parent/b}", to avoid Py4J calls for each entry.
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    listing = apache.commons.lang3.ArrayUtils.toString(paths)
    names = (entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:])
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = get_fs_and_path(spark, file_path)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Create a file atomically via a temp file rename. Raise ``FileExistsError`` if it exists."""
    file_system, target_path = get_fs_and_path(spark, f"{directory}/{name}")
    _, temp_path = get_fs_and_path(spark, f"{directory}/_draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{directory}/{name} was written by another job")
