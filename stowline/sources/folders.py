"""Path helpers for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *segments: str) -> str:
    """Append path ``segments`` to ``folder``, which may be a URI."""
    if not folder:
        raise ValueError("the folder must not be empty")
    return "/".join([str(folder).rstrip("/"), *segments])


def uri_to_path(uri: str) -> str:
    """Decode an ``inputFiles`` URI and escape glob characters so Spark reads only that file."""
    return re.sub(r"([][{}*?\\])", r"\\\1", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_same_folder(spark: SparkSession, left_path: str, right_path: str) -> bool:
    """Return whether two paths, such as a relative path and a URI, resolve to the same folder."""
    resolved = (
        resolve_hadoop_path(spark, folder) for folder in (left_path, right_path)
    )
    return (
        len(
            {
                file_system.makeQualified(path).toString()
                for file_system, path in resolved
            }
        )
        == 1
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subfolders that have a ``_SUCCESS`` marker."""
    file_system, marker_glob = resolve_hadoop_path(
        spark, join_path(folder, "*", SUCCESS_MARKER)
    )
    statuses = file_system.globStatus(marker_glob) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
