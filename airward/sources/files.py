"""File utilities built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a folder or URI."""
    return "/".join([folder.rstrip("/"), *segments])


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def literal(path: str) -> str:
    """Escape glob characters in a path so that readers do not expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join_path(literal(folder), pattern)
    )
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM to fetch the whole listing in a single Py4J call.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it on exit."""
    folder = join_path(parent, f"scratch-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the folder's success marker explicitly, since the cluster may be configured to skip it."""
    touch(spark, join_path(folder, SUCCESS_MARKER))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a success marker, indicating a completed write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def first_line(spark: SparkSession, path: str) -> str:
    """Read only the first line of a UTF-8 text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        reader = _get_jvm_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        line = _get_jvm_class(spark, "java.io.BufferedReader")(reader).readLine()
    return (line or "").removeprefix("\N{BYTE ORDER MARK}")


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder, failing if the destination already exists."""
    file_system, target = _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, path)[1], target
    ):
        raise OSError(f"Could not move {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)
    move(spark, temp_path, path)


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Create a single-line file atomically."""
    write_bytes(spark, path, f"{line}\n".encode())


def find_files(spark: SparkSession, folder: str, file_name: str) -> list[str]:
    """Find `file_name` directly in the folder, falling back to a recursive search for all matches."""
    paths = glob_paths(spark, folder, file_name)
    if not paths and exists(spark, folder):
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=file_name
        )
        paths = sorted(
            unquote(uri) for uri in reader.load(literal(folder)).inputFiles()
        )
    if not paths:
        raise FileNotFoundError(f"No {file_name} in or below {folder}")
    return paths
