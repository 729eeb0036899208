"""File listing and marker file utilities for any Hadoop file system accessible to the session."""

import re

from pyspark.sql import SparkSession

# By default, a file stream silently skips files more than a week older than the newest file it has seen.
FILES_OF_ANY_AGE = {"maxFileAge": "36500d"}


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = _java_path(spark, path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
    fs, jvm_path = hadoop_path(spark, str(path))
    return fs.makeQualified(jvm_path).toString()


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that `text` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not exist."""
    fs, source_path = hadoop_path(spark, source)
    target_path = _java_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a glob pattern, sorted by name."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path matching a glob pattern, or None, without fetching every match from the JVM."""
    return next((status.getPath().toString() for status in _glob(spark, pattern)), None)


def contains_only(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether `directory` is missing or contains only entries that match the glob `pattern`."""
    fs, jvm_path = hadoop_path(spark, directory)
    num_entries = len(fs.listStatus(jvm_path)) if fs.exists(jvm_path) else 0
    return num_entries == len(_glob(spark, f"{escape_glob(directory)}/{pattern}"))


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return ""
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with `content`."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def _java_path(spark: SparkSession, path: str):
    # Use the full class name: with chained attributes, Py4J tries each package as a class, which takes milliseconds.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _glob(spark: SparkSession, pattern: str):
    fs, jvm_path = hadoop_path(spark, pattern)
    return fs.globStatus(jvm_path) or []
