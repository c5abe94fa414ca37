"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the parent directory name of each file matching the glob `pattern`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(hadoop_path) or []
    ]


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when a file or directory is replaced, grows or shrinks."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        f"{status.getPath().toString()} files={summary.getFileCount()} "
        f"bytes={summary.getLength()} modified={status.getModificationTime()}"
    )


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
