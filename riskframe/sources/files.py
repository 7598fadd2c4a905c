"""Read-only file system helpers that use the Hadoop FileSystem API to support any URI scheme."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Write options that explicitly enable the _SUCCESS marker, since some clusters disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of ``path`` (file count, total size and modification time) for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, as of {status.getModificationTime()}"


def validate_folder_contents(spark: SparkSession, folder: str, *patterns: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains non-hidden entries that match none of ``patterns``.

    This prevents a mistyped destination from being treated as previous output and overwritten.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        "{" + ",".join(["[._]*", *patterns]) + "}"
    )
    if len(fs.listStatus(hadoop_path, glob_filter)) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{folder} holds something other than an earlier result")


def get_commit_time(spark: SparkSession, folder: str) -> int | None:
    """Return the commit time of ``folder`` in epoch milliseconds, or None if it has no ``_SUCCESS`` marker."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return (
        fs.getFileStatus(marker_path).getModificationTime()
        if fs.exists(marker_path)
        else None
    )


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return True if ``folder`` contains a committed table, or False if it is missing or partially written."""
    return get_commit_time(spark, folder) is not None
