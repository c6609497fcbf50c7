"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# Commit a backlog in batches of about this size, so that a failure reprocesses only one batch.
BATCH_BYTES = 512 * 2**30


def stream_options(batch_bytes: int | None) -> dict[str, str]:
    """Return file stream options, limiting micro-batches to roughly `batch_bytes` if given."""
    # By default Spark skips a new file whose modification time is over a week behind the others.
    options = {"maxFileAge": "36500d"}
    return (
        options | {"maxBytesPerTrigger": str(batch_bytes)} if batch_bytes else options
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any session."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file, or a directory with an entry not hidden from Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return a path's modification time, size and file count, used to detect appended data."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modification_time = fs.getFileStatus(hadoop_path).getModificationTime()
    return modification_time, summary.getLength(), summary.getFileCount()


def list_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's sorted `inputFiles`, avoiding one JVM round trip per file."""
    paths = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return sorted(paths.mkString("\n").splitlines())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file. Not atomic: a crash can leave it empty or truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def working_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a temporary path `parent/UUID-label`, deleted on success and kept on failure."""
    temp_dir = f"{parent}/{uuid.uuid4().hex}-{quote(label, safe='')}"
    yield temp_dir
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
