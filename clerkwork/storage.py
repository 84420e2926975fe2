"""Utilities for shared cluster storage and small marker files on any Hadoop file system."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Matches Spark's output: data files, partition folders, marker files and staging folders.
SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.spark-staging-*}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="clerkwork-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return qualify_path(spark, folder)


def make_run_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _hadoop_path(spark, new_path)):
        raise OSError(f"cannot rename {path} to {new_path}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text, such as a job's status, to a marker file, overwriting any existing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text written by ``write_marker``, or '' if the file does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else ""


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file fully into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any paths are equal or nested, since overwriting one would destroy the other."""
    folders = sorted(qualify_path(spark, path) + "/" for path in paths)
    for outer, inner in zip(folders, folders[1:]):
        if inner.startswith(outer):
            raise ValueError(
                f"{outer} and {inner} overlap; give each input and output its own folder"
            )


def require_safe_to_overwrite(
    spark: SparkSession, path: str, output_glob: str = SPARK_OUTPUT_GLOB
) -> None:
    """Raise unless everything in ``path`` matches ``output_glob``, the pattern of a previous run's output.

    Spark's overwrite mode empties the folder first, so a mistyped path would delete unrelated files.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    matches = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(output_glob)
    )
    if len(matches) != len(fs.listStatus(hadoop_path)):
        raise ValueError(
            f"{path} holds files that this job would not have written; choose another path"
        )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _hadoop_path(spark: SparkSession, path: str):
    # Pass the fully qualified class name to avoid a Py4J lookup for each package segment.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
