"""Look at, move and delete storage paths through Spark's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, asked of the storage's Hadoop file system.

    Returns ``None`` when the session gives no access to it (for example a
    remote client session); callers then find out by reading.
    """
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    except Exception:
        return None


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist yet, its parent folder is made if need be."""
    new, fs = _hadoop(spark, target)
    if fs.exists(new):
        raise FileExistsError(target)
    fs.mkdirs(new.getParent())
    if not fs.rename(_hadoop(spark, source)[0], new):
        raise OSError(f"cannot move {source} to {target}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has made itself."""
    own, fs = _hadoop(spark, path)
    fs.delete(own, True)
