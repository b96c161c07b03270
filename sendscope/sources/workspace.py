"""Working storage in the shared folder configured by ``spark.checkpoint.dir``.

Data written here survives executor loss.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sendscope-"))
    return context.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Append a unique random suffix to ``prefix``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def make_unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a folder path unique to this run, without creating the folder."""
    return f"{get_shared_folder(spark)}/sendscope/{make_unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def store(rows: DataFrame, folder: str, **options: object) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``folder`` must not already exist."""
    rows.write.options(**options).option(_SUCCESS_MARKER_SETTING, True).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def find_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List folders that match a glob pattern and have the ``_SUCCESS`` marker from ``store``."""
    return [
        marker.rpartition("/")[0] for marker in find_paths(spark, f"{pattern}/_SUCCESS")
    ]


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List paths that match a glob pattern on any file system accessible to Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(match.getPath().toString() for match in matches or ())
