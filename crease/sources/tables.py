"""Reading the input tables and naming the shared folder that jobs write to.

Input tables are Parquet datasets kept side by side in one folder, ``<data_dir>/<name>.parquet``.
A dataset may be a single file or a folder of part files; both read the same way.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hidden columns that carry a row's place in its source files.  The feature build keeps
#: "the first stored row" of a repeated match id, so the position must survive any
#: repartitioning: ``(file path, row index within that file)`` does, a partition id does not.
POSITION_FILE = "_src_file"
POSITION_ROW = "_src_row"
POSITION_COLUMNS = (POSITION_FILE, POSITION_ROW)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *, position: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    With ``position=True`` two extra columns give each row's source file and its index in
    that file, taken from Parquet metadata, so "stored first" has a meaning that does not
    depend on how Spark splits the scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if position:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(POSITION_FILE),
            F.col("_metadata.row_index").alias(POSITION_ROW),
        )
    return df


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(*POSITION_COLUMNS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Every executor must reach it, so on a cluster a
    machine-local temporary folder is never substituted: without the setting the job
    stops.  Only in local mode, where driver and executors share one machine, is a fresh
    local folder taken when nothing is set.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crease-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors "
        "(for example an HDFS or object-store path) before running jobs that write tables"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/crease/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in a fresh folder of the shared checkpoint
    area and continue from it, so later reads (and a lost executor) start from the stored
    rows instead of recomputing them from the raw inputs."""
    spark = df.sparkSession
    path = f"{run_dir(spark, 'stages')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
