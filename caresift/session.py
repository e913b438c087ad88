"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings the screening plans rely on: AQE re-plans joins at run time, splits
# skewed join partitions (a placeholder MRN can hold a large share of rows) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # PySpark records the Python call site of every Column operation for error
    # messages, a stack walk each time; screening plans build thousands of
    # expressions, so it is off (a static setting: it applies to new sessions).
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def cluster_conf(input_bytes: int, executor_cores: int, executors: int,
                 target_partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of roster and diagnosis data.

    Shuffle partitions start at about one per 128 MB of input, and at least
    two per core, so every task's share of a shuffle fits in executor memory;
    AQE then coalesces small partitions and splits skewed ones (a partition 5x
    the median and over 256 MB). Scan splits of 256 MB keep the number of read
    tasks proportional to the data.
    """
    cores = executor_cores * executors
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "caresift") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses the cluster's ``spark.checkpoint.dir``. Only a session whose driver and
    executors are one process (master ``local`` or ``local[n]``) may lack it: it
    gets a fresh folder in its warehouse. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# The tables that ``stored`` has written since each running ``stored_alone`` began.
_steps: list[list[str]] = []


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder beside the checkpoints and read it back.

    Later steps then neither recompute ``df`` nor depend on any executor's disk.
    Columnar files take less room than ``checkpoint()`` for wide or long rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    for paths in _steps:
        paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``build`` returns and delete the tables that ``stored`` wrote on the way there.

    Nothing else may read those tables. Meant for one thread at a time.
    """
    paths: list[str] = []
    _steps.append(paths)
    try:
        result = stored(build())
    finally:
        _steps.pop()
    spark = result.sparkSession
    for path in paths[:-1]:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    for outer in _steps:
        outer[:] = [p for p in outer if p not in paths[:-1]]
    return result
