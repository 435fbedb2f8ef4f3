"""Spark session configuration and checkpointing helpers for truncating lineage."""

import atexit
import shutil
import tempfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskwatch.errors import RiskwatchError
from riskwatch.schema import to_ddl

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also accept any other session."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("riskwatch").config(map=conf).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a new temporary folder, which
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RiskwatchError(
                "Set spark.checkpoint.dir to a folder shared by the cluster."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskwatch-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint, which survives executor loss.

    A single-partition result is coalesced so that the planner knows its partitioning, which avoids
    a shuffle in downstream aggregations, joins and windows.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    return (
        checkpointed_df.coalesce(1)
        if checkpointed_df.rdd.getNumPartitions() <= 1
        else checkpointed_df
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def current_utc_time() -> datetime:
    """Return the current UTC time in whole seconds, timezone-naive like all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
