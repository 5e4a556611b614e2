"""Spark session configuration and shared scratch storage."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# Performance settings that never affect results. No job leaves them set; you can apply them to your own session.
TUNING_CONFIG = {
    # HotSpot won't JIT-compile methods over 8000 bytes; whole-stage codegen for twenty text fields exceeds that.
    METHOD_LIMIT_SETTING: "8000",
    # Feeds compress to a few bytes per row, so even one megabyte justifies a separate task.
    "spark.sql.files.openCostInBytes": "512k",
}

_limit_lock = threading.Lock()
_limit_ref_counts: dict[SparkSession, int] = {}


def build_session() -> SparkSession:
    """Build a session for the CLI. Master, memory and the checkpoint directory come from ``spark-submit``."""
    # A monthly run generates code for far more stages than the codegen cache holds by default.
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    spark = SparkSession.builder.appName("monthbook").config(map=settings).getOrCreate()
    defaults = dict(TUNING_CONFIG)
    if _is_local(spark):
        # This sets the number of streaming state partitions, which are never coalesced even when small.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def compilable_stages(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    An existing session limit is preserved. The setting is reference-counted across threads; the last to exit unsets it.
    """
    with _limit_lock:
        owns_setting = (
            spark in _limit_ref_counts
            or spark.conf.get(METHOD_LIMIT_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(METHOD_LIMIT_SETTING, TUNING_CONFIG[METHOD_LIMIT_SETTING])
            _limit_ref_counts[spark] = _limit_ref_counts.get(spark, 0) + 1
    try:
        yield
    finally:
        with _limit_lock:
            if owns_setting:
                _limit_ref_counts[spark] -= 1
                if not _limit_ref_counts[spark]:
                    del _limit_ref_counts[spark]
                    spark.conf.unset(METHOD_LIMIT_SETTING)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory, accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/monthbook/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table with the given writer options and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics, so the result is broadcast only if it is small.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
