"""Helpers for Spark sessions and the shared working directory."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"
# Maximum bytes a stream reads per micro-batch; unlimited if unset.
BATCH_BYTES_SETTING = "spark.forecourt.stream.maxBytesPerBatch"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_SETTINGS = {
    BATCH_BYTES_SETTING: str(1 << 40),
    "spark.sql.session.timeZone": "UTC",
    # The JVM won't JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a few months of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("forecourt")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key in _DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _DEFAULT_SETTINGS[key])
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, Any]) -> SparkSession:
    """Return a new session with the same config plus overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="forecourt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, job_name: str, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this job run."""
    return (
        out_dir
        or f"{get_shared_dir(spark)}/forecourt/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps the cluster busy while an action's straggler tasks finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
