"""Session construction and the shared working folder used for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Independent sink jobs submitted at once. Each small job (an audit, a review file, one
# table) uses only part of the cluster; running a few side by side keeps executors busy.
CONCURRENT_JOBS = 4

# Settings every job relies on: adaptive execution (runtime coalescing and skew-join
# splitting), UTC timestamps, binary string ordering, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (deduplication keys, running counts) kept on executor disks.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "larder",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is ``spark.checkpoint.dir`` when the cluster names one (storage every executor can
    reach), else the folder already given to ``SparkContext.setCheckpointDir``. Only a
    local-mode session with neither gets a fresh private folder, which is then registered as
    its checkpoint folder so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-run-"))
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to a new folder below the checkpoint root, and read back.

    Spark splits a hot key only in a join whose two sides both come straight from a shuffle. A side that
    is itself a join or an aggregation on that key is therefore written first; the hot key's rows on
    the other side then spread over many tasks.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: it writes below the shared checkpoint root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")


def run_concurrently(actions: Mapping[str, Callable[[], T]],
                     max_workers: int = CONCURRENT_JOBS) -> dict[str, T]:
    """Run independent Spark actions from a few driver threads; results keyed like ``actions``.

    Spark schedules jobs from several threads of one session side by side. After a failure
    the actions not yet started are cancelled, and the failure is raised once the running
    ones have finished.
    """
    if not actions:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        try:
            return {name: future.result() for name, future in futures.items()}
        except BaseException:
            for future in futures.values():
                future.cancel()
            raise
