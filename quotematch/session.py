"""Session helpers: a sensibly configured SparkSession and the shared folders.

Jobs that cut lineage or keep streaming state use the folder named by
``spark.checkpoint.dir``.  On a cluster that setting points at shared storage and
is read from the session; only local runs (tests, the command line) set their own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "quotematch",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
    driver_memory: str | None = "8g",
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    UTC timestamps, AQE with skew-join splitting, ANSI mode (the default), no UI.
    ``checkpoint_dir`` is applied only when the session has none configured.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Small inputs to CPU-heavy Python stages (MIME decoding) keep their tasks.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256KB")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        use_checkpoint_dir(spark, checkpoint_dir)
    ship_package(spark)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = value.get() if value.isDefined() else None
    return value or None


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Set the checkpoint folder for RDD/DataFrame checkpoints and for our state."""
    spark.sparkContext.setCheckpointDir(path)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """The checkpoint folder, ready for use.

    A local session without one gets a new temporary folder, which all its tasks share.  On a
    cluster they would not, so there a missing setting is an error.
    """
    root = configured_checkpoint_dir(spark)
    if not root and spark.sparkContext._jsc.sc().isLocal():
        root = tempfile.mkdtemp(prefix="quotematch-")
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage before running {purpose}")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        use_checkpoint_dir(spark, root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{shared_dir(spark, purpose).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, eager: bool = True):
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession, "a job with checkpoints")
    return df.checkpoint(eager=eager)


LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_FOLDERS_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"
# Folders side by side that are worth tasks of their own; Spark's default is more than the days of a month.
LISTED_FOLDERS = 8


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let Spark list many files or folders in a few tasks per core, not in one task for each.

    Folder trees that branch a little at every level are listed in tasks too, not folder by
    folder in the driver.  The limits are only ever lowered.
    """
    few = 8 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_CONF, "10000")) > few:
        spark.conf.set(LISTING_CONF, str(few))
    if int(spark.conf.get(LISTING_FOLDERS_CONF, "32")) > LISTED_FOLDERS:
        spark.conf.set(LISTING_FOLDERS_CONF, str(LISTED_FOLDERS))


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make the package's task-side code travel with the tasks.

    Functions of this package that run inside Python workers are pickled by value,
    so executors need no installed copy of the package.
    """
    key = id(spark) if spark is not None else 0
    if key in _SHIPPED:
        return
    import quotematch

    cloudpickle.register_pickle_by_value(quotematch)
    _SHIPPED.add(key)
