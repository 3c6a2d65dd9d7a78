"""Session helpers: a local session for tests and work folders for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "elastica", cores: str = "*") -> SparkSession:
    """A local session with the settings the operators assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    a machine-local folder would lose written tables with the executor.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running elastica jobs"
        )
    folder = tempfile.mkdtemp(prefix="elastica-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one job's written tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/elastica-work/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``elastica`` importable in the Python workers before a pandas UDF runs.

    Grouped pandas functions import the numeric kernels on the executors. A
    job submitted with ``--py-files`` already carries the package; otherwise
    the package is zipped once per application on the driver and handed to
    ``addPyFile``, which serves it to every executor, including ones that
    join later.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    submitted = spark.conf.get("spark.submit.pyFiles", "") or ""
    if "elastica" not in submitted:
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="elastica-pyfiles-"), "elastica.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, dirs, names in os.walk(package_dir):
                dirs[:] = [x for x in dirs if x != "__pycache__"]
                for name in names:
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
    _SHIPPED.add(app)


#: Partitions of per-series model fits for each shuffle partition, at least.
FIT_SPLITS = 4
#: Bytes of the largest table read for each partition, at most: about 200,000 sales rows.
PARTITION_BYTES = 4 << 20


def _largest_table(df: DataFrame) -> int:
    """Size of the largest table of files that ``df`` reads, as Spark knows it from listing them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = [leaf for leaf in (leaves.apply(i) for i in range(leaves.size())) if leaf.nodeName().startswith("LogicalRelation")]
    return max((int(table.stats().sizeInBytes()) for table in tables), default=0)


def spread_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` if it reads a table too large for one partition.

    Windows and groups by ``keys`` that follow use these partitions, so a task
    holds no more rows when the tables grow. Without it, a group whose aggregate has
    to sort would first sort all rows of a file's split, which may be millions.
    """
    needed = -(-_largest_table(df) // PARTITION_BYTES)
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    if needed > shuffle:
        return df.repartition(needed, *keys)
    # Without a number, adaptive execution may merge partitions that turn out small.
    return df.repartition(*keys) if needed > 1 else df


def spread_by_series(df: DataFrame, key: str = "series_id") -> DataFrame:
    """Hash-partition ``df`` by ``key`` finely before a grouped model fit.

    Fitting a model per series costs far more than moving its rows, but the
    rows are few, so adaptive execution would coalesce the shuffle into a
    handful of tasks and run the fits nearly serially. An explicit partition
    count is kept as is, and the grouped operator that follows reuses this
    partitioning instead of shuffling again. The count follows the session's
    shuffle partitions, not the executors registered so far, so it is the same
    while a cluster is still growing. It also follows the size of the tables, so
    that a task holds no more rows when there are more series.
    """
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(max(FIT_SPLITS * shuffle, -(-_largest_table(df) // PARTITION_BYTES)), key)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a fresh work folder and read it back: its lineage ends there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
