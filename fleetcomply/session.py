"""Session helpers: recommended settings and the shared working folder.

The job cuts long lineages with reliable checkpoints and writes its run outputs under
a shared folder. On a cluster that folder is the one named by ``spark.checkpoint.dir``;
the job reads it from the session and never falls back to a machine-local folder there.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "fleetcomply.work.dir"

# Settings the job is tuned for: adaptive execution (runtime broadcast of small sides,
# skew-join splitting, partition coalescing) and UTC time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fleetcomply",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Taken from the SparkContext or ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh temporary folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetcomply-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for run outputs: ``fleetcomply.work.dir`` or one under the checkpoint dir."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/fleetcomply"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a Parquet table at ``path`` (a shared folder) and read it back.

    This cuts the lineage: later actions read the table instead of recomputing the
    plan, and a lost executor costs a re-read, not a recomputation. Unlike
    ``DataFrame.checkpoint()`` the plan runs once, not once to count and once to write.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new folder name under the shared work folder, never used before."""
    return f"{work_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that Spark uses for it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what the folder ``path`` holds; nothing if it does not exist."""
    if not path_exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [entry.getPath().getName()
            for entry in target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    A zip of the package is built in the driver's temporary folder and handed to
    ``addPyFile``: Spark itself serves it to every executor, those that join later
    included, so no shared folder is needed.
    """
    import fleetcomply

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(fleetcomply.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="fleetcomply-py-"), "fleetcomply.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def complete_or_new(spark: SparkSession, path: str) -> tuple[str, bool]:
    """Where the complete table of ``path`` is (true), or where to write it (false).

    Only a table with its ``_SUCCESS`` marker is complete. What an interrupted write left
    stays where it is, and the next attempt gets a folder of its own.
    """
    attempt, place = 0, path
    while path_exists(spark, place):
        if path_exists(spark, f"{place}/_SUCCESS"):
            return place, True
        attempt += 1
        place = f"{path}-{attempt}"
    return place, False


def materialize_once(df: DataFrame, path: str) -> DataFrame:
    """``materialize`` unless a complete table is already there (a restarted run)."""
    place, complete = complete_or_new(df.sparkSession, path)
    return df.sparkSession.read.parquet(place) if complete else materialize(df, place)
