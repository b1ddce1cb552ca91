"""Session settings and the shared storage folder of the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

#: Settings every job relies on: all instants are UTC, adaptive execution on.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app: str = "gridspark",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Dates, hours and weekdays of the jobs are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """Shared folder where jobs write their tables.

    ``gridspark.storage.dir`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir`` (a shared folder) is used, then the SQL
    warehouse folder.
    """
    for key in ("gridspark.storage.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/gridspark"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared storage folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(storage_root(spark) + "/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def table_path(spark: SparkSession, job: str, source: str, name: str) -> str:
    """Folder of table ``name`` written by ``job`` for the input at ``source``.

    Tables are kept apart per library version and input location, so jobs
    run over different inputs (or by another version) never mix stored state.
    """
    from gridspark import __version__
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/gridspark-{__version__}/{job}/{tag}/{name}"
