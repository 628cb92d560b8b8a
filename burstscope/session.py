"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lookup lists (stop words, tags, names) are broadcast only when Spark's
    # own size estimate, or AQE's measured shuffle size, is below this.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "burstscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stream checkpoints, landed tables and lineage cuts.

    It is ``spark.checkpoint.dir`` when set, else the folder given to
    ``SparkContext.setCheckpointDir``.  A cluster names a shared folder
    there; the setting is required rather than guessed, so a job never
    falls back to a machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every "
                       "executor can reach")


def cut_lineage(df):
    """Write a small intermediate table that several steps read, and read it back.

    A lost executor then costs a reread, not the full scan behind the table.
    """
    path = run_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` does.

    Jobs that run Python on executors (``mapInPandas``, ``applyInPandas``)
    call this once per session.  The zip is built in a private folder on the
    driver and ``addPyFile`` ships it to every executor, exactly as a
    ``--py-files`` argument would.
    """
    import tempfile
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if getattr(sc, "_burstscope_shipped", False):
        return
    pkg = Path(__file__).resolve().parent
    folder = Path(tempfile.mkdtemp(prefix="burstscope-pkg-"))
    target = folder / "burstscope.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(pkg.rglob("*")):
            if path.suffix in (".py", ".sql"):
                zf.write(path, path.relative_to(pkg.parent))
    sc.addPyFile(str(target))
    sc._burstscope_shipped = True
