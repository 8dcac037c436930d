"""Databases, views and mart tables in the Spark catalog.

Mart tables are rebuilt whole on every run. A rebuild writes the new rows to a
fresh folder beside the table and only then points the table at it, so a run
that fails part-way leaves the previous version readable, and readers never
see half a table.
"""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    Checkpoints and job state must live on storage every executor can reach.
    When a local session names no checkpoint folder, one is made under its
    warehouse folder; on a cluster that folder may be one machine's own, so
    the setting is required there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        log.warning("spark.checkpoint.dir is not set; checkpointing under %s", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, asked of the Hadoop file system that serves them."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop_path)
    return [] if found is None else sorted(str(st.getPath().toString()) for st in found)


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished folder to ``target`` in one step; raises if ``target`` exists."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs
    old, new = fs.Path(source), fs.Path(target)
    context = fs.FileContext.getFileContext(new.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.mkdir(new.getParent(), None, True)
    context.rename(old, new, spark.sparkContext._gateway.new_array(fs.Options.Rename, 0))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it without its lineage.

    Used where a result is read several times (counted, sampled, then used),
    so the work behind it runs once and a lost executor re-reads the files
    instead of recomputing from the raw tables.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_id() -> str:
    """A unique, time-ordered name for one run's folders."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "_" + uuid.uuid4().hex[:8]


def ensure_database(spark: SparkSession, db: str) -> str:
    """Create database ``db`` if absent and return its location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(db)}")
    return database_location(spark, db)


def database_location(spark: SparkSession, db: str) -> str:
    return spark.catalog.getDatabase(_check_name(db)).locationUri.rstrip("/")


def scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a database with a fresh name for one run and return that name."""
    name = f"{_check_name(prefix)}_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, name)
    return name


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace an unstored view; the view is planned anew by each reader."""
    df.createOrReplaceTempView(_check_name(name))
    return df


def table_exists(spark: SparkSession, db: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{_check_name(db)}.{_check_name(name)}")


@dataclass(frozen=True)
class Version:
    """A finished folder of rows that a table can be switched to."""

    table: str
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    rows: int


def write_version(
    df: DataFrame, db: str, name: str, partition_by: list[str] | None = None, sort_within: list[str] | None = None
) -> Version:
    """Write the rows of ``df`` to a new folder of table ``db.name``, which keeps showing its old rows."""
    spark = df.sparkSession
    obs = Observation(f"rows_{db}_{name}_{uuid.uuid4().hex[:6]}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    path = f"{ensure_database(spark, db)}/{_check_name(name)}/v_{run_id()}"
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return Version(f"{_check_name(db)}.{name}", path, df.schema, tuple(partition_by or ()), int(obs.get["rows"]))


def publish_version(spark: SparkSession, version: Version) -> DataFrame:
    """Show the rows and columns of ``version`` under its table name.

    With the same columns the table only changes its folder. Otherwise it is
    registered anew, and again as it was if that fails. The tables are
    external: dropping one removes catalog entries and no files.
    """
    table = version.table
    columns = lambda schema: [(f.name, f.dataType.simpleString()) for f in schema.fields]
    exists = spark.catalog.tableExists(table)
    if exists and not version.partition_by and columns(spark.table(table).schema) == columns(version.schema):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version.path}'")
    else:
        before = spark.sql(f"SHOW CREATE TABLE {table}").first()[0] if exists else None
        listed = ", ".join(f"`{name}` {kind}" for name, kind in columns(version.schema))
        parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in version.partition_by)})" if version.partition_by else ""
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        try:
            spark.sql(f"CREATE TABLE {table} ({listed}) USING parquet {parts} LOCATION '{version.path}'")
        except Exception:
            if before:
                spark.sql(before)
                if "PARTITIONED BY" in before:
                    spark.sql(f"MSCK REPAIR TABLE {table}")
            raise
        if parts:
            spark.sql(f"MSCK REPAIR TABLE {table}")
    spark.catalog.refreshTable(table)
    _WRITTEN[table] = version.rows
    return spark.table(table)


def materialize_table(
    df: DataFrame,
    db: str,
    name: str,
    *,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> DataFrame:
    """Replace table ``db.name`` with the rows and columns of ``df`` and return the table.

    The rows go to a new version folder under the database; the table is
    created over it or switched to it only after the write has committed.
    The number of rows written is counted during the write and kept in
    ``written_rows(table)``, so callers need not scan the table again.
    """
    return publish_version(df.sparkSession, write_version(df, db, name, partition_by, sort_within))


_WRITTEN: dict[str, int] = {}


def run_concurrently(steps: dict, max_parallel: int = 8) -> dict:
    """Run independent steps, each from its own driver thread; return their results by name.

    Spark schedules jobs submitted from several threads side by side, so
    independent writes share the cluster instead of queuing behind each
    other's last tasks. The first failure is raised after every started step
    has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(steps)))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        results, error = {}, None
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:
                error = error or exc
    if error is not None:
        raise error
    return results


def materialize_tables(builders: dict, db: str, max_parallel: int = 8) -> dict[str, DataFrame]:
    """Build and write several independent tables concurrently; return them by name.

    ``builders`` maps a table name to a function returning its DataFrame. The
    tables switch to their new rows together, after all of them are written,
    so a failed write leaves every table at its previous version.
    """
    steps = {name: (lambda name=name: write_version(builders[name](), db, name)) for name in builders}
    versions = run_concurrently(steps, max_parallel)
    return {name: publish_version(SparkSession.active(), version) for name, version in versions.items()}


def written_rows(table: str) -> int:
    """Rows written by the last ``materialize_table`` of ``table`` in this process."""
    return _WRITTEN[table]
