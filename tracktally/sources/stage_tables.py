"""Written stage tables: dated snapshots, replaceable tables and reports.

Every write goes to a new ``version=<n>`` folder. When it is complete, its
number is added to the table's list of finished versions, as the last step.
Readers open only the newest version on that list, so they never see a
half-written one, nor one whose job was stopped. Older versions are left in
place for the operator to expire.

* Snapshots have versions for each run date. Publishing a date replaces only
  that date, also by an empty result, which is then what readers get.
* Reports are CSV files in one folder per sheet, with the rows in order over
  the sheet's files.

Writing a stage table and reading it back also cuts the logical plan, so
later stages do not recompute it after a lost executor.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spark skips folders with a leading underscore when it reads the table's own files.
FINISHED = "_finished"
_FINISHED_COLUMNS = "run_date string, version bigint"

#: Most rows in one file of a report.
REPORT_ROWS = 1_000_000


def new_version() -> int:
    """A version number that grows with time (milliseconds since the epoch)."""
    return int(time.time() * 1000)


def _finish(spark: SparkSession, path: str, version: int, run_date: str | None = None) -> None:
    done = spark.createDataFrame([(run_date, version)], _FINISHED_COLUMNS)
    done.coalesce(1).write.mode("append").parquet(f"{path}/{FINISHED}")


def finished_versions(spark: SparkSession, path: str) -> DataFrame:
    """(run_date, version) of every complete write to the table at ``path``."""
    try:
        return spark.read.schema(_FINISHED_COLUMNS).parquet(f"{path}/{FINISHED}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _FINISHED_COLUMNS)


def write_snapshot(df: DataFrame, path: str, run_date: str | None = None) -> str:
    """Publish ``df`` as the table's rows of ``run_date``, replacing only that date.

    ``run_date`` defaults to today's date (UTC) as ``YYYY-MM-DD``. Returns
    the run date used.
    """
    day = run_date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
    version = new_version()
    df.write.mode("error").parquet(f"{path}/run_date={day}/version={version}")
    _finish(df.sparkSession, path, version, day)
    return day


def read_snapshot(spark: SparkSession, path: str, run_date: str | None = None) -> DataFrame:
    """The rows published for a run date, by default the latest one."""
    done = finished_versions(spark, path)
    if run_date is not None:
        done = done.filter(F.col("run_date") == run_date)
    day, version = done.agg(F.max(F.struct("run_date", "version")).alias("last")).select("last.*").first()
    if version is None:
        raise ValueError(f"no snapshot of {run_date or 'any date'} at {path}")
    return spark.read.parquet(f"{path}/run_date={day}/version={version}")


def replace_table(df: DataFrame, path: str, version: int | None = None, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as a new version of the table at ``path``; returns the version.

    With ``partition_by`` it has a folder for each value of those columns, so
    that readers skip the values they filter out.
    """
    v = version if version is not None else new_version()
    df.write.mode("error").option("compression", "zstd").partitionBy(*partition_by).parquet(f"{path}/version={v}")
    _finish(df.sparkSession, path, v)
    return v


def read_table_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The given version of a replaceable table, or its latest; only finished ones can be read."""
    done = finished_versions(spark, path)
    if version is not None:
        done = done.filter(F.col("version") == version)
    found = done.agg(F.max("version")).first()[0]
    if found is None:
        raise ValueError(f"no finished version {'' if version is None else version} at {path}")
    return spark.read.parquet(f"{path}/version={found}")


def write_report(
    df: DataFrame, path: str, sheet_cols: list[str], order: list[str], labels: dict[str, str] | None = None, compression: str = "none"
) -> None:
    """Write a report as CSV with a header, one partition folder per sheet.

    ``sheet_cols`` name the sheet (for example scenario and period). Rows are
    dealt to tasks by ranges of ``order``, so a large sheet is written by many
    tasks and its files, taken by name, hold the rows in order. What the sheets
    say of one key travels together, where long values that they share are
    compressed to one. ``labels`` renames columns to their display names;
    ``compression`` is that of the files, such as ``gzip``.
    """
    out = df.repartitionByRange(*order, *sheet_cols).sortWithinPartitions(*sheet_cols, *order)
    if labels:
        out = out.withColumnsRenamed({k: v for k, v in labels.items() if k in out.columns and k not in sheet_cols})
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True).option(
        "compression", compression
    ).option("maxRecordsPerFile", REPORT_ROWS).partitionBy(*sheet_cols).csv(path)


def write_findings(df: DataFrame, path: str) -> int:
    """Write audit findings as a new version of the table at ``path``.

    Findings are small (one row per key found on one side only, per
    repeated id, per rejected line); writing them keeps the report with
    the run instead of printing it on the driver.
    """
    return replace_table(df, path)
