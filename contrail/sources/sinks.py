"""Catalog table writers: full replacement, date-partitioned, ORC, and partition merges.

Every writer replaces data rather than appending, so a table never holds rows of two runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import utc_date
from contrail.session import remove_scratch, write_scratch


def ensure_database(spark, table: str) -> None:
    """Create the database of a ``db.table`` name when it is missing."""
    if "." in table:
        db = table.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def table_location(spark, table: str) -> str:
    """Where a table of the catalog keeps its files: its database folder plus its name.

    The database is created when missing, so the folder is known before the first write.
    """
    ensure_database(spark, table)
    db, name = table.rsplit(".", 1) if "." in table else (spark.catalog.currentDatabase(), table)
    return f"{spark.catalog.getDatabase(db).locationUri.rstrip('/')}/{name}"


def _replace(
    df: DataFrame,
    table: str,
    path: str | None,
    fmt: str | None = None,
    options: Mapping[str, str] | None = None,
    partition_col: str | None = None,
) -> None:
    """Write ``df`` to a new folder, then let ``table`` name it.

    The old table stays readable until all rows are written, also by ``df`` itself, and remains
    as it was if the write fails. The new folder lies in ``path``, by default beside the table's
    place in the database folder. Folders of earlier versions are left for a retention job.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    folder = f"{(path or table_location(spark, table) + '_versions').rstrip('/')}/{version}"
    ensure_database(spark, table)
    writer = df.write.options(**(options or {})).option("path", folder)
    if fmt:
        writer = writer.format(fmt)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    try:
        writer.saveAsTable(f"{table}_{version}")
    except Exception:
        remove_scratch(spark, folder)
        raise
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {table}_{version} RENAME TO {table}")


def overwrite_table(
    df: DataFrame,
    table: str,
    fmt: str | None = None,
    options: Mapping[str, str] | None = None,
    path: str | None = None,
) -> None:
    """Replace a catalog table with ``df`` (session default format unless ``fmt`` is set)."""
    _replace(df, table, path, fmt, options)


def with_utc_date(df: DataFrame, ts_col: str, date_col: str) -> DataFrame:
    """Add ``date_col``, the UTC calendar date of ``ts_col`` (NULL stays NULL)."""
    return df.withColumn(date_col, utc_date(ts_col))


def overwrite_partitioned(df: DataFrame, table: str, partition_col: str, path: str | None = None) -> None:
    """Replace ``table`` partitioned by ``partition_col``.

    Rows are clustered by the partition value before writing, and a value with many rows is
    split over several tasks. NULL values land in the default partition.
    """
    _replace(df.hint("rebalance", partition_col), table, path, partition_col=partition_col)


ORC_SNAPPY_OPTIONS = {
    "compression": "snappy",
    "orc.compress": "SNAPPY",
    "orc.create.index": "true",
    "orc.encoding.strategy": "SPEED",
}


def overwrite_orc(
    df: DataFrame, table: str, options: Mapping[str, str] | None = None, path: str | None = None
) -> None:
    """Replace ``table`` as ORC, Snappy-compressed with row indexes by default."""
    opts = dict(ORC_SNAPPY_OPTIONS)
    opts.update(options or {})
    overwrite_table(df, table, "orc", opts, path)


def merge_into_partitions(
    updates: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_col: str,
) -> None:
    """Upsert ``updates`` into a partitioned table, rewriting only the partitions touched.

    A partition is touched when an updated row lands in it or leaves it. The new content
    of those partitions is the old rows minus the updated keys, plus the updates; it is
    written to the shared folder first, so the overwrite never reads the files it replaces.
    NULL keys and partitions equal each other. Partitions left without rows are emptied after
    the write. Merging the same updates again leaves the table unchanged.
    """
    spark = updates.sparkSession
    target = spark.table(table)
    cols = target.columns
    updates = updates.select(*cols)
    changed = updates.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
    part = F.col(partition_col)
    touched = (
        target.join(changed, same_key, "left_semi").select(part.alias("_part"))
        .unionByName(updates.select(part.alias("_part")))
        .distinct()
    )
    same_part = part.eqNullSafe(F.col("_part"))
    kept = target.join(touched, same_part, "left_semi").join(changed, same_key, "left_anti")
    new_content, staged = write_scratch(kept.unionByName(updates).hint("rebalance", partition_col), "merges")
    # One value per touched partition at most, so the list is small.
    emptied = touched.join(new_content.select(partition_col).distinct(), same_part, "left_anti").collect()
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        new_content.select(*cols).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    nothing = ", ".join(f"CAST(NULL AS {kind})" for c, kind in target.dtypes if c != partition_col)
    for (value,) in emptied:
        literal = "NULL" if value is None else f"'{value}'"
        spark.sql(f"INSERT OVERWRITE {table} PARTITION ({partition_col} = {literal}) SELECT {nothing} FROM range(0)")
        name = "'__HIVE_DEFAULT_PARTITION__'" if value is None else literal
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_col} = {name})")
    remove_scratch(spark, staged)
    spark.catalog.refreshTable(table)
