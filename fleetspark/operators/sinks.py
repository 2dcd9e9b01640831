"""Writing keyed tables: rows to cells, appends and whole-table replacement.

A keyed table is a Parquet dataset of cells.  An upsert is an append of new
cell versions, resolved on read by :func:`fleetspark.operators.keyed.latest_cells`;
a replacement writes a complete new version that readers switch to.  No job
deletes or overwrites files: replays and reruns recognise committed output.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.functions.windows import as_utc
from fleetspark.operators.keyed import CELL_COLUMNS


def to_cells(df: DataFrame, key: Column | str, columns: Sequence[str],
             version_ts: datetime | str | Column, seq: int | Column = 0,
             family: str = "cf") -> DataFrame:
    """One cell per (row, named column), values as text; NULL values write no cell.

    A NULL key raises an error when the cells are computed; set such rows aside first.
    """
    key_col = F.coalesce(F.col(key) if isinstance(key, str) else key,
                         F.raise_error(F.lit("a keyed row needs a key")).cast("string"))
    version = version_ts if isinstance(version_ts, Column) else F.lit(as_utc(version_ts))
    seq_col = seq if isinstance(seq, Column) else F.lit(int(seq))
    wide = df.select(key_col.alias("row_key"),
                     version.cast("timestamp").alias("version_ts"),
                     seq_col.cast("bigint").alias("seq"),
                     *[F.col(c).cast("string").alias(c) for c in columns])
    cells = wide.unpivot(["row_key", "version_ts", "seq"], list(columns), "qualifier", "value")
    return (cells.filter(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value",
                    "version_ts", "seq"))


def append_cells(cells: DataFrame, path: str) -> None:
    """Append cell versions to a keyed table (an upsert once read back)."""
    cells.select(*CELL_COLUMNS).write.mode("append").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _marker(path: str, load: str, under: str, attempt: str) -> str:
    return f"{path.rstrip('/')}/_commits/{load}.{under}.{attempt}"


def _lines(spark: SparkSession, texts) -> list[str]:
    """The texts of a JVM array, which cross in one call."""
    return spark.sparkContext._jvm.scala.Predef.genericWrapArray(texts).mkString("\n").splitlines()


def _names(spark: SparkSession, path: str) -> list[str]:
    """What lies in the folder ``path``."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return []
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(folder))
    return [p.rsplit("/", 1)[-1] for p in _lines(spark, paths)]


def committed_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The committed folder of each load of the table at ``path``, in the order in which the writes began.

    An attempt counts from the moment its marker exists in ``_commits``; what a
    crash left behind has none.  Of two attempts that both got through, the
    first counts.
    """
    markers = sorted((name.split(".") for name in _names(spark, f"{path.rstrip('/')}/_commits")),
                     key=lambda marker: marker[-1])
    parts: dict[str, str] = {}
    for load, under, attempt in markers:
        parts.setdefault(load, f"{path.rstrip('/')}/{under}/attempt={attempt}")
    return parts


def _committed_part(spark: SparkSession, path: str, load_id: str, under: str) -> str | None:
    """The committed folder of one load, found among its own attempts, however many loads there are."""
    for name in sorted(_names(spark, f"{path.rstrip('/')}/{under}")):
        fs, marker = _fs(spark, _marker(path, load_id, under, name.removeprefix("attempt=")))
        if fs.exists(marker):
            return f"{path.rstrip('/')}/{under}/{name}"
    return None


def write_part(df: DataFrame, path: str, load_id: str, under: str | None = None,
               partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the load ``load_id`` of the table at ``path``, once; return its folder.

    Every attempt has a folder of its own (below ``under``, by default
    ``load=<id>``; a retry passes the same) and is committed by an empty marker
    file.  A retry of a committed load writes nothing; one of a failed load
    starts afresh.  No file is deleted.  Ids are made of letters, digits, ``-``
    and ``_``.
    """
    spark = df.sparkSession
    under = under or f"load={load_id}"
    if done := _committed_part(spark, path, load_id, under):
        return done
    attempt = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/{under}/attempt={attempt}")
    fs, marker = _fs(spark, _marker(path, load_id, under, attempt))
    fs.mkdirs(marker.getParent())
    fs.createNewFile(marker)
    return _committed_part(spark, path, load_id, under)


def read_parts(spark: SparkSession, path: str, schema: str | StructType,
               without: str | None = None) -> DataFrame:
    """All committed loads of the table at ``path``, or all but the load ``without``; empty before the first."""
    folders = [folder for load, folder in committed_parts(spark, path).items() if load != without]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop("load", "attempt")


def partition_values(stored: DataFrame, column: str) -> set[str]:
    """The values in the names of the ``column=value`` folders that hold ``stored``; no row is read."""
    files = _lines(stored.sparkSession, stored._jdf.inputFiles())
    return {file.rpartition(f"/{column}=")[2].partition("/")[0] for file in files if f"/{column}=" in file}


def replace_table(df: DataFrame, path: str, cluster_by_key: bool = False,
                  partitions: int | None = None) -> str:
    """Write ``df`` as a new complete version of the table at ``path``; return its folder.

    Readers take the committed version whose writing began last
    (:func:`read_current`), so a slow older run never replaces a newer one; they
    switch to the new content at once and never see a half-written table.
    Earlier versions stay until a retention job removes them; reading ``path``
    itself would mix them.

    With ``cluster_by_key`` the rows are range-partitioned and sorted on
    ``row_key`` first, so each file and row group covers a narrow key range;
    Parquet's min/max statistics then let key lookups and prefix scans (whose
    filters reach the scan) skip most of the table.
    """
    if cluster_by_key:
        ranged = df.repartitionByRange(partitions, "row_key") if partitions else \
            df.repartitionByRange("row_key")
        df = ranged.sortWithinPartitions("row_key", "family", "qualifier")
    return write_part(df, path, uuid.uuid4().hex)


def current_version(spark: SparkSession, path: str) -> str:
    """The committed version of a replaced table whose writing began last."""
    versions = list(committed_parts(spark, path).values())
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    return versions[-1]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The cells of a replaced table in its :func:`current_version`."""
    return read_cells(spark, current_version(spark, path))


def read_cells(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a keyed table stored across one or more cell datasets."""
    return spark.read.parquet(*paths).select(*CELL_COLUMNS)


def set_aside(rows: DataFrame, folder: str, load_id: str | None = None) -> None:
    """Keep rows that a load cannot use, as the part ``load_id`` of the table in ``folder``.

    Loads with different ids keep their rows side by side, whatever their load
    times; a retry passes the id again and adds nothing.  Without an id every
    call is a load of its own.
    """
    write_part(rows, folder, load_id or uuid.uuid4().hex)
