"""Reading the stored tables of a data folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Reads are
lazy: column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# The ten tables of the seller-financing store by dependency level: every
# table's parents sit in an earlier level, tables of one level are independent.
LOAD_LEVELS = (
    ("senior_account_managers",),
    ("account_managers",),
    ("sellers",),
    ("credits", "leads", "invoices", "wallet_transactions"),
    ("invoice_items", "credit_histories", "credit_chat"),
)
LOAD_ORDER = tuple(name for level in LOAD_LEVELS for name in level)

# Tables without which a validation run cannot start.
REQUIRED_TABLES = ("sellers", "credits", "leads", "invoices")


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` of ``folder`` is stored."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    return spark.read.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether table ``name`` exists in ``folder`` (any file system Spark can read)."""
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Dataset(Mapping):
    """Name-to-DataFrame view of a data folder; absent tables are missing keys.

    Tables are read on first access and kept as lazy plans.
    """

    def __init__(self, spark: SparkSession, folder: str, names: Iterable[str] | None = None):
        self.spark = spark
        self.folder = folder
        self._names = tuple(names) if names is not None else LOAD_ORDER + ("exchange_rates", "credit_updates")
        self._cache: dict[str, DataFrame] = {}
        self._present: dict[str, bool] = {}

    def _exists(self, name: str) -> bool:
        if name not in self._present:
            self._present[name] = table_exists(self.spark, self.folder, name)
        return self._present[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._cache:
            return self._cache[name]
        if not self._exists(name):
            raise KeyError(name)
        df = read_table(self.spark, self.folder, name)
        self._cache[name] = df
        return df

    def __iter__(self):
        return (n for n in self._names if self._exists(n))

    def prefetch(self, names: Iterable[str] | None = None, parallelism: int = 8) -> "Dataset":
        """Resolve several tables at once (listing and footer reads run concurrently)."""
        from concurrent.futures import ThreadPoolExecutor

        wanted = [n for n in (names if names is not None else self._names) if n not in self._cache]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda n: self.get(n), wanted))
        return self

    def __len__(self) -> int:
        return sum(1 for _ in self)


def non_empty_tables(tables: Mapping[str, DataFrame], names: Iterable[str]) -> set[str]:
    """The names among ``names`` whose table is present and holds a row, found in one job."""
    from pyspark.sql import functions as F

    present = [n for n in names if n in tables]
    probe = None
    for n in present:
        part = tables[n].limit(1).select(F.lit(n).alias("name"))
        probe = part if probe is None else probe.unionByName(part)
    return {r.name for r in probe.collect()} if probe is not None else set()


def require_tables(
    tables: Mapping[str, DataFrame], names: Iterable[str] = REQUIRED_TABLES, also_check: Iterable[str] = ()
) -> set[str]:
    """Fail when a required table is missing or empty; returns the non-empty tables among both lists."""
    names = list(names)
    for name in names:
        if name not in tables:
            raise ValueError(f"required table {name} is missing")
    filled = non_empty_tables(tables, names + [n for n in also_check if n not in names])
    for name in names:
        if name not in filled:
            raise ValueError(f"required table {name} is empty")
    return filled


def optional_table(tables: Mapping[str, DataFrame], name: str) -> DataFrame | None:
    """The table, or None when it is missing or holds no rows (its rules are skipped)."""
    if name not in tables:
        return None
    df = tables[name]
    if df.isEmpty():
        return None
    return df


def export_table(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write ``df`` for people and other tools: CSV with a header, or JSON lines."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unsupported export format {fmt}")
    return path
