"""Loads of the ten tables into a store, from Parquet or CSV, each table for itself.

What a load finds is written beside the table before anything is published:

    <store>/<table>/load-<run>/source        the rows of a CSV source, typed and checked
    <store>/<table>/load-<run>/keys          every key, by kind: insert, update, skip, conflict, or keep if only the store has it
    <store>/<table>/load-<run>/quarantined   rows that cannot be loaded, as they came, with reasons
    <store>/<table>/load-<run>/rejected      rows whose key is carried by differing rows

The last step of a table is a new pointer to its rows. A table that fails at any step
keeps its old rows, and the other tables are loaded.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators.incremental import classify_keys, one_row_per_key
from credence.sources.conform import check_rows, normalize_header, resolve_columns
from credence.sources.csv_files import read_csv_source
from credence.sources.schemas import TABLE_SCHEMAS
from credence.sources.store import SnapshotStore
from credence.sources.tables import LOAD_LEVELS, LOAD_ORDER, read_table

log = logging.getLogger(__name__)

REPORT_DDL = (
    "table_name string, records bigint, quarantined bigint, inserted bigint, updated bigint, skipped bigint, "
    "rejected bigint, unknown_sellers bigint, error string, loaded_at_utc string"
)

KINDS = ("insert", "update", "skip", "conflict", "keep")


class TableLoad:
    """The load of one table in its steps. After a step has failed, ``error`` says why and no further step runs."""

    def __init__(self, store: SnapshotStore, name: str, run: str):
        self.store, self.name, self.schema = store, name, TABLE_SCHEMAS[name]
        self.folder = f"{store.root}/{name}/load-{run}"
        self.rows: DataFrame | None = None
        self.counts: dict[str, int | None] = {}
        self.kinds: dict[tuple[str, bool], int] = {}
        self.error: str | None = None

    def attempt(self, step: Callable[[], None]) -> None:
        if self.error is None:
            try:
                step()
            except Exception as failure:  # whatever stops one table must not stop the others
                self.error = f"{type(failure).__name__}: {failure}".splitlines()[0]
                log.error("%s is not loaded: %s", self.name, self.error)

    def read(self, source: Callable[[], DataFrame], land: bool) -> None:
        """Type and check the source; ``land`` stores the result, for sources that are costly to read again."""
        raw = source()
        columns = resolve_columns(normalize_header(raw), self.schema.aliases).columns
        missing = [c for c in self.schema.required if c not in columns]
        if missing:
            raise ValueError(f"missing required columns {', '.join(missing)}")
        self.rows = check_rows(raw, self.schema, blank_is_missing=False)
        if land:
            self.rows = self._stored(self.rows, "source")

    def classify(self, sellers: DataFrame | None) -> None:
        """Count the rows, warn of unknown sellers, and store what becomes of every key and of every row kept back."""
        fine = F.size("reasons") == 0
        counts = self.rows.agg(F.count("*").alias("records"), F.count_if(~fine).alias("quarantined")).first().asDict()
        if self.schema.seller_fk and sellers is not None:
            known = sellers.select("seller_id")
            counts["unknown_sellers"] = self.rows.where("seller_id is not null").select("seller_id").distinct().join(known, "seller_id", "left_anti").count()
            if counts["unknown_sellers"]:
                log.warning("%s: %d distinct seller ids are not in sellers", self.name, counts["unknown_sellers"])
        if counts["quarantined"]:
            self._stored(self.rows.where(~fine).select("source.*", "reasons"), "quarantined")

        stored = self.store.read(self.name) if self.store.current(self.name) else None
        keys = classify_keys(self.rows.where(fine), stored, self.schema)
        keys.write.partitionBy("kind", "repeated").parquet(f"{self.folder}/keys")
        if counts["records"] > counts["quarantined"]:
            found = self.store.spark.read.schema(keys.schema).parquet(f"{self.folder}/keys").groupBy("kind", "repeated").count().collect()
            self.kinds = {(r.kind, r.repeated): r["count"] for r in found}
        counts["rejected"] = 0
        if self._number("conflict"):
            rejected = self.rows.where(fine).join(self._keys("conflict"), list(self.schema.key), "left_semi")
            counts["rejected"] = self._stored(rejected.select(*self.schema.columns), "rejected").count()
        self.counts = counts | {"inserted": self._number("insert"), "updated": self._number("update"), "skipped": self._number("skip")}

    def publish(self) -> None:
        """Make the changed rows part of the table; a load without changes leaves it untouched.

        The source has the rows of all keys that are new, changed or alike, so only the others come from the store.
        """
        if not self._number("insert", "update"):
            return
        rows, key = self.rows.where(F.size("reasons") == 0).select(*self.schema.columns), list(self.schema.key)
        if any(repeated for _, repeated in self.kinds):
            conflicts = self._keys("conflict") if self._number("conflict") else None
            rows = one_row_per_key(rows, self._keys(*KINDS, repeated=(True,)), conflicts, self.schema)
        if self.store.current(self.name) and self._number("keep", "conflict"):
            stored, loaded, others = self.store.read(self.name), ("insert", "update", "skip"), ("keep", "conflict")
            few = self._number(*others) < self._number(*loaded)  # the fewer keys are the cheaper side of a join
            kept = stored.join(self._keys(*others), key, "left_semi") if few else stored.join(self._keys(*loaded), key, "left_anti")
            rows = rows.unionByName(kept.select(*self.schema.columns))
        self.store.write(self.name, rows)

    def report(self, loaded_at: str) -> tuple:
        columns = ("records", "quarantined", "inserted", "updated", "skipped", "rejected", "unknown_sellers")
        return (self.name, *(None if self.error else self.counts.get(c) for c in columns), self.error, loaded_at)

    def _number(self, *kinds: str) -> int:
        return sum(n for (kind, _), n in self.kinds.items() if kind in kinds)

    def _keys(self, *kinds: str, repeated: tuple[bool, ...] = (True, False)) -> DataFrame:
        """The keys of some kinds, read from their folders alone, so that Spark knows how few they are."""
        folders = [f"{self.folder}/keys/kind={k}/repeated={str(r).lower()}" for k, r in self.kinds if k in kinds and r in repeated]
        return self.store.spark.read.parquet(*folders).select(*self.schema.key)

    def _stored(self, df: DataFrame, part: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{part}")
        return self.store.spark.read.schema(df.schema).parquet(f"{self.folder}/{part}")


def load_tables(spark: SparkSession, folder: str, target: str, fmt: str = "parquet", parallelism: int = 8) -> DataFrame:
    """Bring the store at ``target`` up to date from ``<folder>/<table>.<fmt>``; ``fmt`` is parquet or csv.

    Rows lacking a required value or holding text that does not parse are quarantined, exact repeats
    are stored once, and a key carried by differing rows is rejected whole. Other keys are inserted, updated or skipped;
    stored rows whose key is not in the source stay. Tables are published parents first.

    Returns a row per table with its counts, or with the ``error`` of a table that could not be loaded;
    the same rows are written as JSON lines under ``<target>/_summary``.
    """
    store, run = SnapshotStore(spark, target), uuid.uuid4().hex[:12]
    loaded_at = dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
    loads = {name: TableLoad(store, name, run) for name in LOAD_ORDER}
    source = {"parquet": read_table, "csv": lambda spark, folder, name: read_csv_source(spark, f"{folder}/{name}.csv")}[fmt]

    with ThreadPoolExecutor(parallelism) as pool:
        def every(step: Callable[[TableLoad], None], names: Iterable[str] = LOAD_ORDER) -> None:
            list(pool.map(lambda name: loads[name].attempt(lambda: step(loads[name])), names))

        every(lambda load: store.create_if_absent(load.name, load.schema.struct))
        every(lambda load: load.read(lambda: source(spark, folder, load.name), land=fmt != "parquet"))
        sellers = loads["sellers"].rows if loads["sellers"].rows is not None else store.read("sellers")
        every(lambda load: load.classify(sellers))
        for level in LOAD_LEVELS:
            every(TableLoad.publish, level)

    report = spark.createDataFrame([loads[name].report(loaded_at) for name in LOAD_ORDER], REPORT_DDL)
    report.coalesce(1).write.json(f"{target}/_summary/run-{run}")
    return report


def load_csv_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Bring the store at ``target`` up to date from the CSV files of ``folder``, one per table, and say per table what was done."""
    report = load_tables(spark, folder, target, fmt="csv")
    return report.select("table_name", "records", "quarantined", "rejected", "inserted", "updated", "skipped", "error")
