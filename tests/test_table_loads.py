"""CSV files as a source, and loads of which some tables or rows fail."""

from __future__ import annotations

import csv
import random
from collections import Counter

import pytest

from credence.plans.table_loads import load_csv_folder, load_tables
from credence.sources.csv_files import read_csv_source
from credence.sources.schemas import TABLE_SCHEMAS
from credence.sources.store import SnapshotStore
from credence.sources.tables import LOAD_ORDER
from tests.conftest import data_root

TEXTS = ["plain", " padded ", "a,b", 'says "no"', "two\nlines", "x\n\ny\r\nz", "", None, '"', "\n\n\n" + "é" * 90, "tab\t", "\\"]


def quoted(value: str | None) -> str:
    return "" if value is None else '"' + value.replace('"', '""') + '"'


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "40", "spark.sql.files.openCostInBytes": "1"}
    yield lambda size: [spark.conf.set(k, size if "max" in k else v) for k, v in settings.items()]
    for k in settings:
        spark.conf.unset(k)


@pytest.mark.parametrize("size", ["40", "333", "100000000"])
def test_csv_values_survive_splits_at_any_place(spark, tmp_path, small_splits, size):
    rng = random.Random(size)
    rows = [(str(i), rng.choice(TEXTS), rng.choice(["v", None])) for i in range(200)]
    for part in range(2):
        lines = [",".join(map(quoted, r)) for r in rows[part * 100 : part * 100 + 100]]
        (tmp_path / f"part-{part}.csv").write_bytes(("Id, Text ,v\n" + "\n".join(lines) + "\n" * part).encode())
    small_splits(size)
    found = read_csv_source(spark, str(tmp_path))
    assert found.columns == ["Id", " Text ", "v"]
    assert sorted(map(tuple, found.collect()), key=lambda r: int(r[0])) == rows


def test_csv_with_windows_line_ends_and_short_lines(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b'a,b\r\n1,"x"\r\n\r\n2\r\n3,y,more\r\n')
    assert sorted(map(tuple, read_csv_source(spark, str(tmp_path / "t.csv")).collect())) == [("1", "x"), ("2", None), ("3", "y")]


def write_tables(folder, tables: dict[str, list[tuple]]) -> None:
    """One CSV file per table with all declared columns; tables that are not given have a header only."""
    for name in LOAD_ORDER:
        with open(folder / f"{name}.csv", "w", newline="") as out:
            csv.writer(out).writerows([[c.upper() for c in TABLE_SCHEMAS[name].columns], *tables.get(name, [])])


def test_rows_kept_back_and_failed_tables(spark, tmp_path):
    # Credits made up for the test: an exact repeat, a key with two amounts, a missing seller, an amount and a date that do not parse.
    fine = [(1, 7, "10.50", "2025-01-02", "", "paid", "USD"), (2, 7, "20", "", "", "", "")]
    bad = [(4, "", "1", "", "", "new", ""), (5, 8, "1,250.00", "", "", "new", ""), (6, 8, "1", "2025-02-30", "", "new", "")]
    credits = [*fine, fine[0], (3, 9, "1", "", "", "", ""), (3, 9, "2", "", "", "", ""), *bad]
    write_tables(tmp_path, {"credits": credits, "sellers": [(7, "A, B", "GCC", "2024-01-01", *[""] * 6)]})
    (tmp_path / "leads.csv").write_text("created_at,status\n2025-01-01,new\n")
    (tmp_path / "credit_chat.csv").unlink()
    target = str(tmp_path / "store")

    report = {r.table_name: r for r in load_csv_folder(spark, str(tmp_path), target).collect()}
    assert report["credits"][1:] == (8, 3, 2, 2, 0, 0, None)
    assert report["sellers"][1:] == (1, 0, 0, 1, 0, 0, None)
    assert "seller_id" in report["leads"].error and report["leads"][1:7] == (None,) * 6
    assert report["credit_chat"].error and [n for n, r in report.items() if r.error] == ["leads", "credit_chat"]

    [quarantined] = (tmp_path / "store/credits").glob("load-*/quarantined")
    found = {r.credit_id: (r.amount, r.issue_date, r.reasons) for r in spark.read.parquet(str(quarantined)).collect()}
    assert found == {"4": ("1", None, ["missing_seller_id"]), "5": ("1,250.00", None, ["bad_amount"]), "6": ("1", "2025-02-30", ["bad_issue_date"])}
    [rejected] = (tmp_path / "store/credits").glob("load-*/rejected")
    assert Counter(r.credit_id for r in spark.read.parquet(str(rejected)).collect()) == {3: 2}

    write_tables(tmp_path, {"credits": [fine[0], (2, 7, "21", "", "", "", ""), (9, 7, "1", "", "", "", "")]})
    report = {r.table_name: r for r in load_csv_folder(spark, str(tmp_path), target).collect()}
    assert report["credits"][1:] == (3, 0, 0, 1, 1, 1, None)
    assert {r.credit_id: str(r.amount) for r in SnapshotStore(spark, target).read("credits").collect()} == {1: "10.50", 2: "21.00", 9: "1.00"}
    assert SnapshotStore(spark, target).read("sellers").count() == 1


def test_loads_keep_what_the_source_lacks_or_contradicts(spark, tmp_path):
    def credit(key: int, amount: str, issued: str = "", due: str = "") -> tuple:
        return (key, 7, amount, issued, due, "", "")

    def load(*credits: tuple) -> tuple:
        write_tables(tmp_path, {"credits": list(credits)})
        return load_csv_folder(spark, str(tmp_path), target).where("table_name = 'credits'").first()[1:]

    target = str(tmp_path / "store")
    assert load(*[credit(i, "1", issued="2025-01-02") for i in range(1, 7)]) == (6, 0, 0, 6, 0, 0, None)
    # Key 1 comes twice alike, key 2 with two amounts, and the date of key 3 moves to the next column.
    changes = [credit(1, "5"), credit(1, "5"), credit(2, "5"), credit(2, "6"), credit(3, "1", due="2025-01-02")]
    assert load(*changes) == (5, 0, 2, 0, 2, 0, None)
    assert load(*[credit(i, "9") for i in range(1, 6)], credit(7, "8"), credit(7, "9")) == (7, 0, 2, 0, 5, 0, None)
    assert load(*changes[:4]) == (4, 0, 2, 0, 1, 0, None)
    stored = {r.credit_id: (int(r.amount), r.issue_date is None) for r in SnapshotStore(spark, target).read("credits").collect()}
    assert stored == {1: (5, True), 2: (9, True), 3: (9, True), 4: (9, True), 5: (9, True), 6: (1, False)}


def test_rows_are_written_once_and_only_their_keys_beside_the_table(spark, tmp_path):
    # Messages made up for the test: random digits, which do not compress well.
    rng = random.Random(1)
    chat = [(i, 1, "seller", "2025-01-01 00:00:00", str(rng.getrandbits(8000))) for i in range(200)]
    for messages in (chat[:100], chat):
        write_tables(tmp_path, {"credit_chat": messages})
        load_csv_folder(spark, str(tmp_path), str(tmp_path / "store"))
    keys, table = (sum(p.stat().st_size for p in (tmp_path / "store/credit_chat").glob(f"{part}/**/*.parquet")) for part in ("load-*/keys", "snapshot-*"))
    assert 0 < keys < table / 5


def test_every_row_read_is_stored_or_kept_with_its_reason(spark, tmp_path):
    folder, target = str(data_root() / "odd"), str(tmp_path / "store")
    report = load_tables(spark, folder, target).collect()
    assert all(r.error is None for r in report)
    for r in report:
        source = spark.read.parquet(f"{folder}/{r.table_name}.parquet").select(TABLE_SCHEMAS[r.table_name].columns)
        base = tmp_path / "store" / r.table_name
        parts = [SnapshotStore(spark, target).read(r.table_name)]
        for part, count in (("quarantined", r.quarantined), ("rejected", r.rejected)):
            paths = list(base.glob(f"load-*/{part}"))
            assert bool(paths) == bool(count)
            parts += [spark.read.parquet(str(p)) for p in paths]
            assert not paths or parts[-1].count() == count
        kept = parts[0].select(source.columns)
        for part in parts[1:]:
            kept = kept.unionByName(part.select(source.columns))
        assert source.subtract(kept).count() == 0
        assert kept.exceptAll(source).count() == 0
