"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale-factor folders comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

TABLES = (
    "senior_account_managers", "account_managers", "sellers", "credits", "leads", "invoices", "invoice_items",
    "wallet_transactions", "credit_histories", "credit_chat", "exchange_rates", "credit_updates", "wallet_requests",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from credence.session import build_session

    session = build_session(master="local[*]", shuffle_partitions=8, app_name="credence-tests")
    yield session
    session.stop()


def duckdb_for(folder: Path):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = folder / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
