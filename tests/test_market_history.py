"""The stored daily history of the markets, after loads that change its facts."""

import datetime as dt
from decimal import Decimal

from credence.operators.market_history import COLUMNS, HISTORY, market_daily_history, refresh_market_history
from credence.sources.store import SnapshotStore

MONEY = "amount decimal(18,2), currency string"
day = lambda n: dt.date(2025, 3, n)
at = lambda n: dt.datetime(2025, 3, n, 23, 59)


def tables(spark, credits, rates):
    frame = spark.createDataFrame
    return {
        "sellers": frame([(1, " ksa"), (2, None)], "seller_id bigint, market string"),
        "credits": frame(credits, f"seller_id bigint, issue_date date, {MONEY}"),
        "leads": frame([(1, at(1), " Confirmed", Decimal(2), "EUR"), (1, at(2), "new", Decimal(9), None), (2, at(4), "confirmed", None, None)], f"seller_id bigint, created_at timestamp_ntz, status string, {MONEY}"),
        "invoices": frame([(1, day(3), Decimal(10), Decimal(1), " eur")], "seller_id bigint, period_start date, sales_amount decimal(18,2), fees decimal(18,2), currency string"),
        "wallet_transactions": frame([(7, at(4), Decimal(-3), None), (7, None, Decimal(8), None)], f"seller_id bigint, created_at timestamp_ntz, {MONEY}"),
        "exchange_rates": frame(rates, "from_currency string, to_currency string, rate decimal(12,6), effective_date date"),
    }


CREDITS = [(1, day(1), Decimal(5), "EUR"), (1, day(3), Decimal(5), "EUR"), (None, day(4), Decimal(1), "XXX"), (1, None, Decimal(1), None)]
RATES = [("EUR", "USD", Decimal(2), day(2)), ("EUR", "SAR", Decimal(9), day(1))]
ROWS = lambda df: sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=str)


def test_money_at_the_rate_of_its_day(spark):
    found = ROWS(market_daily_history(tables(spark, CREDITS, RATES)))
    assert found == sorted([
        ("KSA", day(1), 1, 5, 1, 1, 2, 0, 0, 0, 0, 0), ("KSA", day(2), 0, 0, 1, 0, 0, 0, 0, 0, 0, 0), ("KSA", day(3), 1, 10, 0, 0, 0, 1, 20, 2, 0, 0),
        (None, day(4), 1, 1, 1, 1, 0, 0, 0, 0, 1, -3),
    ], key=lambda r: str(tuple(Decimal(f"{x}.00000000") if i in (3, 6, 8, 9, 11) else x for i, x in enumerate(r))))


def test_refresh_equals_a_rebuild(spark, tmp_path):
    before = tables(spark, CREDITS, RATES)
    store = SnapshotStore(spark, str(tmp_path))
    assert ROWS(refresh_market_history(store, before)) == ROWS(market_daily_history(before))

    # One credit moves to another day, which leaves its old day empty, and one is new.
    moved = [(None, day(9), Decimal(1), None), (1, day(2), Decimal(4), "EUR")]
    after = tables(spark, [*CREDITS[:1], CREDITS[3], *moved], RATES)
    changed = {"credits": spark.createDataFrame([*CREDITS[1:3], *moved], before["credits"].schema)}
    refreshed = ROWS(refresh_market_history(store, after, changed))
    assert refreshed == ROWS(market_daily_history(after)) and refreshed != ROWS(market_daily_history(before))

    # A new rate changes no day before it.
    rate = ("EUR", "USD", Decimal(3), day(3))
    priced = after | {"exchange_rates": tables(spark, CREDITS, [*RATES, rate])["exchange_rates"]}
    found = ROWS(refresh_market_history(store, priced, {"exchange_rates": priced["exchange_rates"].where("rate = 3")}))
    assert found == ROWS(market_daily_history(priced))
    assert [r for r in found if r[1] < day(3)] == [r for r in refreshed if r[1] < day(3)]

    last = store.current(HISTORY)
    assert ROWS(refresh_market_history(store, priced, {})) == found and store.current(HISTORY) == last
