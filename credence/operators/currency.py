"""Exchange rates and multi-currency reporting.

The rate table is a small effective-dated dimension (one row per pair and
month).  Every conversion uses the latest rate of a pair at ``as_of``; that
frame has at most one row per currency pair, and it is broadcast only after a
row-count check.  Facts are summed per (key, currency) before meeting the
rates, so the multiplication runs on the pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import (
    ACTIVE_STATUSES,
    BASE_CURRENCY,
    CURRENCIES,
    DEFAULT_AS_OF,
    date_literal,
    empty_to_null,
    norm_currency,
    norm_lower,
    round_half_up_money,
    ts_literal,
)
from credence.functions.joins import broadcast_if_bounded

# A rate frame larger than this is joined by shuffle rather than broadcast.
RATE_BROADCAST_MAX_ROWS = 100_000
CONVERTED = "decimal(38,8)"


def latest_rates(rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per (from_currency, to_currency): the rate with the greatest effective_date <= as_of."""
    effective = rates.where(F.col("effective_date") <= date_literal(as_of))
    best = effective.groupBy("from_currency", "to_currency").agg(
        F.max(F.struct(F.col("effective_date").alias("d"), F.col("rate").alias("r"))).alias("_m")
    )
    return best.select("from_currency", "to_currency", F.col("_m.r").alias("rate"), F.col("_m.d").alias("effective_date"))


def rate_history(rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every rate effective by as_of, with its pair's latest effective date."""
    effective = rates.where(F.col("effective_date") <= date_literal(as_of))
    # A partial aggregate per pair joined back (NULL-safe on the pair), rather than a window
    # that would hold all of one pair's rows in one task.
    latest = effective.groupBy("from_currency", "to_currency").agg(F.max("effective_date").alias("latest_date"))
    pair = ["from_currency", "to_currency"]
    joined = effective.alias("r").join(
        latest.alias("l"), [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in pair], "left"
    )
    return joined.select(
        "r.rate_id", "r.from_currency", "r.to_currency", "r.rate", "r.effective_date", "l.latest_date"
    )


def rate_round_trip(rates: DataFrame, on_date="2025-06-01") -> DataFrame:
    """Forward x reverse rate for each ordered pair quoted both ways on ``on_date`` (4 dp, half up)."""
    day = rates.where(F.col("effective_date") == date_literal(on_date))
    fwd = day.select(F.col("from_currency").alias("a"), F.col("to_currency").alias("b"), F.col("rate").alias("forward_rate"))
    rev = day.select(F.col("to_currency").alias("a"), F.col("from_currency").alias("b"), F.col("rate").alias("reverse_rate"))
    pairs = fwd.join(rev, ["a", "b"]).where(F.col("a") != F.col("b"))
    return pairs.select(
        F.col("a").alias("from_currency"),
        F.col("b").alias("to_currency"),
        "forward_rate",
        "reverse_rate",
        F.round(F.col("forward_rate") * F.col("reverse_rate"), 4).cast("decimal(10,4)").alias("round_trip"),
    )


def _rates_for_join(rates: DataFrame, as_of) -> DataFrame:
    latest = latest_rates(rates, as_of).select(
        F.col("from_currency").alias("_from"), F.col("to_currency").alias("_to"), F.col("rate").alias("_rate")
    )
    return broadcast_if_bounded(latest, RATE_BROADCAST_MAX_ROWS)


def with_base_rate(df: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF, currency: str = "currency") -> DataFrame:
    """``df`` with ``base_rate``: the latest rate from each row's currency to the base currency, 1 when there is none."""
    to_base = _rates_for_join(rates, as_of).where(F.col("_to") == BASE_CURRENCY).select("_from", "_rate")
    joined = df.join(to_base, norm_currency(currency) == F.col("_from"), "left")
    return joined.select(*df.columns, F.coalesce("_rate", F.lit(1)).cast("decimal(12,6)").alias("base_rate"))


def converted_credit_amounts(credits: DataFrame, sellers: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each credit of a known seller in every currency its own converts to (2 dp, halves up)."""
    c = credits.select("credit_id", "seller_id", "amount", norm_currency("currency").alias("currency"))
    c = c.join(sellers.select("seller_id", "preferred_currency"), "seller_id")
    r = _rates_for_join(rates, as_of)
    j = c.join(r, c["currency"] == r["_from"])
    return j.select(
        "credit_id",
        "seller_id",
        "preferred_currency",
        "currency",
        F.col("_to").alias("target_currency"),
        F.when(F.col("amount").isNotNull(), round_half_up_money(F.col("amount") * F.col("_rate"), 2)).alias("converted_amount"),
    )


def _sums_by_currency(df: DataFrame, keys: Sequence[str], amount: str, currency: str) -> DataFrame:
    """Sum of non-NULL ``amount`` and row count per keys and normalised currency."""
    return (
        df.where(F.col(amount).isNotNull())
        .groupBy(*keys, norm_currency(currency).alias("currency"))
        .agg(F.sum(amount).cast("decimal(25,2)").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )


def _convert(sums: DataFrame, r: DataFrame, target) -> DataFrame:
    """Attach the rate from ``currency`` to ``target`` (a column), 1 when missing, and the converted sum."""
    j = sums.join(r, (sums["currency"] == r["_from"]) & (target == r["_to"]), "left")
    return j.withColumn("_fallback", F.col("_rate").isNull()).withColumn(
        "_conv", F.col("_sum") * F.coalesce(F.col("_rate"), F.lit(1).cast("decimal(12,6)"))
    )


def total_in_base(
    df: DataFrame, rates: DataFrame, amount: str = "amount", currency: str = "currency",
    base: str = BASE_CURRENCY, as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Grand total of ``amount`` converted to ``base`` at the latest rates (a missing rate counts as 1).

    One row: total (exact), rows counted (non-NULL amounts) and rows that fell back to rate 1.
    """
    sums = _sums_by_currency(df, [], amount, currency)
    conv = _convert(sums, _rates_for_join(rates, as_of), F.lit(base))
    return conv.agg(
        F.coalesce(F.sum("_conv"), F.lit(0)).cast(CONVERTED).alias("total"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_fallback"), F.col("_n")).otherwise(0)), F.lit(0)).cast("long").alias("fallback_rows"),
    )


def totals_by_currency(
    df: DataFrame, rates: DataFrame, amount: str = "amount", currency: str = "currency",
    base: str = BASE_CURRENCY, as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Per (normalised) currency of ``df``: total in that currency and in ``base`` (missing rates as 1)."""
    all_currencies = df.select(norm_currency(currency).alias("currency")).distinct()
    sums = _sums_by_currency(df, [], amount, currency)
    conv = _convert(sums, _rates_for_join(rates, as_of), F.lit(base))
    return all_currencies.join(conv.select("currency", "_sum", "_conv"), "currency", "left").select(
        "currency",
        F.col("_sum").cast("decimal(28,2)").alias("total_in_currency"),
        F.col("_conv").cast(CONVERTED).alias("total_in_base"),
    )


def total_credits_in_usd(credits: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Grand total of credit amounts in US dollars at the latest rates; a missing rate counts as 1."""
    return total_in_base(credits, rates, as_of=as_of).select(
        F.col("total").alias("total_usd"), F.col("rows").alias("credit_rows"), "fallback_rows"
    )


def credit_totals_by_currency(credits: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per credit currency: total in that currency and in US dollars."""
    return totals_by_currency(credits, rates, as_of=as_of).withColumnRenamed("total_in_base", "total_in_usd")


def seller_totals_in_preferred_currency(credits: DataFrame, sellers: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per seller with credits: total credit in the seller's preferred currency (missing rates as 1)."""
    conv = _seller_conversions(credits, sellers, rates, as_of)
    return conv.groupBy("seller_id", "preferred_currency").agg(F.sum("_conv").cast(CONVERTED).alias("total_in_preferred"))


def _seller_conversions(credits: DataFrame, sellers: DataFrame, rates: DataFrame, as_of) -> DataFrame:
    """Per (seller with credits, credit currency): amount sum converted to the preferred currency."""
    r = _rates_for_join(rates, as_of)
    s = sellers.select("seller_id", norm_currency("preferred_currency").alias("preferred_currency"))
    # NULL amounts stay in the grouping so a seller whose amounts are all NULL keeps a (NULL) total.
    sums = (
        credits.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", norm_currency("currency").alias("currency"))
        .agg(F.sum("amount").cast("decimal(25,2)").alias("_sum"), F.count("amount").alias("_n"))
    )
    return _convert(sums.join(s, "seller_id"), r, F.col("preferred_currency"))


def seller_health_fx(
    sellers: DataFrame, credits: DataFrame, leads: DataFrame, wallet: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Seller health with credits converted to the preferred currency and a US-dollar total.

    Utilization uses the converted total; reliability is paid credits over
    all credits of the seller.
    """
    from credence.operators.analytics import (
        credit_stats_by_seller,
        health_score,
        lead_stats_by_seller,
        risk_level,
        wallet_stats_by_seller,
    )
    from credence.functions.columns import safe_div

    r = _rates_for_join(rates, as_of)
    pref_conv = _seller_conversions(credits, sellers, rates, as_of).groupBy("seller_id").agg(
        F.sum("_conv").cast(CONVERTED).alias("total_issued")
    )
    usd_sums = _sums_by_currency(credits.where(F.col("seller_id").isNotNull()), ["seller_id"], "amount", "currency")
    usd_conv = _convert(usd_sums, r, F.lit(BASE_CURRENCY)).groupBy("seller_id").agg(
        F.sum("_conv").cast(CONVERTED).alias("total_issued_usd")
    )
    cstats = credit_stats_by_seller(credits).select("seller_id", "n_credits", "paid")
    lstats = lead_stats_by_seller(leads).select("seller_id", "n_leads", "confirmed")
    wstats = wallet_stats_by_seller(wallet).select("seller_id", "wallet_avg")
    base = (
        sellers.select("seller_id", "credit_limit", norm_currency("preferred_currency").alias("preferred_currency"))
        .join(cstats, "seller_id", "left")
        .join(pref_conv, "seller_id", "left")
        .join(usd_conv, "seller_id", "left")
        .join(lstats, "seller_id", "left")
        .join(wstats, "seller_id", "left")
    )
    has_credits = F.coalesce(F.col("n_credits"), F.lit(0)) > 0
    u = F.when(has_credits & (F.col("credit_limit") > 0), safe_div("total_issued", "credit_limit"))
    rel = F.when(has_credits, safe_div("paid", "n_credits"))
    c = safe_div("confirmed", "n_leads")
    w = F.col("wallet_avg").cast("double")
    m = base.select(
        "seller_id", "preferred_currency", u.alias("u"), rel.alias("r"), c.alias("c"), w.alias("w"),
        F.when(has_credits, F.col("total_issued")).alias("total_issued"),
        F.when(has_credits, F.col("total_issued_usd")).alias("total_issued_usd"),
    )
    return m.select(
        "seller_id",
        "preferred_currency",
        health_score(F.col("u"), F.col("r"), F.col("c"), F.col("w")).alias("health_score"),
        F.col("u").alias("utilization"),
        F.coalesce(F.col("r"), F.lit(0.0)).alias("reliability"),
        F.coalesce(F.col("c"), F.lit(0.0)).alias("conversion"),
        F.col("total_issued").cast(CONVERTED),
        F.col("total_issued_usd").cast(CONVERTED),
        F.when(F.col("w") > 0, "improving").otherwise("declining").alias("trend"),
        risk_level(F.col("u"), F.col("r")).alias("risk_level"),
    )


def currency_dashboard(
    credits: DataFrame, invoices: DataFrame, sellers: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Company dashboard in long form (metric, currency, value)."""
    r = _rates_for_join(rates, as_of)
    csums = _sums_by_currency(credits, [], "amount", "currency")
    ssums = _sums_by_currency(invoices, [], "sales_amount", "currency")
    cconv = _convert(csums, r, F.lit(BASE_CURRENCY))
    sconv = _convert(ssums, r, F.lit(BASE_CURRENCY))
    null_cur = F.lit(None).cast("string")
    parts = [
        csums.select(F.lit("credits_issued").alias("metric"), "currency", F.col("_sum").cast(CONVERTED).alias("value")),
        cconv.agg(F.sum("_conv").cast(CONVERTED).alias("value")).select(F.lit("credits_issued_usd").alias("metric"), null_cur.alias("currency"), "value"),
        ssums.select(F.lit("sales").alias("metric"), "currency", F.col("_sum").cast(CONVERTED).alias("value")),
        sconv.agg(F.sum("_conv").cast(CONVERTED).alias("value")).select(F.lit("sales_usd").alias("metric"), null_cur.alias("currency"), "value"),
    ]
    active_ids = credits.where(norm_lower("status").isin(*ACTIVE_STATUSES)).select("seller_id")
    active = sellers.join(active_ids, "seller_id", "left_semi").agg(F.count(F.lit(1)).cast(CONVERTED).alias("value"))
    parts.append(active.select(F.lit("active_sellers").alias("metric"), null_cur.alias("currency"), "value"))
    per_pref = sellers.groupBy(norm_currency("preferred_currency").alias("currency")).agg(
        F.count(F.lit(1)).cast(CONVERTED).alias("value")
    )
    parts.append(per_pref.select(F.lit("sellers").alias("metric"), "currency", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recent_currency_mix(credits: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Credits issued in the ``days`` days up to as_of, counted per currency."""
    end = date_literal(as_of)
    recent = credits.where((F.col("issue_date") > F.date_sub(end, days)) & (F.col("issue_date") <= end))
    return recent.groupBy(norm_currency("currency").alias("currency")).agg(F.count(F.lit(1)).alias("credit_count"))


def missing_rate_pairs(credits: DataFrame, sellers: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Currency pairs reports need without a latest rate, with the number of credits using each."""
    c = credits.select("credit_id", "seller_id", norm_currency("currency").alias("cur"))
    s = sellers.select("seller_id", norm_currency("preferred_currency").alias("pref"))
    j = c.join(s, "seller_id", "left").withColumn("_known", F.col("pref").isNotNull())
    # A credit's pairs: to USD always, to the preferred currency when its seller is known; once per pair.
    pairs = F.when(
        F.col("_known") & (F.col("pref") != F.lit(BASE_CURRENCY)),
        F.array(F.lit(BASE_CURRENCY), F.col("pref")),
    ).otherwise(F.array(F.lit(BASE_CURRENCY)))
    used = j.select(F.col("cur").alias("from_currency"), F.explode(pairs).alias("to_currency"))
    counts = used.groupBy("from_currency", "to_currency").agg(F.count(F.lit(1)).alias("credit_rows"))
    have = latest_rates(rates, as_of).select("from_currency", "to_currency")
    return counts.join(have, ["from_currency", "to_currency"], "left_anti")


def lookup_records(df: DataFrame, key: str, ids, currency_col: str | None = "currency") -> DataFrame:
    """Rows of ``df`` whose ``key`` equals a requested id exactly, their currency filled.

    ``ids`` is a list (pushed into the scan as an IN filter) or a one-column
    DataFrame of ids (a semi join, for long id lists).  Repeated ids give one
    row; unknown ids give none.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias(key)).distinct()
        rows = df.join(wanted, key, "left_semi")
    else:
        rows = df.where(F.col(key).isin(sorted(set(ids))))
    if currency_col is None or currency_col not in df.columns:
        return rows
    return rows.select(*[norm_currency(c).alias(c) if c == currency_col else F.col(c) for c in df.columns])


def lookup_invoices(invoices: DataFrame, ids) -> DataFrame:
    """Invoices by id with their currency filled."""
    return lookup_records(invoices, "invoice_id", ids)


# --------------------------------------------------------------------------
# Rate loading and intake of new credits
# --------------------------------------------------------------------------

def validate_rates(batch: DataFrame) -> DataFrame:
    """Accepted rate rows: both currencies in the domain, rate > 0, required values present;
    one row per (pair, date), the smallest rate_id kept."""
    required = ["rate_id", "from_currency", "to_currency", "rate", "effective_date"]
    ok = F.col("from_currency").isin(*CURRENCIES) & F.col("to_currency").isin(*CURRENCIES) & (F.col("rate") > 0)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    accepted = batch.where(ok)
    first = accepted.groupBy("from_currency", "to_currency", "effective_date").agg(F.min("rate_id").alias("rate_id"))
    return accepted.join(first, ["from_currency", "to_currency", "effective_date", "rate_id"], "left_semi")


def exchange_rate_load(batch: DataFrame, store: DataFrame | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Validate a batch of dated rates and append it to ``store`` with fresh ids and a creation time.

    New ids continue after the store's largest id, in order of
    (effective_date, from_currency, to_currency).
    """
    accepted = validate_rates(batch)
    if store is not None:
        accepted = accepted.join(store.select("from_currency", "to_currency", "effective_date"),
                                 ["from_currency", "to_currency", "effective_date"], "left_anti")
    # Ids follow (effective_date, from_currency, to_currency): a date's offset is the number of
    # accepted rows on earlier dates (one row per date in that window), plus the row's place
    # among the at most sixteen pairs of its date.
    per_date = accepted.groupBy("effective_date").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_date.select(
        "effective_date",
        F.coalesce(F.sum("_n").over(Window.orderBy("effective_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    in_date = F.row_number().over(Window.partitionBy("effective_date").orderBy("from_currency", "to_currency"))
    numbered = accepted.join(offsets, "effective_date").withColumn("rate_id", F.col("_off") + in_date)
    if store is not None:
        base = store.agg(F.coalesce(F.max("rate_id"), F.lit(0)).alias("_base"))
        numbered = numbered.withColumn("rate_id", F.col("rate_id") + base.scalar())
    out = numbered.select(
        F.col("rate_id").cast("long"), "from_currency", "to_currency", "rate", "effective_date",
        ts_literal(as_of).alias("created_at"),
    )
    if store is not None:
        out = store.select(*out.columns).unionByName(out)
    return out


def parse_request_amount(c) -> "F.Column":
    """An amount written as an optional minus, digits and at most two decimals; NULL otherwise."""
    text = empty_to_null(c)
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$"), text.cast("decimal(18,2)"))


def judged_requests(requests: DataFrame, credits: DataFrame, sellers: DataFrame, mode: str = "default") -> DataFrame:
    """The new credit requests of the landing batch as typed rows, with the check that each fails, if any.

    A request is a batch line whose integer credit_id is not stored yet.  A
    missing currency takes the seller's preferred currency (``default``),
    is rejected (``strict``) or becomes USD (``legacy``).  The first failing
    check names the rejection: bad_request, unknown_seller,
    missing_currency, unknown_currency.  ``_chosen`` is the request's currency,
    ``_pref`` its seller's.
    """
    if mode not in ("default", "strict", "legacy"):
        raise ValueError(f"unknown intake mode {mode}")
    lines = requests.dropDuplicates(["source_file", "line_no"])
    cid_text = empty_to_null("credit_id")
    sid_text = empty_to_null("seller_id")
    parsed = lines.select(
        "source_file",
        "line_no",
        "arrived_at",
        F.when(cid_text.rlike(r"^-?[0-9]+$"), cid_text.try_cast("long")).alias("_cid"),
        F.when(sid_text.rlike(r"^-?[0-9]+$"), sid_text.try_cast("long")).alias("_sid"),
        parse_request_amount("amount").alias("_amount"),
        empty_to_null("due_date").alias("_due"),
        F.upper(empty_to_null("currency")).alias("_cur"),
    ).where(F.col("_cid").isNotNull())
    fresh = parsed.join(credits.select(F.col("credit_id").alias("_cid")), "_cid", "left_anti")
    s = sellers.select(F.col("seller_id").alias("_sid"), norm_currency("preferred_currency").alias("_pref"), F.lit(True).alias("_known"))
    j = fresh.join(s, "_sid", "left")
    missing = F.col("_cur").isNull()
    chosen = (
        F.when(~missing, F.col("_cur"))
        .when(F.lit(mode == "default"), F.col("_pref"))
        .when(F.lit(mode == "legacy"), F.lit(BASE_CURRENCY))
    )
    reason = (
        F.when(F.col("_sid").isNull() | F.col("_amount").isNull() | (F.col("_amount") <= 0), "bad_request")
        .when(F.col("_known").isNull(), "unknown_seller")
        .when(chosen.isNull(), "missing_currency")
        .when(~chosen.isin(*CURRENCIES), "unknown_currency")
    )
    return j.withColumn("reject_reason", reason).withColumn("_chosen", chosen)


def credit_intake(requests: DataFrame, credits: DataFrame, sellers: DataFrame, mode: str = "default") -> DataFrame:
    """Accept or reject each new credit request of the landing batch, as ``judged_requests`` finds."""
    j = judged_requests(requests, credits, sellers, mode)
    accepted = F.col("reject_reason").isNull()
    return j.select(
        "source_file",
        "line_no",
        accepted.alias("accepted"),
        "reject_reason",
        F.when(accepted, F.col("_chosen")).alias("currency"),
        F.when(accepted, F.col("_chosen") != F.col("_pref")).alias("currency_mismatch"),
        F.when(accepted, F.to_date("arrived_at")).alias("issue_date"),
        F.when(accepted, F.lit("new")).alias("status"),
    )


def in_preferred_currency(df: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``df`` with ``amount_in_preferred``: amount converted from currency to preferred_currency (a missing rate as 1)."""
    converted = _convert(df.withColumn("_sum", F.col("amount")), _rates_for_join(rates, as_of), F.col("preferred_currency"))
    return converted.select(*df.columns, F.col("_conv").cast(CONVERTED).alias("amount_in_preferred"))


def seller_open_exposure(credits: DataFrame, sellers: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per seller with open credit: approved and deposit credit in the preferred currency against the limit.

    Open amounts are summed per (seller, credit currency) first and converted
    at the latest rates (a missing rate counts as 1).  ``exposure`` is open
    credit over the credit limit (NULL unless the limit is positive) and
    ``over_limit`` tells whether it exceeds 1.
    """
    open_credits = credits.where(norm_lower("status").isin(*ACTIVE_STATUSES) & F.col("amount").isNotNull())
    conv = _seller_conversions(open_credits, sellers, rates, as_of)
    per_seller = conv.groupBy("seller_id", "preferred_currency").agg(
        F.sum("_n").cast("long").alias("open_credits"), F.sum("_conv").cast(CONVERTED).alias("open_credit")
    )
    out = per_seller.join(sellers.select("seller_id", "credit_limit"), "seller_id")
    exposure = F.when(F.col("credit_limit") > 0, F.col("open_credit").cast("double") / F.col("credit_limit").cast("double"))
    return out.select(
        "seller_id", "preferred_currency", "open_credits", "open_credit", "credit_limit",
        exposure.alias("exposure"), (exposure > 1).alias("over_limit"),
    )
