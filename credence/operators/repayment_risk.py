"""Which credits will be repaid late: a model learned from past credits, on what was known when they were issued."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import ACTIVE_STATUSES, APPROVED_STATUSES, DEFAULT_AS_OF, date_literal, norm_lower
from credence.operators.currency import CONVERTED, with_base_rate
from credence.session import ensure_checkpoint_dir

# Days before the issue that count as a seller's recent business, and the term of a credit without due date.
RECENT_DAYS = 90
DEFAULT_TERM = 90
MONEY = ["granted", "repaid", "sales", "wallet"]
FEATURES = ["amount", "term", "owed", "limit_share", "seller_days", "recent_leads", "recent_sales", "recent_repaid", "balance", "cover"]


def seller_days(credits: DataFrame, leads: DataFrame, invoices: DataFrame, wallet: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What happened to each seller on each day, in US dollars: granted, repaid, sales, wallet, and the number of confirmed leads.

    A day has a row for each table and currency, with NULL for what the table does not tell.
    """
    granted = credits.where(norm_lower("status").isin(*APPROVED_STATUSES) & (F.col("amount") > 0))
    confirmed = leads.where(norm_lower("status") == "confirmed")
    daily = []
    for table, day, columns in (
        (granted, "issue_date", {"granted": "amount"}), (invoices, "period_end", {"repaid": "credits_due", "sales": "sales_amount"}), (wallet, "created_at", {"wallet": "amount"}),
    ):
        # Sums per currency first: the rates then meet few rows.
        sums = table.groupBy("seller_id", F.col(day).cast("date").alias("day"), "currency").agg(*[F.sum(c).cast("decimal(25,2)").alias(name) for name, c in columns.items()])
        daily.append(with_base_rate(sums, rates, as_of).select("seller_id", "day", *[(F.col(name) * F.col("base_rate")).alias(name) for name in columns]))
    daily.append(confirmed.groupBy("seller_id", F.col("created_at").cast("date").alias("day")).agg(F.count("*").alias("leads")))
    events = daily[0]
    for other in daily[1:]:
        events = events.unionByName(other, allowMissingColumns=True)
    return events.where("seller_id is not null and day is not null").select("seller_id", "day", *[F.col(c).cast(CONVERTED).alias(c) for c in MONEY], "leads")


def credit_outcomes(
    credits: DataFrame, sellers: DataFrame, leads: DataFrame, invoices: DataFrame, wallet: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Every granted credit with ``FEATURES`` from the days before its issue, and whether it was repaid ``late``.

    Repayments withheld on a seller's invoices settle its credits in order of issue. A credit is late if
    those up to its due date do not cover it and all credits before it; without due date or
    seller ``late`` is NULL. A credit without issue date is taken as issued on ``as_of``. Missing amounts count as 0.
    """
    granted = with_base_rate(credits.where(norm_lower("status").isin(*APPROVED_STATUSES)), rates, as_of).select(
        "credit_id", "seller_id", norm_lower("status").alias("status"), F.coalesce("issue_date", date_literal(as_of)).alias("issue_date"), "due_date",
        F.greatest(F.coalesce(F.col("amount"), F.lit(0)) * F.col("base_rate"), F.lit(0)).cast(CONVERTED).alias("amount"),
    )
    days = seller_days(credits, leads, invoices, wallet, rates, as_of)
    # The days that are asked about join the sellers' own: one window answers them all, and only the answers are joined.
    asked = granted.select("seller_id", F.explode(F.array("issue_date", "due_date")).alias("day")).where("seller_id is not null and day is not null").distinct()
    line = days.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    in_time = Window.partitionBy("seller_id").orderBy(F.unix_date("day"))

    def until(column: str, days_later: int) -> Column:
        return F.coalesce(F.sum(column).over(in_time.rangeBetween(Window.unboundedPreceding, days_later)), F.lit(0))

    # Running totals need one addition a row, a sum over the recent days alone would add them up anew for each day.
    recent = {c: [until(c, end) if c == "leads" else until(c, end).cast("decimal(37,8)") for end in (-1, -RECENT_DAYS - 1)] for c in ("leads", "sales", "repaid")}
    known = line.select(
        "seller_id", "day", "asked", until("repaid", 0).alias("repaid_through"), *[until(c, -1).alias(f"{c}_before") for c in ("granted", "repaid", "wallet")],
        *[(now - earlier).alias(f"recent_{c}") for c, (now, earlier) in recent.items()],
    ).where("asked").drop("asked")
    at_issue = known.drop("repaid_through").withColumnRenamed("day", "issue_date")
    at_due = known.select("seller_id", F.col("day").alias("due_date"), "repaid_through")
    same_day = Window.partitionBy("seller_id", "issue_date").orderBy("credit_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = granted.withColumn("granted_that_day", F.sum("amount").over(same_day)).join(at_issue, ["seller_id", "issue_date"], "left").join(at_due, ["seller_id", "due_date"], "left")
    found = found.join(sellers.select("seller_id", "signup_date", "credit_limit", "initial_wallet"), "seller_id", "left")

    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(CONVERTED)
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    owed = number("granted_before") + number("granted_that_day") - number("repaid_before")
    term = F.coalesce(F.date_diff("due_date", "issue_date"), F.lit(DEFAULT_TERM)).cast("double")
    features = {
        "amount": number("amount"), "term": term, "owed": owed,
        "limit_share": F.when(F.col("credit_limit") > 0, owed / number("credit_limit")).otherwise(0.0),
        "seller_days": F.coalesce(F.date_diff("issue_date", "signup_date"), F.lit(0)).cast("double"),
        "recent_leads": number("recent_leads"), "recent_sales": number("recent_sales"), "recent_repaid": number("recent_repaid"),
        "balance": number("initial_wallet") + number("wallet_before"),
        # What the seller would repay by the due date at its recent pace, less what it owes.
        "cover": number("recent_repaid") * term / RECENT_DAYS - owed,
    }
    late = F.when(F.col("due_date").isNotNull() & F.col("seller_id").isNotNull(), money("repaid_through") < money("granted_before") + money("granted_that_day"))
    # Amounts spread over many sizes; their logarithms keep the sign.
    return found.select("credit_id", "seller_id", "status", "issue_date", "due_date", late.alias("late"), *[(F.signum(x) * F.log1p(F.abs(x))).alias(name) for name, x in features.items()])


def learn_late_repayment(outcomes: DataFrame, as_of=DEFAULT_AS_OF) -> PipelineModel | None:
    """A logistic regression on the credits that were due before ``as_of``; None if there are none."""
    past = outcomes.where(F.col("late").isNotNull() & (F.col("due_date") < date_literal(as_of))).withColumn("late", F.col("late").cast("double"))
    if past.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="late", regParam=0.01)]).fit(past)


def late_repayment_risk(outcomes: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``outcomes`` with ``late_risk``, the chance of late repayment from 0 to 1; NULL without a model."""
    if model is None:
        return outcomes.withColumn("late_risk", F.lit(None).cast("double"))
    return model.transform(outcomes).select(*outcomes.columns, vector_to_array("probability")[1].alias("late_risk"))


def open_credit_risk(
    credits: DataFrame, sellers: DataFrame, leads: DataFrame, invoices: DataFrame, wallet: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Every open credit with the risk that it is repaid late, learned from the credits that were due before ``as_of``.

    ``overdue`` marks those that are late already: their due date has passed without full repayment.
    """
    ensure_checkpoint_dir(credits.sparkSession)
    outcomes = credit_outcomes(credits, sellers, leads, invoices, wallet, rates, as_of).checkpoint()
    scored = late_repayment_risk(outcomes.where(F.col("status").isin(*ACTIVE_STATUSES)), learn_late_repayment(outcomes, as_of))
    overdue = F.coalesce(F.col("late") & (F.col("due_date") < date_literal(as_of)), F.lit(False))
    return scored.select("credit_id", "seller_id", "issue_date", "due_date", overdue.alias("overdue"), "late_risk")
