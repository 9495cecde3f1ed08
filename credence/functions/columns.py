"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit statuses that count as approved (granted at some point) and as active (still running).
APPROVED_STATUSES = ("approved", "paid", "deposit")
ACTIVE_STATUSES = ("approved", "deposit")

# The four currencies the schema allows; identity pairs convert at 1.
CURRENCIES = ("USD", "EUR", "SAR", "AED")
BASE_CURRENCY = "USD"

# Issue severities from mildest to gravest.
SEVERITY_ORDER = ("Info", "Warning", "Critical")

DEFAULT_AS_OF = "2025-12-01 00:00:00"


def col_(c) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


# Leading or trailing whitespace (spaces, tabs, line breaks), as a SQL string literal.
_EDGE_SPACE_SQL = r"'^\\s+|\\s+$'"


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


# Helpers given a column name build one SQL expression: a single call into the
# JVM instead of one per function, which keeps plan construction cheap.
def clean_text(c) -> Column:
    """Strip leading and trailing whitespace (spaces, tabs, line breaks)."""
    if isinstance(c, str):
        return F.expr(f"regexp_replace({_sql_name(c)}, {_EDGE_SPACE_SQL}, '')")
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def norm_lower(c) -> Column:
    """Trimmed, lower-cased text: statuses, types and roles."""
    if isinstance(c, str):
        return F.expr(f"lower(regexp_replace({_sql_name(c)}, {_EDGE_SPACE_SQL}, ''))")
    return F.lower(clean_text(c))


def norm_upper(c) -> Column:
    """Trimmed, upper-cased text: markets and currencies."""
    if isinstance(c, str):
        return F.expr(f"upper(regexp_replace({_sql_name(c)}, {_EDGE_SPACE_SQL}, ''))")
    return F.upper(clean_text(c))


def norm_currency(c, default: str = BASE_CURRENCY) -> Column:
    """A fact's currency: trimmed, upper-cased, NULL meaning the base currency."""
    if isinstance(c, str):
        return F.expr(f"coalesce(upper(regexp_replace({_sql_name(c)}, {_EDGE_SPACE_SQL}, '')), '{default}')")
    return F.coalesce(norm_upper(c), F.lit(default))


def empty_to_null(c) -> Column:
    """Trimmed text with the empty string turned into NULL."""
    if isinstance(c, str):
        return F.expr(f"nullif(regexp_replace({_sql_name(c)}, {_EDGE_SPACE_SQL}, ''), '')")
    t = clean_text(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from text or a datetime."""
    if isinstance(value, (_dt.datetime, _dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A DATE literal from text, a date or a datetime."""
    if isinstance(value, (_dt.datetime,)):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(str(value)[:10]))


def int_div(a, b) -> Column:
    """Exact integer quotient floor(a / b) of non-negative whole numbers, as BIGINT."""
    a, b = col_(a).cast("decimal(38,0)"), col_(b).cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("long")


def rounded_ratio(num, den, scale: int) -> Column:
    """num / den rounded half away from zero to ``scale`` decimals, as DOUBLE.

    Counts are whole numbers, so the rounding is done in exact integer
    arithmetic and never depends on binary floating point; NULL when den is 0.
    """
    n, d = col_(num).cast("long"), col_(den).cast("long")
    factor = 10 ** scale
    q = int_div(F.abs(n) * (2 * factor) + F.abs(d), 2 * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(factor)))


def percent_label(num, den) -> Column:
    """'80.1%': 100 x num / den with one decimal, half away from zero (non-negative counts)."""
    n, d = col_(num).cast("long"), col_(den).cast("long")
    tenths = int_div(n * 2000 + d, 2 * d)
    return F.when(d != 0, F.format_string("%d.%d%%", int_div(tenths, F.lit(10)), F.pmod(tenths, F.lit(10))))


def safe_div(num, den) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def round_half_up_money(c, scale: int = 2) -> Column:
    """Round a decimal with halves toward +infinity (floor(x * 10^s + 0.5) / 10^s)."""
    factor = F.lit(10 ** scale).cast("decimal(20,0)")
    return (F.floor(col_(c) * factor + F.lit(0.5).cast("decimal(2,1)")) / factor).cast(f"decimal(28,{scale})")


def issue_columns(entity: str, issue: str, id_col, severity: str, detail) -> list[Column]:
    """The five columns of an issue row: entity, issue, id, severity, detail."""
    return [
        F.lit(entity).alias("entity"),
        F.lit(issue).alias("issue"),
        col_(id_col).cast("string").alias("id"),
        F.lit(severity).alias("severity"),
        col_(detail).cast("string").alias("detail"),
    ]


def severity_rank(c) -> Column:
    """0 for Info, 1 for Warning, 2 for Critical."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(SEVERITY_ORDER))):
        expr = F.when(col_(c) == name, F.lit(i)).otherwise(expr)
    return expr


def text_or_null(c) -> Column:
    """A value for an issue detail, printing NULL as the word NULL."""
    return F.coalesce(col_(c).cast("string"), F.lit("NULL"))
