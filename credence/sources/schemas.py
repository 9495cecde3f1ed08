"""Declared schemas of the seller-financing tables.

Each table has one declaration: its typed columns, the columns a row cannot
lack, its key (composite for the three tables without a natural key) and
the alias lists used when a source renames a column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class TableSchema:
    name: str
    ddl: str
    required: tuple[str, ...]
    key: tuple[str, ...]
    aliases: dict[str, tuple[str, ...]] = field(default_factory=dict)
    seller_fk: bool = False

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]


TABLE_SCHEMAS: dict[str, TableSchema] = {
    s.name: s
    for s in (
        TableSchema(
            "senior_account_managers",
            "sam_id bigint, sam_name string, sam_email string",
            required=("sam_id",),
            key=("sam_id",),
        ),
        TableSchema(
            "account_managers",
            "am_id bigint, am_name string, am_email string, sam_id bigint",
            required=("am_id",),
            key=("am_id",),
        ),
        TableSchema(
            "sellers",
            f"seller_id bigint, seller_name string, market string, signup_date date, credit_limit {MONEY}, "
            f"avg_weekly_leads bigint, initial_wallet {MONEY}, am_id bigint, sam_id bigint, preferred_currency string",
            required=("seller_id", "seller_name", "market"),
            key=("seller_id",),
        ),
        TableSchema(
            "credits",
            f"credit_id bigint, seller_id bigint, amount {MONEY}, issue_date date, due_date date, status string, currency string",
            required=("credit_id", "seller_id", "amount"),
            key=("credit_id",),
            seller_fk=True,
        ),
        TableSchema(
            "leads",
            f"lead_id bigint, seller_id bigint, created_at timestamp_ntz, amount {MONEY}, status string, "
            "shipping_status string, tracking_number string, currency string",
            required=("lead_id", "seller_id"),
            key=("lead_id",),
            seller_fk=True,
        ),
        TableSchema(
            "invoices",
            f"invoice_id string, seller_id bigint, period_start date, period_end date, sales_amount {MONEY}, "
            f"fees {MONEY}, credits_due {MONEY}, from_balance {MONEY}, total {MONEY}, currency string",
            required=("invoice_id", "seller_id"),
            key=("invoice_id",),
            aliases={
                "total": ("invoice_total", "amount_total", "grand_total", "invoice_amount", "total_amount"),
                "sales_amount": ("amount_sales", "sales"),
                "fees": ("fee", "total_fees"),
                "credits_due": ("credit_due", "credits"),
                "from_balance": ("prev_balance", "carryover"),
            },
            seller_fk=True,
        ),
        TableSchema(
            "invoice_items",
            f"invoice_id string, item_type string, amount {MONEY}",
            required=("invoice_id", "item_type", "amount"),
            key=("invoice_id", "item_type"),
            aliases={"amount": ("line_total", "total", "net_amount", "subtotal", "price_total")},
        ),
        TableSchema(
            "wallet_transactions",
            f"transaction_id string, seller_id bigint, type string, amount {MONEY}, created_at timestamp_ntz, currency string",
            required=("transaction_id", "seller_id", "amount"),
            key=("transaction_id",),
            aliases={"amount": ("value", "delta", "transaction_amount")},
            seller_fk=True,
        ),
        TableSchema(
            "credit_histories",
            "credit_id bigint, status string, changed_at timestamp_ntz",
            required=("credit_id", "status", "changed_at"),
            key=("credit_id", "changed_at", "status"),
            aliases={"changed_at": ("created_at", "event_time", "timestamp")},
        ),
        TableSchema(
            "credit_chat",
            "credit_id bigint, user_id bigint, role string, message_time timestamp_ntz, message string",
            required=("credit_id", "user_id", "role", "message_time", "message"),
            key=("credit_id", "user_id", "message_time"),
        ),
        TableSchema(
            "exchange_rates",
            "rate_id bigint, from_currency string, to_currency string, rate decimal(12,6), effective_date date, created_at timestamp_ntz",
            required=("rate_id", "from_currency", "to_currency", "rate", "effective_date"),
            key=("from_currency", "to_currency", "effective_date"),
        ),
    )
}

# The landing batch of credit rows: every business column arrives as text.
CREDIT_UPDATES_DDL = (
    "credit_id string, seller_id string, amount string, issue_date string, due_date string, status string, "
    "currency string, source_file string, line_no bigint, arrived_at timestamp_ntz"
)

# Tables that gained a currency column in the migration, and its name there.
CURRENCY_COLUMNS = {
    "credits": "currency",
    "leads": "currency",
    "invoices": "currency",
    "wallet_transactions": "currency",
    "sellers": "preferred_currency",
}
