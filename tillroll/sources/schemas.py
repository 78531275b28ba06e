"""Lake table definitions: schemas, keys and declared constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Purchase statuses sent by the checkout system.
STARTED = "INICIADA"
APPROVED = "APROVADA"
CANCELLED = "CANCELADA"
REFUNDED = "REEMBOLSADA"
STATUSES = (STARTED, APPROVED, CANCELLED, REFUNDED)
REVERSALS = (CANCELLED, REFUNDED)

# Subsidiaries that a purchase can be assigned to.
DOMESTIC = "nacional"
INTERNATIONAL = "internacional"
SUBSIDIARIES = (DOMESTIC, INTERNATIONAL)

# Final statuses of a daily job run.
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"

STORED_AT = "transaction_datetime"


@dataclass(frozen=True, eq=False)
class Table:
    """A table in which each row is one version of the entity identified by ``key``, as of the ``clock`` column.

    An event is valid if its ``mandatory`` columns are populated and its ``positive`` column is greater than zero.
    ``not_null`` and ``max_lengths`` are constraints declared by the upstream database; the lake enforces neither.
    """

    name: str
    schema: StructType
    key: str
    clock: str = STORED_AT
    mandatory: tuple[str, ...] = ()
    positive: str | None = None
    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parent: Table | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def payload(self) -> list[str]:
        """The entity's attribute columns, excluding ``key``, ``clock`` and ``transaction_date``."""
        return [
            name
            for name in self.columns
            if name not in (self.key, self.clock, "transaction_date")
        ]

    def precedence(self, last_column: str | None = None) -> list[str]:
        """Return the columns that order versions: ``clock``, then the other non-key columns in schema order.

        Columns after ``last_column`` only break ties between rows that are equal up to it, so a reader that needs
        none of them can prune them.
        """
        names = [
            self.clock,
            *(name for name in self.columns if name not in (self.key, self.clock)),
        ]
        return names[: names.index(last_column) + 1] if last_column else names


def _build_schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": comment})
            for name, data_type, comment in columns
        ]
    )


_INGEST_TIME_COLUMNS = (
    (STORED_AT, TimestampNTZType(), "When the lake stored the event"),
    ("transaction_date", DateType(), "Day under which the lake files the event"),
)
_INGEST_TIME_COLUMN_NAMES = tuple(name for name, _, _ in _INGEST_TIME_COLUMNS)

PRODUCT_ITEM = Table(
    name="product_item",
    schema=_build_schema(
        ("prod_item_id", LongType(), "The purchased item"),
        ("prod_item_partition", LongType(), "Lake bucket of the item"),
        ("product_id", LongType(), "The product sold"),
        ("item_quantity", IntegerType(), "Units sold"),
        (
            "purchase_value",
            FloatType(),
            "Value of the item, which revenue and GMV add up",
        ),
        *_INGEST_TIME_COLUMNS,
    ),
    key="prod_item_id",
    mandatory=("prod_item_id", "purchase_value"),
    positive="purchase_value",
    not_null=(
        "prod_item_id",
        "product_id",
        "item_quantity",
        *_INGEST_TIME_COLUMN_NAMES,
    ),
)

PURCHASE = Table(
    name="purchase",
    schema=_build_schema(
        ("purchase_id", LongType(), "The purchase"),
        ("buyer_id", LongType(), "Who bought"),
        ("prod_item_id", LongType(), "The purchased item"),
        ("order_date", DateType(), "Day of the order"),
        (
            "release_date",
            DateType(),
            "Day the payment was confirmed; null while unpaid",
        ),
        ("producer_id", LongType(), "Who sold"),
        ("purchase_partition", LongType(), "Lake bucket of the purchase"),
        ("prod_item_partition", LongType(), "Lake bucket of the item"),
        ("purchase_total_value", FloatType(), "Total stated by the checkout"),
        ("purchase_status", StringType(), "Started, approved, cancelled or refunded"),
        *_INGEST_TIME_COLUMNS,
    ),
    key="purchase_id",
    mandatory=("purchase_id", "order_date", "purchase_status"),
    not_null=(
        "purchase_id",
        "buyer_id",
        "prod_item_id",
        "order_date",
        "producer_id",
        *_INGEST_TIME_COLUMN_NAMES,
    ),
    max_lengths={"purchase_status": 20},
    parent=PRODUCT_ITEM,
)

EXTRA_INFO = Table(
    name="purchase_extra_info",
    schema=_build_schema(
        ("purchase_id", LongType(), "The purchase"),
        ("purchase_partition", LongType(), "Lake bucket of the purchase"),
        ("subsidiary", StringType(), "Subsidiary that books the purchase"),
        *_INGEST_TIME_COLUMNS,
    ),
    key="purchase_id",
    mandatory=("purchase_id",),
    not_null=("purchase_id", *_INGEST_TIME_COLUMN_NAMES),
    max_lengths={"subsidiary": 100},
    parent=PURCHASE,
)

COSTS = Table(
    name="order_transaction_cost_hist",
    schema=_build_schema(
        ("purchase_id", LongType(), "The purchase"),
        ("purchase_partition", LongType(), "Lake bucket of the purchase"),
        (
            "order_transaction_cost_vat_value",
            FloatType(),
            "VAT; negative after a reversal",
        ),
        (
            "order_transaction_cost_installment_value",
            FloatType(),
            "Cost of paying in instalments",
        ),
        (
            "order_transaction_cost_date",
            DateType(),
            "Day the instalment plan took effect",
        ),
        *_INGEST_TIME_COLUMNS,
    ),
    key="purchase_id",
    mandatory=("purchase_id",),
    not_null=("purchase_id", *_INGEST_TIME_COLUMN_NAMES),
    parent=PURCHASE,
)

HISTORY = Table(
    name="gmv_purchase_snapshot",
    schema=_build_schema(
        (
            "snapshot_date",
            DateType(),
            "Day that the snapshot describes, the one before its run",
        ),
        (
            "purchase_id",
            LongType(),
            "The purchase; listed again by every snapshot that counts it",
        ),
        ("order_date", DateType(), "Day of the order as then known"),
        ("release_date", DateType(), "Day of the payment as then known"),
        ("purchase_status", StringType(), "Status as then known"),
        (
            "purchase_value",
            DoubleType(),
            "Value of the item to the cent; null if no valid item was known",
        ),
        ("subsidiary", StringType(), "Subsidiary as then known"),
        (
            "transaction_date",
            DateType(),
            "Copy of the order date that files are laid out by",
        ),
    ),
    key="purchase_id",
    clock="snapshot_date",
)

RUN_LOG = Table(
    name="snapshot_run_log",
    schema=_build_schema(
        ("run_id", LongType(), "A run of the daily job; every retry has its own"),
        ("lake_id", LongType(), "The lake that it ran on"),
        ("snapshot_date", DateType(), "The snapshot that it was to write"),
        ("status", StringType(), "Success or failure"),
        ("rows_received", LongType(), "Events read"),
        ("rows_discarded", LongType(), "Invalid events"),
        ("rows_deduplicated", LongType(), "Valid events dropped as superseded"),
        ("rows_written", LongType(), "Rows of the snapshot"),
        ("gmv", DoubleType(), "GMV of the snapshot"),
        ("started_at", TimestampNTZType(), "Start of the run"),
        (
            "finished_at",
            TimestampNTZType(),
            "End of the run; null if none was recorded",
        ),
        ("duration_seconds", DoubleType(), "Time from start to end"),
        ("error_message", StringType(), "Why the run failed"),
    ),
    key="run_id",
    clock="finished_at",
)

# Parent tables come before the tables that reference them.
EVENT_TABLES = (PRODUCT_ITEM, PURCHASE, EXTRA_INFO, COSTS)
GMV_SOURCES = (PURCHASE, PRODUCT_ITEM, EXTRA_INFO)
ALL_TABLES = (*EVENT_TABLES, HISTORY, RUN_LOG)
