"""Factories for synthetic test rows and data lakes. Misspelt and invalid values are deliberate."""

from __future__ import annotations

import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NoReturn

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.lake import Events
from tillroll.sources.schemas import (
    ALL_TABLES,
    COSTS,
    EXTRA_INFO,
    HISTORY,
    PRODUCT_ITEM,
    PURCHASE,
    RUN_LOG,
    Table,
)

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def purchase(
    purchase_id: int | None,
    event_time: str,
    status: str | None = "APROVADA",
    **overrides: object,
) -> dict:
    """Build a purchase event, by default ordered and paid on 2023-01-20 for the item with the same id."""
    return {
        "purchase_id": purchase_id,
        "buyer_id": 1,
        "prod_item_id": purchase_id,
        "order_date": day("2023-01-20"),
        "release_date": day("2023-01-20"),
        "producer_id": 1,
        "prod_item_partition": 0,
        "purchase_status": status,
        **_make_time_fields(event_time),
        **overrides,
    }


def item(
    prod_item_id: int | None, event_time: str, value: float | None, **overrides: object
) -> dict:
    base_fields = {
        "prod_item_id": prod_item_id,
        "prod_item_partition": 0,
        "product_id": 1,
        "item_quantity": 1,
    }
    return {
        **base_fields,
        "purchase_value": value,
        **_make_time_fields(event_time),
        **overrides,
    }


def extra(
    purchase_id: int | None,
    event_time: str,
    subsidiary: str | None = "nacional",
    **overrides: object,
) -> dict:
    return {
        "purchase_id": purchase_id,
        "subsidiary": subsidiary,
        **_make_time_fields(event_time),
        **overrides,
    }


def make_history_row(
    snapshot_date: str,
    purchase_id: int,
    value: float | None,
    ordered: str = "2023-01-20",
    subsidiary: str = "nacional",
) -> dict:
    """Build a history table row for an approved purchase."""
    return {
        "snapshot_date": day(snapshot_date),
        "purchase_id": purchase_id,
        "order_date": day(ordered),
        "release_date": day(ordered),
        "purchase_status": "APROVADA",
        "purchase_value": value,
        "subsidiary": subsidiary,
        "transaction_date": day(ordered),
    }


def make_run_log_record(
    run_id: int,
    start_time: str,
    status: str | None = "SUCCESS",
    minutes: int = 10,
    **overrides: object,
) -> dict:
    """Build a run log record, by default for lake 1 with a snapshot date one day before the start time."""
    return {
        "run_id": run_id,
        "lake_id": 1,
        "snapshot_date": parse_timestamp(start_time).date() - timedelta(days=1),
        "status": status,
        "started_at": parse_timestamp(start_time),
        "finished_at": parse_timestamp(start_time) + timedelta(minutes=minutes),
        "duration_seconds": 60.0 * minutes,
        **overrides,
    }


def create_df(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def events(
    spark: SparkSession,
    purchases: Sequence[dict] = (),
    items: Sequence[dict] = (),
    extras: Sequence[dict] = (),
) -> Events:
    sources = [(PURCHASE, purchases), (PRODUCT_ITEM, items), (EXTRA_INFO, extras)]
    return Events(*(create_df(spark, table, rows) for table, rows in sources))


def write_lake(lake_dir: Path, rows_by_table: Mapping[Table, Sequence[dict]]) -> str:
    """Write every table as Parquet and return the lake path. Tables not provided are written empty."""
    lake_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            _to_arrow_table(table, rows_by_table.get(table, [])),
            lake_dir / f"{table.name}.parquet",
        )
    return str(lake_dir)


def write_inbox_file(inbox: Path, table: Table, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to the inbox, keeping it hidden from readers until fully written."""
    inbox.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), inbox / "_arriving")
    (inbox / "_arriving").rename(inbox / f"{uuid.uuid4().hex}.parquet")


class MadeUpStop(Exception):
    """Raised to simulate a killed process."""


def stop(*_arguments: object, **_options: object) -> NoReturn:
    """Simulate a crash. Patch this over the step at which a run should fail."""
    raise MadeUpStop


def generate_messy_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate low-cardinality tables with frequent ties, duplicates, nulls and shared items.

    Id 1 is a hot key with about a third of each table's rows. Timestamps fall on and around the midnight cutoffs
    used by the queries, and in an hour skipped by daylight saving time.
    """
    rng = random.Random(seed)
    dates = [
        "2021-03-14",
        "2021-04-02",
        "2021-12-31",
        "2022-01-30",
        "2022-12-31",
        "2023-01-01",
        "2023-01-15",
    ]
    dates += [
        "2023-01-29",
        "2023-01-31",
        "2023-02-01",
        "2023-02-04",
        "2023-02-08",
        "2023-02-12",
        "2023-02-15",
    ]
    times = [
        "00:00:00",
        "00:30:00",
        "01:00:00.000001",
        "02:15:00",
        "02:15:00.5",
        "03:10:00",
        "23:59:59.999999",
    ]
    statuses = ["APROVADA"] * 8 + [
        "INICIADA",
        "CANCELADA",
        "REEMBOLSADA",
        " aprovada",
        "",
        "X" * 21,
        None,
    ]
    subsidiaries = (
        ["nacional"] * 4
        + ["internacional"] * 3
        + ["Nacional ", "é", "é", "\U0001f600" * 101]
    )
    values = [10.0, 10.0, 19.9, 55.129, 0.125, 0.001, 2000.0, 0.0, -5.0, None]
    snapshot_dates = [
        "2023-01-25",
        "2023-01-26",
        "2023-01-31",
        "2023-02-01",
        "2023-02-07",
        "2023-02-10",
        "2023-02-14",
    ]

    def sample_skewed_id(max_id: int = 120) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(2, max_id)

    def maybe_null(value: object) -> object:
        return value if rng.random() < 0.92 else None

    def sample_timestamp() -> str:
        return f"{rng.choice(dates)} {rng.choice(times)}"

    def generate_purchase() -> dict:
        purchase_id = sample_skewed_id()
        return purchase(
            maybe_null(purchase_id),
            sample_timestamp(),
            rng.choice(statuses),
            buyer_id=maybe_null(sample_skewed_id(4)),
            prod_item_id=maybe_null(
                purchase_id if rng.random() < 0.8 else sample_skewed_id(140)
            ),
            order_date=maybe_null(day(rng.choice(dates))),
            release_date=maybe_null(day(rng.choice(dates))),
            producer_id=maybe_null(sample_skewed_id(8)),
            prod_item_partition=maybe_null(0),
            purchase_total_value=rng.choice(values),
        )

    def generate_item() -> dict:
        details = {
            "product_id": maybe_null(sample_skewed_id(4)),
            "item_quantity": maybe_null(rng.choice([1, 1, 2, 0])),
        }
        return item(
            maybe_null(sample_skewed_id()),
            sample_timestamp(),
            rng.choice(values),
            prod_item_partition=maybe_null(0),
            **details,
        )

    def generate_extra_info() -> dict:
        return extra(
            maybe_null(sample_skewed_id(130)),
            sample_timestamp(),
            maybe_null(rng.choice(subsidiaries)),
            purchase_partition=maybe_null(0),
        )

    def generate_cost() -> dict:
        amounts = {
            f"order_transaction_cost_{cost_type}_value": rng.choice(values)
            for cost_type in ("vat", "installment")
        }
        return {
            "purchase_id": maybe_null(sample_skewed_id(130)),
            **amounts,
            **_make_time_fields(sample_timestamp()),
        }

    def generate_history_row() -> dict:
        value = rng.choice([10.0, 10.004, 19.9, None])
        order_date = rng.choice(dates[3:10])
        return make_history_row(
            rng.choice(snapshot_dates),
            sample_skewed_id(130),
            value,
            order_date,
            rng.choice(subsidiaries),
        )

    def generate_run_log_record() -> dict:
        start_time = f"2021-03-{rng.randint(5, 25):02d} {rng.choice(['02:15:00.5', '06:00:00', '06:00:00'])}"
        status = rng.choice(["SUCCESS"] * 3 + ["FAILURE"] * 2 + ["success", None])
        record = make_run_log_record(
            rng.randint(1, 260), start_time, status, rng.choice([10, 120, 121, 3000])
        )
        return record | {
            "lake_id": sample_skewed_id(16),
            "snapshot_date": record["snapshot_date"]
            - timedelta(days=rng.choice([0, 0, 0, 3, -2])),
            "finished_at": maybe_null(record["finished_at"]),
            "rows_discarded": maybe_null(rng.choice([0, 1, 4, 5, 15, 16, 2**62])),
            "rows_written": maybe_null(rng.choice([0, 89, 90, 100])),
            "gmv": maybe_null(rng.choice([0.0, 100.0, 105.5, 111.0])),
            "error_message": rng.choice([None, "", "timeout", "é"]),
        }

    def simulate_redelivery(row: dict) -> dict:
        if rng.random() < 0.3:
            return row
        if "snapshot_date" in row:
            return {**row, "snapshot_date": day(rng.choice(snapshot_dates))}
        backdated_fields = {
            "transaction_date": row["transaction_date"] - timedelta(days=1)
        }
        return {
            **row,
            **rng.choice(
                [
                    backdated_fields,
                    _make_time_fields(sample_timestamp()),
                    _make_time_fields(sample_timestamp()),
                ]
            ),
        }

    row_factories = {
        PURCHASE: generate_purchase,
        PRODUCT_ITEM: generate_item,
        EXTRA_INFO: generate_extra_info,
        COSTS: generate_cost,
        HISTORY: generate_history_row,
    }
    rows_by_table = {}
    for table, generate_row in row_factories.items():
        rows = [generate_row() for _ in range(450)]
        rows += [simulate_redelivery(rng.choice(rows)) for _ in range(450)]
        rows_by_table[table] = rng.sample(rows, len(rows))
    return {**rows_by_table, RUN_LOG: [generate_run_log_record() for _ in range(400)]}


def _make_time_fields(event_time: str) -> dict:
    return {
        "transaction_datetime": parse_timestamp(event_time),
        "transaction_date": parse_timestamp(event_time).date(),
    }


def _to_arrow_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
