"""Tests for schema drift: reads fail if any file is missing a column, regardless of file order."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import collect_sorted_rows
from tests.made_up import item, purchase, write_lake
from tillroll.jobs.queries import daily_snapshot_job, source_table_load
from tillroll.sources.drift import MissingColumnsError
from tillroll.sources.lake import Lake
from tillroll.sources.schemas import PRODUCT_ITEM, PURCHASE
from tillroll.streaming.alerts import ReversalAlerts
from tillroll.streaming.current_state import ItemState
from tillroll.workspace import get_shared_folder


def write_lake_with_narrow_file(
    base_dir: Path, missing_column: str, file_stem: str = "z"
) -> str:
    lake_dir = write_lake(base_dir, {PURCHASE: [purchase(1, "2023-01-20")]})
    purchases_path = base_dir / "purchase.parquet"
    full_schema_file = purchases_path.rename(base_dir / "m.parquet")
    purchases_path.mkdir()
    pq.write_table(
        pq.read_table(full_schema_file).drop_columns(missing_column),
        purchases_path / f"{file_stem}.parquet",
    )
    full_schema_file.rename(purchases_path / full_schema_file.name)
    return lake_dir


@pytest.mark.parametrize("job", [daily_snapshot_job, source_table_load])
@pytest.mark.parametrize("name", ["a", "z +z"])
def test_jobs_fail_on_missing_column_before_writing(spark, tmp_path, job, name):
    lake_dir = write_lake_with_narrow_file(tmp_path, "release_date", name)
    output_dir = Path(get_shared_folder(spark), "tillroll")
    paths_before = set(output_dir.glob("*"))
    with pytest.raises(MissingColumnsError) as exc_info:
        job(spark, lake_dir)
    assert f"/{name}.parquet lacks release_date" in str(exc_info.value)
    assert set(output_dir.glob("*")) == paths_before


@pytest.mark.parametrize(
    "column",
    ["buyer_id", "purchase_total_value", "purchase_status", "transaction_datetime"],
)
def test_detects_missing_column_of_any_type(spark, tmp_path, column):
    with pytest.raises(MissingColumnsError, match=f"z.parquet lacks {column}"):
        Lake(spark, write_lake_with_narrow_file(tmp_path, column)).read(PURCHASE)


def test_stream_fails_on_missing_column_without_committing(spark, tmp_path):
    lake_dir = write_lake_with_narrow_file(tmp_path, "purchase_status")
    job = ReversalAlerts(spark, str(tmp_path / "job"))
    with pytest.raises(
        StreamingQueryException, match="z.parquet lacks purchase_status"
    ):
        job.catch_up({PURCHASE: Lake(spark, lake_dir).path(PURCHASE)})
    assert job.events.version() == 0


def test_single_file_stream_ignores_sibling_files(spark, tmp_path):
    path = Lake(
        spark, write_lake(tmp_path, {PRODUCT_ITEM: [item(1, "2023-01-20", 10.0)]})
    ).path(PRODUCT_ITEM)
    shutil.copy(path, f"{path}.bak")
    job = ItemState(spark, str(tmp_path / "job"))
    job.catch_up({PRODUCT_ITEM: path})
    assert collect_sorted_rows(job.result(), "event_count") == [(1,)]
