"""Tests for materializing intermediate results, applying session defaults and reading lake tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.comparing import collect_sorted_rows
from tests.made_up import extra, create_df
from tillroll.session import default_settings
from tillroll.sources.lake import read_table
from tillroll.sources.schemas import EXTRA_INFO
from tillroll.workspace import SHARED_FOLDER_SETTING, materialize, get_shared_folder


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_preserve_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.tillroll.madeUp"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_partitioned_table_with_extra_columns_is_read_with_declared_schema(
    spark, tmp_path
):
    events_df = create_df(
        spark, EXTRA_INFO, [extra(1, "2023-01-20"), extra(2, "2023-01-21", None)]
    )
    events_df.selectExpr("0 AS further", "*").write.partitionBy(
        "transaction_date"
    ).parquet(str(tmp_path / "events"))
    assert collect_sorted_rows(
        read_table(spark, EXTRA_INFO, str(tmp_path / "events"))
    ) == collect_sorted_rows(events_df)
