"""Dashboard views and the full model refresh."""

from __future__ import annotations

import pytest

from chainlake.plans import model_jobs, pipeline, views
from tests.compare import assert_same_rows


def test_build_models_and_publish_views(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    counts = {r.table_name: r.row_count for r in pipeline.build_models(spark, tables_dir).collect()}
    assert list(counts) == [
        "typed_transfers", "transfers_in", "transfers_out", "date_spine", "daily_balances", "block_details",
        "token_holders", "token_summary", "token_activity", "daily_holders", "api_blocks",
    ]
    assert counts["date_spine"] == 2048
    # Shared staging tables give the same models as computing each from the raw tables.
    for name, job in [("token_holders", model_jobs.token_holders_job), ("daily_holders", model_jobs.daily_holders_job)]:
        stored = spark.table(f"models.{name}")
        rows_a = [tuple(r) for r in stored.collect()]
        fresh = job(spark, tables_dir)
        assert_same_rows(stored.columns, rows_a, fresh.columns, [tuple(r) for r in fresh.collect()], name)
    published = {r.view_name: r.columns for r in views.publish_views(spark).collect()}
    again = {r.view_name: r.columns for r in views.publish_views(spark).collect()}
    assert published == again
    assert published["f_ethereum_holders"] == ",".join(views.HOLDERS_VIEW_COLUMNS)
    assert published["top_100_tokens"] == "address,etherscan_ranking"


@pytest.mark.parametrize(
    "job,list_name",
    [(views.view_top_tokens_job, "top_100"), (views.view_top_erc20_job, "erc20_top_500"), (views.view_top_erc721_job, "erc721_top_500")],
)
def test_list_views_keep_rows(spark, data_root, job, list_name):
    tables_dir = f"{data_root}/odd"
    got = job(spark, tables_dir)
    raw = spark.read.parquet(f"{tables_dir}/token_rankings.parquet")
    expected = raw.where(raw.list_name == list_name).select("address", raw.ranking.alias("etherscan_ranking"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_holder_view_columns(spark, data_root):
    got = views.view_holders_job(spark, f"{data_root}/sf0.01")
    assert got.columns == views.HOLDERS_VIEW_COLUMNS
    assert got.count() == spark.table("models.token_holders").count()
