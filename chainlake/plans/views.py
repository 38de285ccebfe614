"""Dashboard views over the models and the ranking lists, kept in the ``viz`` layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.plans import model_jobs
from chainlake.plans.models import ERC20_TOP_500, ERC721_TOP_500, TOP_100
from chainlake.sources.tables import ensure_layer

VIEW_LAYER = "viz"

HOLDERS_VIEW_COLUMNS = [
    "token_address", "holder_address", "out_value", "out_transactions", "in_value", "in_transactions",
    "total_transactions", "balance", "token_name", "holder_balance_perc", "ranking",
]
SUMMARY_VIEW_COLUMNS = [
    "symbol", "name", "block_timestamp", "address", "is_erc20", "is_erc721", "holders", "holder_value",
    "total_transactions", "decimals", "etherscan_erc20_ranking", "etherscan_erc721_ranking",
]
ACTIVITY_VIEW_COLUMNS = ["token_address", "transfer_dt", "n_transfers", "unique_senders", "unique_recievers", "total_value"]
DAILY_HOLDERS_VIEW_COLUMNS = ["dt", "token_address", "n_holders", "total_balance"]


def view_holders(holders: DataFrame) -> DataFrame:
    """Token holders without the supply column, name after the balance."""
    return holders.select(*HOLDERS_VIEW_COLUMNS)


def view_token_summary(summary: DataFrame) -> DataFrame:
    """Token summary in display column order."""
    return summary.select(*SUMMARY_VIEW_COLUMNS)


def view_token_activity(activity: DataFrame) -> DataFrame:
    return activity.select(*ACTIVITY_VIEW_COLUMNS)


def view_daily_holders(daily: DataFrame) -> DataFrame:
    return daily.select(*DAILY_HOLDERS_VIEW_COLUMNS)


def _list_view(rankings: DataFrame, list_name: str) -> DataFrame:
    return rankings.where(F.col("list_name") == F.lit(list_name)).select("address", F.col("ranking").alias("etherscan_ranking"))


def view_top_tokens(rankings: DataFrame) -> DataFrame:
    return _list_view(rankings, TOP_100)


def view_top_erc20(rankings: DataFrame) -> DataFrame:
    return _list_view(rankings, ERC20_TOP_500)


def view_top_erc721(rankings: DataFrame) -> DataFrame:
    return _list_view(rankings, ERC721_TOP_500)


# View name in the viz layer -> (source table, SELECT list, WHERE clause).
VIEW_DEFINITIONS: dict[str, tuple[str, str, str]] = {
    "f_ethereum_holders": ("models.token_holders", ", ".join(HOLDERS_VIEW_COLUMNS), ""),
    "f_ethereum_token_summary": ("models.token_summary", ", ".join(SUMMARY_VIEW_COLUMNS), ""),
    "f_token_analytics_chart": ("models.token_activity", ", ".join(ACTIVITY_VIEW_COLUMNS), ""),
    "f_daily_holders": ("models.daily_holders", ", ".join(DAILY_HOLDERS_VIEW_COLUMNS), ""),
    "top_100_tokens": ("logs.token_rankings", "address, ranking AS etherscan_ranking", f"WHERE list_name = '{TOP_100}'"),
    "top_500_tokens_erc20": ("logs.token_rankings", "address, ranking AS etherscan_ranking", f"WHERE list_name = '{ERC20_TOP_500}'"),
    "top_500_tokens_erc721": ("logs.token_rankings", "address, ranking AS etherscan_ranking", f"WHERE list_name = '{ERC721_TOP_500}'"),
}


def register_raw_table(spark: SparkSession, tables_dir: str, name: str, layer: str = "logs") -> None:
    """Point ``layer.name`` at the raw table folder (metadata only, no copy)."""
    ensure_layer(spark, layer)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
    spark.sql(f"CREATE TABLE {layer}.{name} USING parquet LOCATION '{path}'")


def publish_view(spark: SparkSession, name: str) -> DataFrame:
    """Create or replace one dashboard view; returns its rows."""
    source, columns, where = VIEW_DEFINITIONS[name]
    ensure_layer(spark, VIEW_LAYER)
    spark.sql(f"CREATE OR REPLACE VIEW {VIEW_LAYER}.{name} AS SELECT {columns} FROM {source} {where}".rstrip())
    return spark.table(f"{VIEW_LAYER}.{name}")


def publish_views(spark: SparkSession) -> DataFrame:
    """Create or replace all seven views; one row per view with its columns comma-joined."""
    rows = []
    for name in VIEW_DEFINITIONS:
        view = publish_view(spark, name)
        rows.append((name, ",".join(view.columns)))
    return spark.createDataFrame(rows, "view_name string, columns string")


# ---------------------------------------------------------------- jobs

def view_holders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model_jobs.token_holders_job(spark, tables_dir)
    return publish_view(spark, "f_ethereum_holders")


def view_token_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model_jobs.token_summary_job(spark, tables_dir)
    return publish_view(spark, "f_ethereum_token_summary")


def view_token_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model_jobs.token_activity_job(spark, tables_dir)
    return publish_view(spark, "f_token_analytics_chart")


def view_daily_holders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model_jobs.daily_holders_job(spark, tables_dir)
    return publish_view(spark, "f_daily_holders")


def view_top_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_raw_table(spark, tables_dir, "token_rankings")
    return publish_view(spark, "top_100_tokens")


def view_top_erc20_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_raw_table(spark, tables_dir, "token_rankings")
    return publish_view(spark, "top_500_tokens_erc20")


def view_top_erc721_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_raw_table(spark, tables_dir, "token_rankings")
    return publish_view(spark, "top_500_tokens_erc721")


def publish_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the four models the views read, register the ranking lists, publish all views."""
    from chainlake.plans.pipeline import build_models

    build_models(spark, tables_dir)
    return publish_views(spark)
