"""Refreshing every staging and model table in dependency order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chainlake.plans import models as m
from chainlake.sources.tables import materialize, read_table


def build_models(spark: SparkSession, tables_dir: str, day: dt.date = m.CALENDAR_END) -> DataFrame:
    """Materialise all staging and model tables up to ``day``; one row per table with its row count.

    Shared staging results (typed transfers, in and out totals, balance
    intervals) are written once and read back by the models that need them,
    so the raw transfers are scanned once per staging table, not per model.
    """
    raw = {n: read_table(spark, tables_dir, n) for n in (
        "eth_token_transfers", "eth_blocks", "eth_contracts", "eth_tokens", "token_rankings", "legacy_blocks")}
    from chainlake.plans.views import register_raw_table

    register_raw_table(spark, tables_dir, "token_rankings")
    built: dict[str, DataFrame] = {}
    built["typed_transfers"] = materialize(m.typed_transfers(raw["eth_token_transfers"], raw["eth_blocks"]), "staging", "typed_transfers")
    built["transfers_in"] = materialize(m.transfers_in(raw["eth_token_transfers"]), "staging", "transfers_in")
    built["transfers_out"] = materialize(m.transfers_out(raw["eth_token_transfers"]), "staging", "transfers_out")
    built["date_spine"] = materialize(m.date_spine(spark, day), "staging", "date_spine")
    built["daily_balances"] = materialize(
        m.daily_balances(built["typed_transfers"], raw["token_rankings"], day + dt.timedelta(days=1)), "staging", "daily_balances"
    )
    built["block_details"] = materialize(m.block_details(raw["legacy_blocks"]), "staging", "block_details")
    flows = m.flows_from_totals(built["transfers_in"], built["transfers_out"])
    built["token_holders"] = materialize(
        m.token_holders_from_flows(flows, raw["eth_contracts"], raw["eth_tokens"]), "models", "token_holders"
    )
    built["token_summary"] = materialize(
        m.token_summary(built["token_holders"], raw["eth_tokens"], raw["eth_contracts"], raw["eth_blocks"], raw["token_rankings"]),
        "models",
        "token_summary",
    )
    built["token_activity"] = materialize(m.token_activity(built["typed_transfers"]), "models", "token_activity")
    built["daily_holders"] = materialize(
        m.daily_holders_from_calendar(built["daily_balances"], built["date_spine"]), "models", "daily_holders"
    )
    built["api_blocks"] = materialize(m.api_blocks(raw["eth_blocks"]), "models", "api_blocks")
    rows = [(name, df.count()) for name, df in built.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_models(spark, tables_dir)
