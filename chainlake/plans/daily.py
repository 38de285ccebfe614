"""The scheduled run: raw tables, models, views and health report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chainlake.plans import ingest, run_logs
from chainlake.plans.pipeline import build_models
from chainlake.plans.views import publish_views
from chainlake.sources.tables import RawTables, materialize, read_table

#: Chains that the model tables are built from.
MODELLED_CHAINS = ("eth",)


def daily_run(
    spark: SparkSession,
    lake_dir: str,
    day: dt.date | None = None,
    head: int = ingest.DEFAULT_HEAD,
    chain: str = "eth",
    size: int = ingest.INCREMENTAL_CHUNK,
    responses: ingest.Responses | None = None,
) -> DataFrame:
    """Load what is new, refresh models and views, and report the health of the last runs as of ``day``, today by default.

    ``lake_dir`` holds the raw tables (``<chain>_<entity>.parquet``), the
    landed node responses (``rpc_responses``, unless ``responses`` are given), the ranking lists, legacy
    blocks and the run logs. Any failure stops the run, and the next one goes on from there: each chain has its own stage in the
    lake. Chains without models end with the health report, which is kept in ``viz.run_health`` and ``viz.alert_report``.

    Returns how many rows each raw table has gained: ``table_name, rows_added``.
    """
    day = day or dt.date.today()
    if responses is None:
        responses = read_table(spark, lake_dir, "rpc_responses")
    added = ingest.load_chain(spark, RawTables(lake_dir, chain), responses, f"{lake_dir.rstrip('/')}/stage/{chain}", head, size)
    if chain in MODELLED_CHAINS:
        build_models(spark, lake_dir, day)
        publish_views(spark)
    latest = run_logs.latest_run(read_table(spark, lake_dir, "run_log"))
    parsed = run_logs.parse_run_logs(latest)
    materialize(run_logs.run_health(parsed, day), "viz", "run_health")
    materialize(run_logs.alert_report(parsed, latest, day), "viz", "alert_report")
    return added
