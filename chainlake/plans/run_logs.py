"""Pipeline run health from run logs: latest run, parsed records, status and alert text.

The input is a table ``(source, line_no, line)`` holding the logs of many
pipelines. A record line is ``run_id|timestamp|level|message``. All steps are
per-source aggregates; only the final report concatenates a run's lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainlake.sources.tables import read_table

START_MARKER = "Starting runner"
END_MARKER = "Execution of runner took"
# Day the shipped run logs end on; pass today's date in production.
DEFAULT_AS_OF = _dt.date(2021, 6, 4)

# Alert texts per status.
UNFINISHED_TEXT = "ETL hasn't finished!!!!!"
STALE_TEXT = "ETL didn't run today!!!!!"
OK_TEXT = "ETL took "
FAILED_TEXT = "ETL failed today!!!!!"
ATTENTION_PREFIX = "<!here> :broken_heart: "
OK_PREFIX = ":green_heart: "


def latest_run(lines: DataFrame, start_marker: str = START_MARKER) -> DataFrame:
    """Lines of each source from its last start marker on (all lines when none)."""
    starts = (
        lines.where(F.col("line").contains(start_marker))
        .groupBy(F.col("source").alias("_src"))
        .agg(F.max("line_no").alias("_start"))
    )
    j = lines.join(starts, lines["source"].eqNullSafe(starts["_src"]), "left")
    return j.where(F.col("_start").isNull() | (F.col("line_no") >= F.col("_start"))).select("source", "line_no", "line")


def parse_run_logs(latest: DataFrame) -> DataFrame:
    """Split record lines into run id, timestamp, level, message and date.

    Lines with fewer than two pipes or without a valid date are dropped;
    pipes after the third stay in the message.
    """
    parts = F.split(F.col("line"), "[|]", 4)
    ts = F.get(F.col("_p"), 1)
    day_text = F.substring_index(ts, " ", 1)
    day = F.when(day_text.rlike(r"^[0-9]+-[0-9]+-[0-9]+$"), F.try_to_date(day_text, "y-M-d"))
    return (
        latest.select("source", "line_no", parts.alias("_p"))
        .where(F.size("_p") >= 3)
        .select(
            "source",
            "line_no",
            F.get("_p", 0).alias("run_id"),
            F.get("_p", 1).alias("timestamp"),
            F.get("_p", 2).alias("level"),
            F.coalesce(F.get("_p", 3), F.lit("")).alias("message"),
            day.alias("date"),
        )
        .where(F.col("date").isNotNull())
    )


def _last_records(parsed: DataFrame) -> DataFrame:
    """Per source: first date and the last three records (messages and levels).

    ``row_number() <= 3`` is planned as a group limit that trims each partition
    before the shuffle, so a long log never lands whole in one task.
    """
    w = Window.partitionBy("source").orderBy(F.col("line_no").desc())
    tail = parsed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3)
    last3 = tail.groupBy("source").agg(
        *[F.max(F.when(F.col("_rn") == i, F.col("message"))).alias(f"_msg{i}") for i in (1, 2, 3)],
        *[F.max(F.when(F.col("_rn") == i, F.col("level"))).alias(f"_lvl{i}") for i in (1, 2, 3)],
        F.max(F.when(F.col("_rn") == 2, F.lit(True))).alias("_has2"),
        F.max(F.when(F.col("_rn") == 3, F.lit(True))).alias("_has3"),
    )
    first = parsed.groupBy(F.col("source").alias("_fsrc")).agg(F.min_by("date", "line_no").alias("_first_date"))
    return last3.join(first, last3["source"] == first["_fsrc"], "inner").drop("_fsrc")


def _status(end_marker: str, as_of: _dt.date):
    return (
        F.when(~F.col("_msg1").contains(end_marker), F.lit("unfinished"))
        .when(F.col("_first_date") != F.lit(as_of), F.lit("stale"))
        .when(F.coalesce(F.col("_lvl2") == F.lit("INFO"), F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("failed"))
    )


def run_health(parsed: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, end_marker: str = END_MARKER) -> DataFrame:
    """Status (unfinished, stale, ok, failed) and duration of each source's latest run."""
    rec = _last_records(parsed).withColumn("status", _status(end_marker, as_of))
    return rec.select(
        "source",
        "status",
        F.when(F.col("status") == "ok", F.substring_index(F.col("_msg1"), " ", -1)).alias("duration"),
        (F.col("status") == "failed").alias("etl_failed"),
    )


def alert_report(
    parsed: DataFrame,
    latest: DataFrame,
    as_of: _dt.date = DEFAULT_AS_OF,
    end_marker: str = END_MARKER,
) -> DataFrame:
    """Alert message, failure flag and the raw lines of each source's latest run."""
    rec = _last_records(parsed).withColumn("status", _status(end_marker, as_of))
    status = F.col("status")

    def failing(msg: str):
        return F.when(F.col(msg).contains("Failed") | F.col(msg).contains("Skipped"), F.col(msg))

    first_text = (
        F.when(status == "unfinished", F.lit(UNFINISHED_TEXT))
        .when(status == "stale", F.lit(STALE_TEXT))
        .when(status == "ok", F.concat(F.lit(OK_TEXT), F.substring_index(F.col("_msg1"), " ", -1)))
        .otherwise(F.lit(FAILED_TEXT))
    )
    prefixed = F.concat(F.when(status == "ok", F.lit(OK_PREFIX)).otherwise(F.lit(ATTENTION_PREFIX)), first_text)
    texts = F.when(
        status == "failed",
        F.concat_ws("\n", prefixed, F.when(F.col("_has3"), failing("_msg3")), F.when(F.col("_has2"), failing("_msg2"))),
    ).otherwise(prefixed)
    report = rec.select("source", texts.alias("message"), (status == "failed").alias("etl_failed"))
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    logs = latest.groupBy(F.col("source").alias("_lsrc")).agg(
        F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("logs")
    )
    return report.join(logs, report["source"] == logs["_lsrc"], "left").select("source", "message", "etl_failed", "logs")


# ---------------------------------------------------------------- jobs

def latest_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_run(read_table(spark, tables_dir, "run_log"))


def parse_run_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_run_logs(latest_run(read_table(spark, tables_dir, "run_log")))


def run_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_health(parse_run_logs(latest_run(read_table(spark, tables_dir, "run_log"))))


def alert_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_run(read_table(spark, tables_dir, "run_log"))
    return alert_report(parse_run_logs(latest), latest)
