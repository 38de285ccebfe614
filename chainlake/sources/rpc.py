"""Fetching node data in parallel, and the ledger that keeps every response.

A node is a function from requests to responses. ``fetch_payloads`` makes one of a ``transport`` (for example a JSON-RPC batch
client) that tasks call with batches of requests. The ledger of a chain is one lasting folder: whatever is asked later, and by
whatever plan, an answered request isn't sent again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.session import hadoop_fs
from chainlake.sources.tables import BUCKET

# transport(list of (method, params JSON text)) -> list of payload JSON texts, same order.
Transport = Callable[[list[tuple[str, str]]], list[str]]

#: Gets requests (``method, key, params, block_bucket``) and returns them with ``fetched_at`` and ``payload``. It may add a
#: ``request_id`` of its own, leave out requests that it can't answer, and run on executors.
Node = Callable[[DataFrame], DataFrame]

#: ``key`` tells what was asked for, however the parameters were written; ``block_bucket`` is the block range it was asked for.
LEDGER_SCHEMA = f"request_id bigint, key string, params string, fetched_at timestamp_ntz, payload string, method string, {BUCKET} int"


def fetch_payloads(requests: DataFrame, transport: Transport, max_workers: int = 10, batch_size: int = 100) -> DataFrame:
    """Requests with a payload each, fetched by ``max_workers`` tasks at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start : start + batch_size]
                payloads = transport(list(zip(part["method"].tolist(), part["params"].tolist(), strict=True)))
                if len(payloads) != len(part):
                    raise RuntimeError("transport returned a different number of responses")
                now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                yield part.assign(fetched_at=[now] * len(part), payload=payloads)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema)
    return requests.repartition(max_workers).mapInPandas(run, f"{kinds}, fetched_at timestamp_ntz, payload string")


def landed(spark: SparkSession, ledger: str) -> DataFrame:
    """All responses in a ledger; none when there is no such folder yet.

    It is partitioned by method and block range, so filters on these decide which files are read.
    """
    fs, p = hadoop_fs(spark, ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if fs.exists(p) else spark.createDataFrame([], LEDGER_SCHEMA)


def land(responses: DataFrame, ledger: str) -> None:
    """Add responses to a ledger, unchanged. Those without a ``request_id`` get one above all earlier ones."""
    if "request_id" not in responses.columns:
        greatest = landed(responses.sparkSession, ledger).agg(F.max("request_id")).first()[0]
        responses = responses.withColumn("request_id", F.monotonically_increasing_id() + F.lit(0 if greatest is None else greatest + 1))
    rows = responses.select("request_id", "key", "params", "fetched_at", "payload", "method", BUCKET)
    rows.write.mode("append").partitionBy("method", BUCKET).parquet(ledger)
