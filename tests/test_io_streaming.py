"""Landing stage, exports, table creation and streaming: round trips and restarts."""

from __future__ import annotations

import gzip
import os

import pyarrow.parquet as pq

from chainlake.plans import model_jobs, stream_jobs
from chainlake.sources.export import export_tsv, read_tsv
from chainlake.streaming.loaders import stream_token_activity
from tests.compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_export_awkward_text(spark, scratch):
    # Made-up names with every character the format must protect.
    names = [None, "", "tab\tin", 'q"uote', "new\nline", " pad ", "0x", "emoji 🚀"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string")
    path = f"{scratch}/export-text"
    export_tsv(df, path)
    export_tsv(df, path)  # replaces the earlier export
    back = sorted(_rows(read_tsv(spark, path, df.schema)))
    assert back == list(enumerate(names))


def test_stream_load_exactly_once(spark, data_root):
    tables = f"{data_root}/odd"
    got = stream_jobs.stream_stage_load_job(spark, tables)
    src = spark.read.parquet(f"{tables}/eth_token_transfers.parquet")
    assert_same_rows(got.columns, _rows(got), src.columns, _rows(src), "stream load")


def test_streaming_activity_equals_batch(spark, data_root):
    tables = f"{data_root}/odd"
    got = stream_jobs.streaming_token_activity_job(spark, tables)
    batch = model_jobs.token_activity_job(spark, tables)
    assert_same_rows(got.columns, _rows(got), batch.columns, _rows(batch), "streaming activity")


def test_stream_of_a_table_in_several_files(spark, data_root, scratch):
    from chainlake.plans import stream_jobs

    source = spark.read.parquet(f"{data_root}/sf0.01/eth_token_transfers.parquet")
    source.repartition(3).write.parquet(f"{scratch}/parts/eth_token_transfers.parquet")
    assert stream_jobs.stream_stage_load_job(spark, f"{scratch}/parts").count() == source.count()


def test_export_keeps_carriage_returns(spark, scratch):
    # Made-up names with line ends of every kind, in the middle and in the last column.
    names = ["a\rb", "a\r\nb", "a\nb\r", "\r", "", None, 'q"\t']
    df = spark.createDataFrame([(i, n, n) for i, n in enumerate(names)], "i int, mid string, last string").coalesce(1)
    for _ in range(2):
        export_tsv(df, f"{scratch}/export-returns")
    back = read_tsv(spark, f"{scratch}/export-returns", df.schema)
    assert sorted(_rows(back)) == _rows(df) or _rows(back) == _rows(df)


def test_streamed_activity_without_block_times(spark, data_root, scratch):
    blocks = spark.read.parquet(f"{data_root}/odd/eth_blocks.parquet").limit(0)
    transfers = stream_jobs._transfers_stream(spark, f"{data_root}/odd")
    run = f"{scratch}/stream-no-times"
    got = stream_token_activity(spark, transfers, blocks, f"{run}/state", f"{run}/result", f"{run}/checkpoint")
    tokens = spark.read.parquet(f"{data_root}/odd/eth_token_transfers.parquet").select("token_address").distinct().count()
    assert got.count() == tokens and {r.transfer_dt for r in got.collect()} == {None}
