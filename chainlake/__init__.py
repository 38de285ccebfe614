"""chainlake: EVM chain ingestion and token analytics on Spark.

The package loads raw chain extracts (blocks, transactions, receipts, logs,
token transfers, contracts, tokens), finds and backfills missing block ranges,
and turns transfers into holder balances, rankings, token summaries and daily
time series, with dashboard views, file exports and pipeline-health reports.

Layout:
  functions/  Column expressions (casts, hex quantities, bytecode, chunk names)
  operators/  Reusable relational building blocks (size-checked joins,
              skew-safe ranking, interval coverage, gap detection)
  sources/    Readers and writers (raw tables, stage files, exports, JDBC,
              node responses)
  plans/      The jobs: models, views, decoders, ingestion, run-log health
  streaming/  Structured Streaming loaders
"""

__version__ = "0.1.0"
