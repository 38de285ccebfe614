"""Asking a node for everything that chunks of blocks need."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions import evm
from chainlake.plans import decode as dec
from chainlake.session import materialize_in_checkpoint_dir
from chainlake.sources.rpc import Node, land, landed
from chainlake.sources.tables import BUCKET, BUCKET_BLOCKS, buckets_of

TOKEN_CALLS = [f"0x{s}" for s in (evm.SYMBOL, evm.NAME, evm.DECIMALS, evm.TOTAL_SUPPLY)]
ANSWER_COLUMNS = ["request_id", "method", "params", "fetched_at", "payload"]


def call_key(address: Column, data: Column) -> Column:
    return F.concat_ws(" ", address, data)


def fetch_missing_data(chunks: DataFrame, node: Node, ledger: str) -> DataFrame:
    """Answers for the blocks of ``chunks`` (``chunk_start, chunk_end``): ``request_id, method, params, fetched_at, payload``.

    Each answer tells what to ask next: blocks first, then receipts of their transactions, code of the
    contracts that those created, and four calls to each contract that is a token. All responses are kept in ``ledger``, where a later
    run finds them, whatever chunks it is for; only requests without a usable answer are sent again. A response is
    usable if it is valid JSON with a result; of several, the latest counts.
    """
    spark = chunks.sparkSession
    buckets = buckets_of((r.chunk_start, r.chunk_end) for r in chunks.select("chunk_start", "chunk_end").collect())

    def answers(method: str, requests: DataFrame) -> DataFrame:
        usable = dec.with_result(landed(spark, ledger), method)
        if method in (dec.GET_BLOCK, dec.GET_RECEIPT):  # a contract may have been asked for with another block
            usable = usable.where(F.col(BUCKET).isin(buckets))
        return usable.join(requests.select("key"), "key", "left_semi")

    def ask(method: str, keys: DataFrame, params: Column) -> DataFrame:
        """The latest usable answer to each request, with its ``key``, ``_result`` and block range."""
        requests = keys.groupBy("key").agg(F.min(BUCKET).cast("int").alias(BUCKET))
        requests = materialize_in_checkpoint_dir(requests.select(F.lit(method).alias("method"), "key", params.alias("params"), BUCKET), "requests")
        land(node(requests.join(answers(method, requests).select("key"), "key", "left_anti")), ledger)
        found = answers(method, requests)
        return dec.winners(found, found.select("key", "fetched_at", "request_id"), "key")

    numbers = chunks.select(F.explode(F.sequence("chunk_start", "chunk_end")).alias("number"))
    blocks = ask(
        dec.GET_BLOCK, numbers.select(F.col("number").cast("string").alias("key"), F.floor(F.col("number") / BUCKET_BLOCKS).alias(BUCKET)),
        F.format_string('["0x%x", true]', F.col("key").cast("long")),
    )
    listed = F.from_json("payload", "struct<result: struct<transactions: array<string>>>")["result"]["transactions"]
    transaction = blocks.select(F.explode(listed).alias("t"), BUCKET)
    tx_hash = F.when(F.col("t").startswith("{"), F.get_json_object("t", "$.hash")).otherwise(F.col("t"))
    hashes = transaction.select(tx_hash.alias("key"), BUCKET).where("key is not null")
    receipts = ask(dec.GET_RECEIPT, hashes, F.format_string('["%s"]', "key"))
    created = receipts.select(F.try_variant_get("_result", "$.contractAddress", "string").alias("key"), BUCKET).where("key is not null")
    code = ask(dec.GET_CODE, created, F.format_string('["%s", "latest"]', "key"))
    contracts = dec.classify_code(code.select("key", BUCKET, F.try_variant_get("_result", "$", "string").alias("bytecode")))
    tokens = contracts.where("is_erc20 or is_erc721").select("key", BUCKET, F.explode(F.array(*map(F.lit, TOKEN_CALLS))).alias("data"))
    address, data = (F.split("key", " ")[i] for i in range(2))
    calls = ask(dec.CALL, tokens.select(call_key(F.col("key"), F.col("data")).alias("key"), BUCKET), F.format_string('[{"to": "%s", "data": "%s"}, "latest"]', address, data))
    return reduce(DataFrame.union, (a.select(*ANSWER_COLUMNS) for a in (blocks, receipts, code, calls)))
