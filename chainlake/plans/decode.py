"""Decoding landed node responses and raw extracts into the raw chain tables.

Responses are JSON-RPC documents stored as text (``rpc_responses``:
request_id, method, params, fetched_at, payload). The decoders parse them
with Spark's JSON functions, pick the latest usable response per key, and
map camelCase members with hex quantities onto the snake_case raw schemas.
Responses that cannot be decoded are set aside by ``invalid_responses``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.functions import evm
from chainlake.functions.numeric import epoch_seconds_to_ntz, hex_to_decimal, hex_to_decimal_text, hex_to_long
from chainlake.sources.tables import read_table

GET_BLOCK = "eth_getBlockByNumber"
GET_RECEIPT = "eth_getTransactionReceipt"
GET_CODE = "eth_getCode"
CALL = "eth_call"

_S = T.StringType()


def _struct(*names: str, **typed: T.DataType) -> T.StructType:
    fields = [T.StructField(n, _S) for n in names]
    fields += [T.StructField(n, t) for n, t in typed.items()]
    return T.StructType(fields)


TX_OBJECT = _struct(
    "hash", "nonce", "blockHash", "blockNumber", "transactionIndex", "from", "to", "value", "gas", "gasPrice",
    "input", "maxFeePerGas", "maxPriorityFeePerGas", "type",
)
BLOCK_OBJECT = _struct(
    "number", "hash", "parentHash", "nonce", "sha3Uncles", "logsBloom", "transactionsRoot", "stateRoot",
    "receiptsRoot", "miner", "difficulty", "totalDifficulty", "size", "extraData", "gasLimit", "gasUsed",
    "timestamp", "baseFeePerGas", transactions=T.ArrayType(_S),  # objects or plain hashes, as text
)
LOG_OBJECT = _struct(
    "logIndex", "transactionHash", "transactionIndex", "blockHash", "blockNumber", "address", "data",
    topics=T.ArrayType(_S),
)
RECEIPT_OBJECT = _struct(
    "transactionHash", "transactionIndex", "blockHash", "blockNumber", "cumulativeGasUsed", "gasUsed",
    "contractAddress", "root", "status", "effectiveGasPrice", logs=T.ArrayType(LOG_OBJECT),
)


def _envelope(result_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("result", result_type), T.StructField("error", _struct("message", code=T.LongType()))])


def _classified(responses: DataFrame) -> DataFrame:
    """Responses with ``_v`` (parsed document) and ``_kind``: ok, unparseable, error or null_result."""
    v = F.try_parse_json(F.col("payload"))
    with_v = responses.withColumn("_v", v)
    err = F.try_variant_get(F.col("_v"), "$.error", "variant")
    res = F.try_variant_get(F.col("_v"), "$.result", "variant")
    kind = (
        F.when(F.col("_v").isNull(), F.lit("unparseable"))
        .when(err.isNotNull() & ~F.is_variant_null(err), F.lit("error"))
        .when(res.isNull() | F.is_variant_null(res), F.lit("null_result"))
        .otherwise(F.lit("ok"))
    )
    return with_v.withColumn("_kind", kind)


def invalid_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be decoded, with the reason and the node's error message."""
    c = _classified(responses)
    return c.where(F.col("_kind") != "ok").select(
        "request_id",
        "method",
        F.col("_kind").alias("reason"),
        F.try_variant_get(F.col("_v"), "$.error.message", "string").alias("error_message"),
    )


def _latest(df: DataFrame, key: Column | str) -> DataFrame:
    """Keep the latest fetched response per key (larger request id on ties).

    An aggregate rather than a window: partial aggregation keeps one
    response per key in each task before the shuffle, so a request fetched
    many times never lands whole in one task.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    cols = df.columns
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "request_id")).alias("_best")
    return df.groupBy(key_col.alias("_latest_key")).agg(best).select("_best.*")


def with_result(responses: DataFrame, method: str | None = None) -> DataFrame:
    """Responses (of one method) that are valid JSON with a non-null result, as ``_result``; what else they hold doesn't matter."""
    result = F.try_variant_get(F.try_parse_json(F.col("payload")), "$.result", "variant")
    found = (responses.where(F.col("method") == method) if method else responses).withColumn("_result", result)
    return found.where(F.col("_result").isNotNull() & ~F.is_variant_null(F.col("_result")))


def _parsed(responses: DataFrame, result_type: T.DataType) -> DataFrame:
    """Responses with their result as a struct ``r``."""
    return responses.select("request_id", "fetched_at", F.from_json("payload", _envelope(result_type))["result"].alias("r"))


def winners(responses: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """The responses that are the latest of their key. Only keys and ids are aggregated, never payloads."""
    best = keyed.groupBy(key).agg(F.max(F.struct("fetched_at", "request_id")).alias("_best"))
    best = best.select(F.col("_best.request_id").alias("_winner"))
    return responses.join(best, responses["request_id"] == best["_winner"], "left_semi")


def _numbered(responses: DataFrame) -> DataFrame:
    """Usable block responses with their block ``number``."""
    number = hex_to_long(F.try_variant_get(F.col("_result"), "$.number", "string"))
    return with_result(responses, GET_BLOCK).withColumn("number", number).where(F.col("number").isNotNull())


def winning_blocks(responses: DataFrame) -> DataFrame:
    """Latest usable block response per block number: request_id, fetched_at, number, r."""
    keyed = _numbered(responses).select("number", "fetched_at", "request_id")
    return _parsed(winners(responses.where(F.col("method") == GET_BLOCK), keyed, "number"), BLOCK_OBJECT).withColumn("number", hex_to_long(F.col("r.number")))


def decode_blocks(responses: DataFrame) -> DataFrame:
    """One raw block row per block number with a usable response.

    Headers are cut out before the latest is chosen, so no transaction is shuffled.
    """
    usable = _numbered(responses).select("request_id", "fetched_at", "number", F.from_json("payload", _envelope(BLOCK_OBJECT))["result"].alias("r"))
    headers = usable.select("request_id", "fetched_at", "number", *_header_columns())
    return _latest(headers, "number").drop("request_id", "fetched_at")


def blocks_from_winners(winners: DataFrame) -> DataFrame:
    """Raw block rows from the winning block responses (``winning_blocks``)."""
    return winners.select("number", *_header_columns())


def _header_columns() -> list[Column]:
    """The raw block columns after ``number``, from a block object ``r``."""
    r = F.col("r")
    return [
        r["hash"].alias("hash"),
        r["parentHash"].alias("parent_hash"),
        r["nonce"].alias("nonce"),
        r["sha3Uncles"].alias("sha3_uncles"),
        r["logsBloom"].alias("logs_bloom"),
        r["transactionsRoot"].alias("transactions_root"),
        r["stateRoot"].alias("state_root"),
        r["receiptsRoot"].alias("receipts_root"),
        r["miner"].alias("miner"),
        hex_to_decimal(r["difficulty"]).alias("difficulty"),
        hex_to_decimal(r["totalDifficulty"]).alias("total_difficulty"),
        hex_to_long(r["size"]).alias("size"),
        r["extraData"].alias("extra_data"),
        hex_to_long(r["gasLimit"]).alias("gas_limit"),
        hex_to_long(r["gasUsed"]).alias("gas_used"),
        epoch_seconds_to_ntz(hex_to_long(r["timestamp"])).alias("timestamp"),
        F.when(r["transactions"].isNotNull(), F.size(r["transactions"]).cast("long")).alias("transaction_count"),
        hex_to_decimal(r["baseFeePerGas"]).alias("base_fee_per_gas"),
        ]


def decode_transactions(responses: DataFrame) -> DataFrame:
    """One raw transaction row per transaction inside the winning block responses."""
    return transactions_from_winners(winning_blocks(responses))


def transactions_from_winners(winners: DataFrame) -> DataFrame:
    """Raw transaction rows from the winning block responses."""
    b = winners.select(hex_to_long(F.col("r.timestamp")).alias("_block_ts"), F.explode("r.transactions").alias("_text"))
    # A transaction given by its hash alone has nothing to decode.
    b = b.where(F.col("_text").startswith("{")).select("_block_ts", F.from_json("_text", TX_OBJECT).alias("t"))
    t = F.col("t")
    return b.select(
        t["hash"].alias("hash"),
        hex_to_long(t["nonce"]).alias("nonce"),
        t["blockHash"].alias("block_hash"),
        hex_to_long(t["blockNumber"]).alias("block_number"),
        hex_to_long(t["transactionIndex"]).alias("transaction_index"),
        t["from"].alias("from_address"),
        t["to"].alias("to_address"),
        hex_to_decimal_text(t["value"]).alias("value"),
        hex_to_long(t["gas"]).alias("gas"),
        hex_to_decimal(t["gasPrice"]).alias("gas_price"),
        t["input"].alias("input"),
        F.col("_block_ts").alias("block_timestamp"),
        hex_to_decimal(t["maxFeePerGas"]).alias("max_fee_per_gas"),
        hex_to_decimal(t["maxPriorityFeePerGas"]).alias("max_priority_fee_per_gas"),
        hex_to_long(t["type"]).alias("transaction_type"),
    )


def transaction_hashes(transactions: DataFrame) -> DataFrame:
    """Keys for the receipt step: the distinct transaction hashes."""
    return transactions.select(F.col("hash").alias("_tx_hash")).where(F.col("_tx_hash").isNotNull()).distinct()


def winning_receipts(responses: DataFrame, transactions: DataFrame) -> DataFrame:
    """Latest usable receipt per hash of a decoded transaction."""
    found = with_result(responses, GET_RECEIPT)
    found = found.select("request_id", "fetched_at", F.try_variant_get("_result", "$.transactionHash", "string").alias("_hash"))
    keys = transaction_hashes(transactions)
    keyed = found.join(keys, found["_hash"] == keys["_tx_hash"], "left_semi")
    return _parsed(winners(responses.where(F.col("method") == GET_RECEIPT), keyed, "_hash"), RECEIPT_OBJECT)


def decode_receipts(responses: DataFrame, transactions: DataFrame) -> DataFrame:
    """One raw receipt row per decoded transaction with a usable receipt response."""
    return receipts_from_winners(winning_receipts(responses, transactions))


def receipts_from_winners(winners: DataFrame) -> DataFrame:
    r = F.col("r")
    return winners.select(
        r["transactionHash"].alias("transaction_hash"),
        hex_to_long(r["transactionIndex"]).alias("transaction_index"),
        r["blockHash"].alias("block_hash"),
        hex_to_long(r["blockNumber"]).alias("block_number"),
        hex_to_long(r["cumulativeGasUsed"]).alias("cumulative_gas_used"),
        hex_to_long(r["gasUsed"]).alias("gas_used"),
        r["contractAddress"].alias("contract_address"),
        r["root"].alias("root"),
        hex_to_long(r["status"]).alias("status"),
        hex_to_decimal(r["effectiveGasPrice"]).alias("effective_gas_price"),
    )


def decode_logs(responses: DataFrame, transactions: DataFrame) -> DataFrame:
    """One raw log row per log inside the chosen receipts."""
    return logs_from_winners(winning_receipts(responses, transactions))


def logs_from_winners(winners: DataFrame) -> DataFrame:
    lg = winners.select(F.explode("r.logs").alias("l"))
    l = F.col("l")
    return lg.select(
        hex_to_long(l["logIndex"]).alias("log_index"),
        l["transactionHash"].alias("transaction_hash"),
        hex_to_long(l["transactionIndex"]).alias("transaction_index"),
        l["blockHash"].alias("block_hash"),
        hex_to_long(l["blockNumber"]).alias("block_number"),
        l["address"].alias("address"),
        l["data"].alias("data"),
        F.array_join(l["topics"], ",").alias("topics"),
    )


def extract_token_transfers(logs: DataFrame) -> DataFrame:
    """Token transfers (fungible and NFT) decoded from raw logs alone.

    Logs of other events, or with more data than the three words a transfer can have, leave
    before their data is taken apart.
    """
    transfer = F.lower(F.substring("topics", 1, len(evm.TRANSFER_TOPIC))) == evm.TRANSFER_TOPIC
    logs = logs.where(transfer & (F.length("data") <= 2 + 3 * 64))
    parts = evm.transfer_parts(F.col("topics"), F.col("data"))
    return logs.select(F.col("address").alias("token_address"), parts.alias("_t"), "transaction_hash", "log_index", "block_number").where(
        F.col("_t").isNotNull()
    ).select(
        "token_address",
        F.col("_t.from_address").alias("from_address"),
        F.col("_t.to_address").alias("to_address"),
        F.col("_t.value").alias("value"),
        "transaction_hash",
        "log_index",
        "block_number",
    )


def contract_addresses(receipts: DataFrame) -> DataFrame:
    """Distinct (address, block_number) of contracts created by transactions."""
    return receipts.where(F.col("contract_address").isNotNull()).select(
        F.col("contract_address").alias("address"), "block_number"
    ).distinct()


def classify_code(df: DataFrame, bytecode: str = "bytecode") -> DataFrame:
    """Add function_sighashes, is_erc20 and is_erc721 computed from hex bytecode (null code gives nulls)."""
    sel = evm.code_selectors(F.col(bytecode))
    has_code = F.col(bytecode).isNotNull()
    return (
        df.withColumn("_sel", sel)
        .withColumn("function_sighashes", F.when(has_code, evm.selector_list(F.col("_sel"))))
        .withColumn("is_erc20", F.when(has_code, evm.is_erc20(F.col("_sel"))))
        .withColumn("is_erc721", F.when(has_code, evm.is_erc721(F.col("_sel"))))
        .drop("_sel")
    )


def classify_contract_code(contracts: DataFrame) -> DataFrame:
    """Contracts with selectors and ERC flags recomputed from their stored bytecode."""
    base = contracts.select("address", "bytecode", "block_number")
    return classify_code(base).select("address", "bytecode", "function_sighashes", "is_erc20", "is_erc721", "block_number")


def _first_param(params: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(params), "$[0]", "string")


def decode_contracts(responses: DataFrame, receipts: DataFrame) -> DataFrame:
    """Raw contract rows for created contracts whose code was fetched."""
    code = with_result(responses, GET_CODE).select(
        "request_id",
        "fetched_at",
        _first_param(F.col("params")).alias("_address"),
        F.try_variant_get(F.col("_result"), "$", "string").alias("bytecode"),
    ).where(F.col("bytecode").isNotNull() & F.col("_address").isNotNull())
    code = _latest(code, "_address")
    created = contract_addresses(receipts)
    j = created.join(code, created["address"] == code["_address"], "inner")
    return classify_code(j.select("address", "bytecode", "block_number")).select(
        "address", "bytecode", "function_sighashes", "is_erc20", "is_erc721", "block_number"
    )


def token_addresses(contracts: DataFrame) -> DataFrame:
    """Contracts flagged ERC-20 or ERC-721 (null counts as false)."""
    flag = F.coalesce(F.col("is_erc20"), F.lit(False)) | F.coalesce(F.col("is_erc721"), F.lit(False))
    return contracts.where(flag).select("address", "block_number")


def decode_tokens(responses: DataFrame, contracts: DataFrame) -> DataFrame:
    """Symbol, name, decimals and total supply of tokens from their call responses.

    The latest response per (address, selector) decides; errors, null or
    empty results and malformed data give null.
    """
    calls = _classified(responses.where(F.col("method") == CALL))
    call0 = F.try_variant_get(F.try_parse_json(F.col("params")), "$[0]", "variant")
    calls = calls.select(
        "request_id",
        "fetched_at",
        F.try_variant_get(call0, "$.to", "string").alias("_address"),
        F.lower(F.regexp_replace(F.try_variant_get(call0, "$.data", "string"), "^0[xX]", "")).alias("_selector"),
        F.when(F.col("_kind") == "ok", F.try_variant_get(F.col("_v"), "$.result", "string")).alias("_result"),
    ).where(F.col("_address").isNotNull())
    latest = _latest(calls, F.struct("_address", "_selector"))
    per_token = latest.groupBy("_address").agg(
        F.max(F.when(F.col("_selector") == evm.SYMBOL, evm.abi_text(F.col("_result")))).alias("symbol"),
        F.max(F.when(F.col("_selector") == evm.NAME, evm.abi_text(F.col("_result")))).alias("name"),
        F.max(F.when(F.col("_selector") == evm.DECIMALS, evm.abi_word_text(F.col("_result")).try_cast("decimal(38,0)"))).alias("decimals"),
        F.max(F.when(F.col("_selector") == evm.TOTAL_SUPPLY, evm.abi_word_text(F.col("_result")))).alias("total_supply"),
    )
    tokens = token_addresses(contracts).distinct()
    return tokens.join(per_token, tokens["address"] == per_token["_address"], "inner").select(
        "address", "symbol", "name", "decimals", "total_supply", "block_number"
    )


# ---------------------------------------------------------------- jobs

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rpc_responses")


def decode_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_blocks(_responses(spark, tables_dir))


def decode_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_transactions(_responses(spark, tables_dir))


def decode_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _responses(spark, tables_dir)
    return decode_receipts(r, decode_transactions(r))


def decode_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _responses(spark, tables_dir)
    return decode_logs(r, decode_transactions(r))


def extract_token_transfers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_token_transfers(read_table(spark, tables_dir, "eth_logs"))


def contract_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_addresses(read_table(spark, tables_dir, "eth_receipts"))


def decode_contracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_contracts(_responses(spark, tables_dir), read_table(spark, tables_dir, "eth_receipts"))


def classify_contract_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_contract_code(read_table(spark, tables_dir, "eth_contracts"))


def token_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_addresses(read_table(spark, tables_dir, "eth_contracts"))


def decode_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_tokens(_responses(spark, tables_dir), read_table(spark, tables_dir, "eth_contracts"))


def invalid_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_responses(_responses(spark, tables_dir))
