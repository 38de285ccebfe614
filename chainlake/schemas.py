"""Raw table schemas, natural keys and the entity list of a chain.

Column order matters: staged CSV files are read by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven raw entities of a chain, in load order (blocks load last).
ENTITIES = ("transactions", "receipts", "logs", "token_transfers", "contracts", "tokens", "blocks")

_D = T.DecimalType(38, 0)
_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "blocks": _schema(
        ("number", _L), ("hash", _S), ("parent_hash", _S), ("nonce", _S), ("sha3_uncles", _S),
        ("logs_bloom", _S), ("transactions_root", _S), ("state_root", _S), ("receipts_root", _S),
        ("miner", _S), ("difficulty", _D), ("total_difficulty", _D), ("size", _L), ("extra_data", _S),
        ("gas_limit", _L), ("gas_used", _L), ("timestamp", _TS), ("transaction_count", _L),
        ("base_fee_per_gas", _D),
    ),
    "transactions": _schema(
        ("hash", _S), ("nonce", _L), ("block_hash", _S), ("block_number", _L), ("transaction_index", _L),
        ("from_address", _S), ("to_address", _S), ("value", _S), ("gas", _L), ("gas_price", _D),
        ("input", _S), ("block_timestamp", _L), ("max_fee_per_gas", _D), ("max_priority_fee_per_gas", _D),
        ("transaction_type", _L),
    ),
    "receipts": _schema(
        ("transaction_hash", _S), ("transaction_index", _L), ("block_hash", _S), ("block_number", _L),
        ("cumulative_gas_used", _L), ("gas_used", _L), ("contract_address", _S), ("root", _S),
        ("status", _L), ("effective_gas_price", _D),
    ),
    "logs": _schema(
        ("log_index", _L), ("transaction_hash", _S), ("transaction_index", _L), ("block_hash", _S),
        ("block_number", _L), ("address", _S), ("data", _S), ("topics", _S),
    ),
    "token_transfers": _schema(
        ("token_address", _S), ("from_address", _S), ("to_address", _S), ("value", _S),
        ("transaction_hash", _S), ("log_index", _L), ("block_number", _L),
    ),
    "contracts": _schema(
        ("address", _S), ("bytecode", _S), ("function_sighashes", _S), ("is_erc20", _B),
        ("is_erc721", _B), ("block_number", _L),
    ),
    "tokens": _schema(
        ("address", _S), ("symbol", _S), ("name", _S), ("decimals", _D), ("total_supply", _S),
        ("block_number", _L),
    ),
}

# Natural keys (undeclared in storage, enforced by idempotent loads).
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "blocks": ("number",),
    "transactions": ("hash",),
    "receipts": ("transaction_hash",),
    "logs": ("transaction_hash", "log_index"),
    "token_transfers": ("transaction_hash", "log_index"),
    "contracts": ("address",),
    "tokens": ("address",),
}

# Column holding the block number of each entity (used to chunk and to prune).
BLOCK_COLUMN: dict[str, str] = {
    "blocks": "number",
    "transactions": "block_number",
    "receipts": "block_number",
    "logs": "block_number",
    "token_transfers": "block_number",
    "contracts": "block_number",
    "tokens": "block_number",
}


def staged_schema(entity: str) -> T.StructType:
    """Schema of a staged CSV file: block times travel as epoch seconds."""
    fields = []
    for f in RAW_SCHEMAS[entity].fields:
        dt = _L if isinstance(f.dataType, T.TimestampNTZType) else f.dataType
        fields.append(T.StructField(f.name, dt, True))
    return T.StructType(fields)
