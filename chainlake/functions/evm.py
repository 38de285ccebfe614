"""EVM-specific column functions: transfer events, bytecode selectors, ABI text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlake.functions.numeric import bind, hex_to_decimal_text, hex_to_long_or_null

# Topic 0 of the Transfer(address,address,uint256) event.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

# Function selectors (first four bytes of the call signature hashes).
TOTAL_SUPPLY = "18160ddd"
BALANCE_OF = "70a08231"
TRANSFER = "a9059cbb"
TRANSFER_FROM = "23b872dd"
APPROVE = "095ea7b3"
ALLOWANCE = "dd62ed3e"
OWNER_OF = "6352211e"
SYMBOL = "95d89b41"
NAME = "06fdde03"
DECIMALS = "313ce567"

ERC20_SELECTORS = (TOTAL_SUPPLY, BALANCE_OF, TRANSFER, TRANSFER_FROM, APPROVE, ALLOWANCE)
ERC721_REQUIRED = (BALANCE_OF, OWNER_OF, APPROVE)
ERC721_ANY_TRANSFER = (TRANSFER, TRANSFER_FROM)


def _opcode_pattern() -> str:
    """One regex alternative per instruction, matched from the start of the code.

    PUSH1..PUSH32 (0x60..0x7f) are followed by 1..32 data bytes which must not
    be read as instructions. PUSH4 (0x63) captures its operand (group 1). A push
    whose data runs past the end consumes the rest, so truncated data is never
    decoded. Any other byte is a one-byte instruction.
    """
    pushes = []
    for n in range(1, 33):
        op = format(0x5F + n, "02x")
        data = f"[0-9a-f]{{{2 * n}}}"
        pushes.append(f"{op}({data})" if n == 4 else f"{op}{data}")
    truncated = "[67][0-9a-f](?:[0-9a-f]{2})*$"
    return "(?:" + "|".join(pushes + [truncated, "[0-9a-f]{2}"]) + ")"


OPCODE_PATTERN = _opcode_pattern()


def code_selectors(bytecode: Column) -> Column:
    """Distinct PUSH4 operands of hex bytecode, sorted, as an array of 8-digit hex strings."""
    body = F.regexp_replace(F.lower(bytecode), "^0x", "")
    ops = F.regexp_extract_all(body, F.lit(OPCODE_PATTERN), 1)
    return F.array_sort(F.array_distinct(F.filter(ops, lambda x: x != "")))


def selector_list(selectors: Column) -> Column:
    """'0x'-prefixed selectors joined with commas (empty text when none)."""
    return F.array_join(F.transform(selectors, lambda s: F.concat(F.lit("0x"), s)), ",")


def is_erc20(selectors: Column) -> Column:
    cond = F.lit(True)
    for s in ERC20_SELECTORS:
        cond = cond & F.array_contains(selectors, s)
    return cond


def is_erc721(selectors: Column) -> Column:
    cond = F.lit(True)
    for s in ERC721_REQUIRED:
        cond = cond & F.array_contains(selectors, s)
    return cond & (F.array_contains(selectors, TRANSFER) | F.array_contains(selectors, TRANSFER_FROM))


def abi_text(result: Column) -> Column:
    """UTF-8 text returned by a call: a dynamic string (offset, length, bytes) or
    one word right-padded with zero bytes; null when malformed, invalid or empty."""
    raw = bind(F.lower(F.regexp_replace(result, "^0[xX]", "")), _text_bytes)
    return bind(F.unhex(raw).cast("string"), lambda text: F.when((text != "") & F.is_valid_utf8(text), text))


def _text_bytes(h: Column) -> Column:
    """Hex digits of the text inside the hex digits ``h`` of a call result."""

    def at_offset(offset: Column) -> Column:
        length = hex_to_long_or_null(F.substr(h, offset * 2 + 1, F.lit(64)))
        return bind(length, lambda n: F.when(
            (n < F.lit(1 << 31)) & (F.length(h) >= offset * 2 + 64 + n * 2),
            F.substr(h, (offset * 2 + 65).cast("int"), (n * 2).cast("int")),
        ))

    offset = hex_to_long_or_null(F.substr(h, F.lit(1), F.lit(64)))
    dynamic = bind(F.when(offset < F.lit(1 << 30), offset), at_offset)
    valid = h.rlike("^([0-9a-f]{2})*$")
    return F.when(valid & (F.length(h) == 64), F.regexp_replace(h, "(00)+$", "")).when(valid & (F.length(h) >= 128), dynamic)


def abi_word_text(result: Column) -> Column:
    """Exact decimal text of a call result that is exactly one 32-byte word."""
    h = F.regexp_replace(result, "^0[xX]", "")
    return F.when(h.rlike("^[0-9a-fA-F]{64}$"), hex_to_decimal_text(h))


def transfer_parts(topics: Column, data: Column) -> Column:
    """Struct (from_address, to_address, value) of a Transfer log, null for other logs.

    The topics followed by the 32-byte words of ``data`` must be exactly
    four items: signature, from, to, value. Fungible transfers have three
    topics and one data word; NFT transfers four topics and no data.
    """
    topic_items = F.when(topics.isNull() | (topics == ""), F.array().cast("array<string>")).otherwise(F.split(topics, ","))
    body = F.regexp_replace(data, "^0x", "")
    data_ok = data.startswith("0x") & body.rlike("^([0-9a-fA-F]{64})*$")
    words = F.regexp_extract_all(body, F.lit("([0-9a-fA-F]{64})"), 1)
    items = F.concat(topic_items, words)
    first_ok = F.lower(F.get(topic_items, 0)) == F.lit(TRANSFER_TOPIC)
    ok = data_ok & first_ok & (F.size(items) == 4)

    def address(i: int) -> Column:
        return F.concat(F.lit("0x"), F.lower(F.substring(F.get(items, i), -40, 40)))

    return F.when(
        ok,
        F.struct(
            address(1).alias("from_address"),
            address(2).alias("to_address"),
            hex_to_decimal_text(F.regexp_replace(F.get(items, 3), "^0[xX]", "")).alias("value"),
        ),
    )
