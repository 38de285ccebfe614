"""Plain-Python decoding of node responses, written independently of the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq

TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def classify(payload):
    try:
        doc = json.loads(payload)
    except Exception:
        return "unparseable", None
    if isinstance(doc, dict) and "error" in doc:
        return "error", doc
    if not isinstance(doc, dict) or doc.get("result") is None:
        return "null_result", doc
    return "ok", doc


def qint(h):
    if h is None:
        return None
    body = h[2:] if h[:2] in ("0x", "0X") else h
    try:
        return int(body, 16) if body else None
    except ValueError:
        return None


def qlong(h):
    v = qint(h)
    return v if v is not None and v < 2**63 else None


def qdec(h):
    v = qint(h)
    return Decimal(v) if v is not None and v < 10**38 else None


def latest(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        cur = best.get(k)
        if cur is None or (r["fetched_at"], r["request_id"]) > (cur["fetched_at"], cur["request_id"]):
            best[k] = r
    return best


def winning_blocks(responses):
    rows = []
    for r in responses:
        if r["method"] != "eth_getBlockByNumber":
            continue
        kind, doc = classify(r["payload"])
        if kind == "ok" and isinstance(doc["result"], dict) and qlong(doc["result"].get("number")) is not None:
            rows.append({**r, "res": doc["result"]})
    return latest(rows, lambda r: qlong(r["res"]["number"]))


def blocks(responses):
    out = []
    for n, r in winning_blocks(responses).items():
        b = r["res"]
        ts = qlong(b.get("timestamp"))
        out.append((
            n, b.get("hash"), b.get("parentHash"), b.get("nonce"), b.get("sha3Uncles"), b.get("logsBloom"),
            b.get("transactionsRoot"), b.get("stateRoot"), b.get("receiptsRoot"), b.get("miner"), qdec(b.get("difficulty")),
            qdec(b.get("totalDifficulty")), qlong(b.get("size")), b.get("extraData"), qlong(b.get("gasLimit")),
            qlong(b.get("gasUsed")), None if ts is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts),
            None if b.get("transactions") is None else len(b["transactions"]), qdec(b.get("baseFeePerGas")),
        ))
    return out


def transactions(responses):
    out = []
    for r in winning_blocks(responses).values():
        b = r["res"]
        for t in b.get("transactions") or []:
            v = qint(t.get("value"))
            out.append((
                t.get("hash"), qlong(t.get("nonce")), t.get("blockHash"), qlong(t.get("blockNumber")),
                qlong(t.get("transactionIndex")), t.get("from"), t.get("to"), None if v is None else str(v),
                qlong(t.get("gas")), qdec(t.get("gasPrice")), t.get("input"), qlong(b.get("timestamp")),
                qdec(t.get("maxFeePerGas")), qdec(t.get("maxPriorityFeePerGas")), qlong(t.get("type")),
            ))
    return out


def winning_receipts(responses):
    hashes = {t[0] for t in transactions(responses)}
    rows = []
    for r in responses:
        if r["method"] != "eth_getTransactionReceipt":
            continue
        kind, doc = classify(r["payload"])
        if kind == "ok" and isinstance(doc["result"], dict) and doc["result"].get("transactionHash") in hashes:
            rows.append({**r, "res": doc["result"]})
    return latest(rows, lambda r: r["res"]["transactionHash"])


def receipts(responses):
    out = []
    for r in winning_receipts(responses).values():
        x = r["res"]
        out.append((
            x.get("transactionHash"), qlong(x.get("transactionIndex")), x.get("blockHash"), qlong(x.get("blockNumber")),
            qlong(x.get("cumulativeGasUsed")), qlong(x.get("gasUsed")), x.get("contractAddress"), x.get("root"),
            qlong(x.get("status")), qdec(x.get("effectiveGasPrice")),
        ))
    return out


def logs(responses):
    out = []
    for r in winning_receipts(responses).values():
        for lg in r["res"].get("logs") or []:
            topics = lg.get("topics")
            out.append((
                qlong(lg.get("logIndex")), lg.get("transactionHash"), qlong(lg.get("transactionIndex")), lg.get("blockHash"),
                qlong(lg.get("blockNumber")), lg.get("address"), lg.get("data"), None if topics is None else ",".join(topics),
            ))
    return out


def transfers_from_logs(log_rows):
    out = []
    for lg in log_rows:
        topics = lg["topics"]
        items = [] if not topics else topics.split(",")
        if not items or items[0].lower() != TRANSFER_TOPIC:
            continue
        data = lg["data"]
        if data is None or not data.startswith("0x"):
            continue
        body = data[2:]
        if len(body) % 64 or any(c not in "0123456789abcdefABCDEF" for c in body):
            continue
        items = items + [body[i:i + 64] for i in range(0, len(body), 64)]
        if len(items) != 4:
            continue
        value = items[3][2:] if items[3][:2] in ("0x", "0X") else items[3]
        out.append((
            lg["address"], "0x" + items[1][-40:].lower(), "0x" + items[2][-40:].lower(), str(int(value, 16)),
            lg["transaction_hash"], lg["log_index"], lg["block_number"],
        ))
    return out


def selectors(code):
    """PUSH4 operands, reading the code one instruction at a time."""
    if code is None:
        return None
    body = code.lower()
    body = body[2:] if body.startswith("0x") else body
    raw = bytes.fromhex(body[: len(body) // 2 * 2])
    found, i = set(), 0
    while i < len(raw):
        op = raw[i]
        if 0x60 <= op <= 0x7F:
            n = op - 0x5F
            if i + 1 + n > len(raw):
                break
            if n == 4:
                found.add(raw[i + 1:i + 5].hex())
            i += 1 + n
        else:
            i += 1
    return sorted(found)


def flags(sel):
    if sel is None:
        return None, None, None
    s = set(sel)
    erc20 = {"18160ddd", "70a08231", "a9059cbb", "23b872dd", "095ea7b3", "dd62ed3e"} <= s
    erc721 = {"70a08231", "6352211e", "095ea7b3"} <= s and bool({"a9059cbb", "23b872dd"} & s)
    return ",".join("0x" + x for x in sel), erc20, erc721


def abi_text(result):
    if result is None:
        return None
    h = result[2:] if result[:2] in ("0x", "0X") else result
    try:
        raw = bytes.fromhex(h)
    except ValueError:
        return None
    if len(raw) == 32:
        data = raw.rstrip(b"\0")
    elif len(raw) >= 64:
        off = int.from_bytes(raw[:32], "big")
        if off + 32 > len(raw):
            return None
        n = int.from_bytes(raw[off:off + 32], "big")
        if off + 32 + n > len(raw):
            return None
        data = raw[off + 32:off + 32 + n]
    else:
        return None
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text or None


def abi_word(result):
    if result is None:
        return None
    h = result[2:] if result[:2] in ("0x", "0X") else result
    if len(h) != 64:
        return None
    try:
        return int(h, 16)
    except ValueError:
        return None


def tokens(responses, contracts):
    calls = []
    for r in responses:
        if r["method"] != "eth_call":
            continue
        try:
            p0 = json.loads(r["params"])[0]
        except Exception:
            continue
        if not isinstance(p0, dict) or p0.get("to") is None:
            continue
        kind, doc = classify(r["payload"])
        res = doc.get("result") if kind == "ok" and isinstance(doc.get("result"), str) else None
        sel = (p0.get("data") or "").lower().removeprefix("0x")
        calls.append({**r, "addr": p0["to"], "sel": sel, "res": res})
    best = latest(calls, lambda r: (r["addr"], r["sel"]))
    by_addr: dict[str, dict] = {}
    for (a, s), r in best.items():
        by_addr.setdefault(a, {})[s] = r["res"]
    out = set()
    for c in contracts:
        if not (c["is_erc20"] or c["is_erc721"]) or c["address"] not in by_addr:
            continue
        got = by_addr[c["address"]]
        dec = abi_word(got.get("313ce567"))
        supply = abi_word(got.get("18160ddd"))
        out.add((
            c["address"], abi_text(got.get("95d89b41")), abi_text(got.get("06fdde03")),
            Decimal(dec) if dec is not None and dec < 10**38 else None, None if supply is None else str(supply), c["block_number"],
        ))
    return sorted(out, key=str)
