"""Plain-Python versions of the audits, owners, usage and exact accounts, over rows as dictionaries."""

from __future__ import annotations

import re
from collections import defaultdict


def distinct(rows):
    return {tuple(r.items()): r for r in rows}.values()


def is_whole(text):
    return text is not None and re.fullmatch("[0-9]+", text) is not None


def times(blocks):
    best = {}
    for b in blocks:
        if b["number"] is not None and (b["number"] not in best or b["hash"] < best[b["number"]][0]):
            best[b["number"]] = (b["hash"], b["timestamp"])
    return {n: ts for n, (_, ts) in best.items()}


def audit(t):
    out = set()
    for b in t["blocks"]:
        h = b["hash"]
        receipts = [r for r in t["receipts"] if r["block_hash"] == h]
        created = {r["contract_address"] for r in receipts} - {None}
        known = {c["address"] for c in t["contracts"]}
        flagged = {c["address"] for c in t["contracts"] if c["is_erc20"] or c["is_erc721"]}
        described = {c["address"] for c in t["tokens"]}
        row = (
            len({x["hash"] for x in t["transactions"] if x["block_hash"] == h}), len({r["transaction_hash"] for r in receipts}),
            len(created - known), len((created & flagged) - described),
        )
        n = b["transaction_count"]
        if n is None or row != (n, n, 0, 0):
            out.add((b["number"], h, n, *row))
    return out


def owners(t):
    nfts = {c["address"] for c in t["contracts"] if c["is_erc721"]}
    at = times(t["blocks"])
    moves = defaultdict(list)
    for r in distinct(t["token_transfers"]):
        if r["token_address"] in nfts and r["value"] is not None:
            moves[r["token_address"], r["value"]].append((r["block_number"], r["log_index"], r["transaction_hash"], r["to_address"], r["from_address"]))
    return {(*key, max(m)[3], max(m)[0], at.get(max(m)[0]), len(m)) for key, m in moves.items()}


def usage(t):
    results = defaultdict(list)
    for r in t["receipts"]:
        results[r["transaction_hash"]].append(r)
    calls = defaultdict(set)
    for x in t["transactions"]:
        if x["to_address"] is not None and re.match("0x[0-9a-fA-F]{8}", x["input"] or ""):
            calls[x["to_address"], x["input"][:10].lower()].add((x["hash"], x["from_address"]))
    out = set()
    for key, c in calls.items():
        hashes = {h for h, _ in c}
        gas = [max(g) for h in hashes if (g := [r["gas_used"] for r in results[h] if r["gas_used"] is not None])]
        failed = sum(any(r["status"] == 0 for r in results[h]) for h in hashes)
        out.add((*key, len(hashes), len({a for _, a in c}), failed, sum(gas) if gas else None))
    return out


def statements(t):
    nfts = {c["address"] for c in t["contracts"] if c["is_erc721"]}
    at = times(t["blocks"])
    flows = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in distinct(t["token_transfers"]):
        ts = at.get(r["block_number"])
        if ts is not None and is_whole(r["value"]) and r["token_address"] not in nfts:
            month = ts.date().replace(day=1)
            flows[r["token_address"], r["to_address"]][month][0] += int(r["value"])
            flows[r["token_address"], r["from_address"]][month][1] += int(r["value"])
    out = set()
    for key, months in flows.items():
        balance = 0
        for month, (received, sent) in sorted(months.items()):
            before, balance = balance, balance + received - sent
            out.add((*key, month, *map(str, (before, received, sent, balance))))
    return out


def flows(t):
    results, prices = defaultdict(list), defaultdict(list)
    for r in t["receipts"]:
        results[r["transaction_hash"]].append(r)
    for x in t["transactions"]:
        prices[x["hash"]].append(x["gas_price"])
    greatest = lambda values: max((v for v in values if v is not None), default=None)
    out = defaultdict(lambda: [set(), 0, 0, 0])
    for h, sender, receiver, value in {(x["hash"], x["from_address"], x["to_address"], x["value"]) for x in t["transactions"]}:
        receiver = receiver or greatest(r["contract_address"] for r in results[h])
        amount = int(value) if is_whole(value) and all(r["status"] != 0 for r in results[h]) else 0
        out[sender][0].add(h)
        out[sender][1] += amount
        if receiver is not None:
            out[receiver][2] += amount
    for h, sender in {(x["hash"], x["from_address"]) for x in t["transactions"]}:
        gas = greatest(r["gas_used"] for r in results[h])
        price = greatest(r["effective_gas_price"] for r in results[h])
        price = greatest(prices[h]) if price is None else price
        out[sender][3] += int(gas) * int(price) if gas is not None and price is not None else 0
    return {(a, len(hashes), *map(str, (sent, received, fees, received - sent - fees))) for a, (hashes, sent, received, fees) in out.items()}
