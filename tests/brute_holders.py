"""Plain-Python holders and token summary: every group meets every matching row, one by one."""

from __future__ import annotations

import re
from collections import defaultdict

from tests.brute_accounts import times


def number(text):
    return float(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text) else None


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def holders(t):
    """Rows (token, name, holder, out value, out count, in value, in count, transactions, balance, supply, share, ranking)."""
    groups = defaultdict(list)
    for r in t["token_transfers"]:
        for side, holder in (("out", r["from_address"]), ("in", r["to_address"])):
            groups[r["token_address"], holder, side].append(number(r["value"]))
    meetings = defaultdict(list)
    for (token, holder, side), values in groups.items():
        for nft in [c["is_erc721"] for c in t["contracts"] if c["address"] == token] or [False]:
            value = 1.0 if nft else total(values)
            out = (value, len(values), 0.0, 0, None if value is None else -value)
            meetings[token, holder].append(out if side == "out" else (0.0, 0, value, len(values), value))
    rows = defaultdict(list)
    for (token, holder), met in meetings.items():
        out_value, out_n, in_value, in_n, balance = (total(x) for x in zip(*met, strict=True))
        if balance is not None and balance > 0:
            for name in [k["name"] for k in t["tokens"] if k["address"] == token] or [None]:
                rows[token].append((token, name, holder, out_value, out_n, in_value, in_n, out_n + in_n, balance))
    for found in rows.values():
        supply = sum(r[8] for r in found)
        ranked = sorted(found, key=lambda r: (-r[8], r[2], r[1] is not None, r[1] or ""))
        yield from ((*r, supply, r[8] / supply, i) for i, r in enumerate(ranked, 1))


def summary(t):
    """One row per token and distinct metadata, from every holder row joined to every matching row of each table."""
    at = times(t["blocks"])
    match = lambda rows, token: [r for r in rows if r["address"] == token] or [{}]
    ranks = lambda name: [r for r in t["rankings"] if r["list_name"] == name]
    groups = defaultdict(lambda: [set(), 0.0, 0])
    for token, _, holder, *_, transactions, balance, _, _, _ in holders(t):
        for k in match(t["tokens"], token):
            for c in match(t["contracts"], token):
                for r20 in match(ranks("erc20_top_500"), token):
                    for r721 in match(ranks("erc721_top_500"), token):
                        time = at.get(k.get("block_number")) or at.get(c.get("block_number"))
                        key = (k.get("symbol") or token, token, k.get("name"), time, k.get("decimals"), c.get("is_erc20"), c.get("is_erc721"), r20.get("ranking"), r721.get("ranking"))
                        group = groups[key]
                        group[0].add(holder)
                        group[1] += balance
                        group[2] += transactions
    return [(*key, len(h), value, n) for key, (h, value, n) in groups.items()]
