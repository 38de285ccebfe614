"""Reorganised blocks against a plain-Python walk along parent hashes, on forks made up for these tests."""

from __future__ import annotations

from collections import Counter, defaultdict

from chainlake.plans.reorganisations import competing_blocks, orphaned_blocks, reached_heights, resolve_reorganisations
from chainlake.schemas import ENTITIES, RAW_SCHEMAS
from chainlake.sources.tables import RawTables, read_table


def expected_orphans(blocks):
    """Depth of every block, children first, and the blocks that a deeper one of their number beats."""
    known = {h: (n, p) for n, h, p in blocks}
    children = defaultdict(list)
    for h, (n, p) in known.items():
        if p in known and known[p][0] == n - 1:
            children[p].append(h)
    depth = {}
    for h in sorted(known, key=lambda h: -known[h][0]):
        depth[h] = max((1 + depth[c] for c in children[h]), default=0)
    deepest = Counter()
    for h, (n, _) in known.items():
        deepest[n] = max(deepest[n], depth[h])
    return {(known[h][0], h) for h in known if depth[h] < deepest[known[h][0]]}


def line(name, first, last, parent):
    """Blocks ``first`` to ``last`` of one branch that starts at ``parent``."""
    return [(n, f"{name}{n}", parent if n == first else f"{name}{n - 1}") for n in range(first, last + 1)]


def test_longest_line_wins(spark):
    blocks = [
        *line("a", 1, 40, None), *line("b", 10, 12, "a9"), *line("c", 11, 15, "b10"), *line("d", 30, 41, "a29"), *line("e", 50, 52, "a49"),
        *line("f", 51, 51, "e50"), *line("g", 60, 60, "x"), *line("h", 60, 60, "y"), (61, "i61", "h60"), (70, "j70", "h60"), (70, "k70", None), (71, "k71", "j69"),
    ]
    frame = spark.createDataFrame([*blocks, *blocks[:30], (12, None, "a11"), (None, "z", None)], "number long, hash string, parent_hash string")
    got = orphaned_blocks(frame).collect()
    assert {tuple(r) for r in got} == expected_orphans(blocks) and len(got) == len(set(got))
    assert (60, "g60") in expected_orphans(blocks)


def test_a_fork_of_a_thousand_blocks_takes_about_ten_rounds(spark):
    blocks = line("a", 1, 2000, None) + line("b", 500, 1499, "a499")
    reached, rounds = reached_heights(competing_blocks(spark.createDataFrame(blocks, "number long, hash string, parent_hash string")))
    assert rounds <= 11
    heights = {r.hash: r.reach for r in reached.collect()}
    assert {heights[f"b{n}"] for n in range(500, 1500)} == {1499} and {heights[f"a{n}"] for n in range(500, 1500)} == {1500}


def made_up_tables(spark):
    """Two blocks of number 5, of which the first goes on; one transaction is in both, at the same place among the logs."""
    rows = {
        "blocks": [{"number": 4, "hash": "p"}, {"number": 5, "hash": "w", "parent_hash": "p"}, {"number": 5, "hash": "o", "parent_hash": "p"},
                   {"number": 5, "hash": "o", "parent_hash": "p"}, {"number": 6, "hash": "n", "parent_hash": "w"}],
        "transactions": [{"hash": h, "block_hash": b, "block_number": 5} for h, b in [("t1", "w"), ("t1", "o"), ("t2", "o"), ("t2", "o"), ("t3", None)]],
        "receipts": [{"transaction_hash": h, "block_hash": b, "block_number": 5} for h, b in [("t1", "w"), ("t1", "o"), ("t2", "o")]],
        "logs": [{"transaction_hash": h, "log_index": i, "block_hash": b, "block_number": 5}
                 for h, i, b in [("t1", 0, "w"), ("t1", 0, "o"), ("t1", 1, "o"), ("t2", 2, "o"), ("t2", 2, "o"), ("t4", 3, "o"), ("t4", 3, None)]],
        "token_transfers": [{"transaction_hash": h, "log_index": i, "block_number": n} for h, i, n in
                            [("t1", 0, 5), ("t1", 1, 5), ("t1", 1, 5), ("t2", 2, 5), ("t2", 2, 6), ("t4", 3, 5), ("t9", 0, 5)]],
        "contracts": [{"address": "c", "block_number": 5}],
        "tokens": [],
    }  # made-up hashes
    return {e: spark.createDataFrame([tuple(r.get(f) for f in RAW_SCHEMAS[e].fieldNames()) for r in rows[e]], RAW_SCHEMAS[e]) for e in ENTITIES}


def test_all_tables_are_written_without_orphaned_blocks(spark, scratch):
    tables, target = made_up_tables(spark), RawTables(f"{scratch}/resolved")
    report = resolve_reorganisations(spark, tables, target)
    assert [tuple(r) for r in report.collect()] == [(5, "o", 3, 2, 5, 3)]
    left = {e: target.read(spark, e) for e in ENTITIES}
    assert sorted(r.hash for r in left["blocks"].collect()) == ["n", "p", "w"]
    assert sorted(r.hash for r in left["transactions"].collect()) == ["t1", "t3"]
    assert [r.transaction_hash for r in left["receipts"].collect()] == ["t1"]
    assert sorted(r.transaction_hash for r in left["logs"].collect()) == ["t1", "t4"]
    transfers = [(r.transaction_hash, r.log_index, r.block_number) for r in left["token_transfers"].collect()]
    assert sorted(transfers) == [("t1", 0, 5), ("t2", 2, 6), ("t4", 3, 5), ("t9", 0, 5)]
    assert left["contracts"].count() == 1 and left["tokens"].count() == 0
    assert orphaned_blocks(left["blocks"]).count() == 0


def test_blocks_of_the_tables(spark, data_root):
    for table_set in ("sf0.1", "odd"):
        blocks = read_table(spark, f"{data_root}/{table_set}", "eth_blocks")
        rows = [tuple(r) for r in blocks.select("number", "hash", "parent_hash").collect()]
        assert {tuple(r) for r in orphaned_blocks(blocks).collect()} == expected_orphans(rows)
