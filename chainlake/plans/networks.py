"""How tokens spread from account to account, and which tokens share their holders."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.exact import ExactSum, limbs_needed
from chainlake.operators.ranking import number_within_groups
from chainlake.plans.models import TRANSFER_COLUMNS
from chainlake.plans.usage import nft_contracts
from chainlake.session import materialize_in_checkpoint_dir
from chainlake.sources.tables import read_table

#: Tokens are minted from this address.
MINT = "0x" + "0" * 40

SLICE = ["token_address", "slice"]
REACHED = "token_address string, slice long, address string, hops long, first_block long"


def _follow(source: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Accounts reached in each slice of a token's transfers, which come in order of time.

    Rows with ``hops`` come first in their slice and name accounts that had the token before it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in REACHED.split(", ")]
        at = now = None
        held, found, arriving = {}, {}, []
        for batch in batches:
            done = []
            for token, part, block, log, sender, receiver, hops in batch.itertuples(index=False, name=None):
                if (token, part) != at:
                    done += [(*at, address, *how) for address, how in found.items()] if at else []
                    at, now, held, found, arriving = (token, part), None, {source: 0}, {}, []
                if hops:
                    held[receiver] = min(hops, held.get(receiver, hops))
                    continue
                if (block, log) != now:  # what arrives at one moment can be passed on only later
                    for address, n in arriving:
                        held[address] = min(n, held.get(address, n))
                    now, arriving = (block, log), []
                if sender in held:
                    n = held[sender] + 1
                    arriving.append((receiver, n))
                    least, first = found.get(receiver, (n, block))
                    found[receiver] = (min(n, least), first)
            yield pd.DataFrame(done, columns=names)
        if at:
            yield pd.DataFrame([(*at, address, *how) for address, how in found.items()], columns=names)

    return run


def _reached(moves: DataFrame, source: str) -> DataFrame:
    moves = moves.select(*SLICE, "block_number", "log_index", "from_address", "to_address", "hops")
    ordered = moves.repartition(*SLICE).sortWithinPartitions(*SLICE, "block_number", "log_index")
    return materialize_in_checkpoint_dir(ordered.mapInPandas(_follow(source), REACHED), "reached")


def trace_token_flows(transfers: DataFrame, source: str = MINT, slice_rows: int = 1_000_000, span_blocks: int = 1_000) -> DataFrame:
    """Accounts that tokens reached from ``source`` through any number of later transfers.

    Returns ``token_address, address, hops, first_block``: the fewest transfers that lead there, and the block of the
    first arrival. Each transfer must come after the one before it, by block and log index. Amounts don't matter.

    The transfers of a token are cut into slices of time with about ``slice_rows`` rows. One pass over a slice in order
    of time follows chains of any length within it. Accounts reached in a slice are then carried into the later slices
    in which they send, and only slices that learn of a new or shorter way are passed over again. That takes
    as many rounds as the longest chain has changes of slice, not one for each of its transfers.
    """
    moves = transfers.select("token_address", "from_address", "to_address", "block_number", "log_index").dropna()
    moves = moves.withColumn("span", F.floor(F.col("block_number") / span_blocks))
    earlier = Window.partitionBy("token_address").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    slices = moves.groupBy("token_address", "span").agg(F.count("*").alias("n")).select("token_address", "span", F.floor(before / slice_rows).alias("slice"))
    moves = materialize_in_checkpoint_dir(moves.join(slices, ["token_address", "span"]).drop("span").withColumn("hops", F.lit(0).cast("long")), "moves")

    reached = _reached(moves, source)
    senders = moves.where("slice > 0").select(*SLICE, F.col("from_address").alias("address")).distinct()
    senders = materialize_in_checkpoint_dir(senders.withColumn("sends", F.lit(True)), "senders")
    account = Window.partitionBy("token_address", "address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = None
    while True:
        known = reached.select(*SLICE, "address", "hops").unionByName(senders, allowMissingColumns=True)
        known = known.groupBy(*SLICE, "address").agg(F.min("hops").alias("hops"), F.max("sends").alias("sends"))
        entries = known.withColumn("hops", F.min("hops").over(account)).where("sends and hops is not null").drop("sends")
        entries = materialize_in_checkpoint_dir(entries, "entries")
        news = entries if carried is None else entries.subtract(carried)
        if news.isEmpty():
            return reached.groupBy("token_address", "address").agg(F.min("hops").alias("hops"), F.min("first_block").alias("first_block"))
        again = moves.join(news.select(*SLICE).distinct(), SLICE, "left_semi")
        arrivals = news.select(*SLICE, F.lit("").alias("from_address"), F.col("address").alias("to_address"), F.lit(-1).alias("block_number"), F.lit(-1).alias("log_index"), "hops")
        more = _reached(again.unionByName(arrivals), source)
        best = reached.unionByName(more).groupBy(*SLICE, "address").agg(F.min("hops").alias("hops"), F.min("first_block").alias("first_block"))
        reached, carried = materialize_in_checkpoint_dir(best, "reached"), entries


def token_holdings(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Accounts that received more of a token than they sent, exactly: ``token_address, address``.

    A transfer of an NFT counts as one unit, whatever its value; other values that aren't whole numbers count as nothing.
    """
    nfts = nft_contracts(contracts).withColumn("nft", F.lit(True))
    whole = F.when(F.col("value").rlike("^[0-9]+$"), F.col("value")).otherwise("0")
    moves = transfers.select(*TRANSFER_COLUMNS).distinct().join(nfts, "token_address", "left")
    moves = moves.select("token_address", "from_address", "to_address", F.when(F.col("nft"), "1").otherwise(whole).alias("amount"))
    net = ExactSum("net", limbs_needed(transfers.where(F.col("value").rlike("^[0-9]+$")), F.col("value")))
    legs = F.explode(F.array(F.struct(F.col("to_address").alias("address"), F.lit(1).alias("sign")), F.struct(F.col("from_address").alias("address"), F.lit(-1).alias("sign"))))
    signed = moves.select("token_address", "amount", legs.alias("leg")).select("token_address", "leg.*", *net.of_digits(F.col("amount")))
    signed = signed.select("token_address", "address", *((F.col(c) * F.col("sign")).cast("decimal(38,0)").alias(c) for c in net.columns))
    return signed.groupBy("token_address", "address").agg(*net.total()).where(net.is_positive()).select("token_address", "address")


def _count_pairs(side: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Accounts shared by each pair of tokens, counted in one table of ``side`` by ``side`` tokens after the other."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, counts = None, np.zeros((side, side), np.int64)

        def counted() -> pd.DataFrame:
            pairs = np.triu(counts, 1) if at[0] == at[1] else counts
            a, b = np.nonzero(pairs)
            return pd.DataFrame({"a": a + at[0] * side + 1, "b": b + at[1] * side + 1, "shared_holders": pairs[a, b]})

        for batch in batches:
            for first, second, ours, theirs in batch.itertuples(index=False, name=None):
                if (first, second) != at:
                    if at:
                        yield counted()
                        counts[:] = 0
                    at = (first, second)
                counts[ours[:, None], theirs] += 1
        if at:
            yield counted()

    return run


def token_overlap(transfers: DataFrame, contracts: DataFrame, side: int = 1024) -> DataFrame:
    """Pairs of tokens with holders in common: ``token_a, token_b, holders_a, holders_b, shared_holders, similarity``.

    Similarity is the part of the holders of either token that hold both.

    Tokens are numbered from the most widely held on and taken in blocks of ``side``, 32,768 at most. An account is listed once for each
    two blocks of which it holds tokens, not for each two tokens, and one task counts all accounts of two blocks, so that
    every pair leaves it once. So an exchange that holds thousands of tokens, and pairs that millions hold, stay cheap.
    """
    holdings = materialize_in_checkpoint_dir(token_holdings(transfers, contracts), "holdings")
    tokens = holdings.groupBy("token_address").agg(F.count("*").alias("holders"))
    tokens = number_within_groups(tokens, [], [F.desc("holders"), F.asc("token_address")], "number")
    place = F.col("number") - 1
    held = holdings.join(tokens, "token_address").select("address", F.floor(place / side).alias("block"), (place % side).cast("short").alias("place"))
    held = held.groupBy("address", "block").agg(F.collect_list("place").alias("places"))
    other = held.select("address", F.col("block").alias("other_block"), F.col("places").alias("other_places"))
    both = held.join(other, "address").where("block < other_block or (block = other_block and size(places) > 1)")
    both = both.select("block", "other_block", "places", "other_places").repartition("block", "other_block").sortWithinPartitions("block", "other_block")
    pairs = both.mapInPandas(_count_pairs(side), "a long, b long, shared_holders long")
    for end in ("a", "b"):
        named = tokens.select(F.col("number").cast("long").alias(end), F.struct(F.col("token_address").alias("token"), "holders").alias(f"of_{end}"))
        pairs = pairs.join(named, end)
    low, high = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    pairs = pairs.select(
        low["token"].alias("token_a"), high["token"].alias("token_b"), low["holders"].alias("holders_a"), high["holders"].alias("holders_b"), "shared_holders"
    )
    return pairs.withColumn("similarity", F.col("shared_holders") / (F.col("holders_a") + F.col("holders_b") - F.col("shared_holders")))


def trace_token_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trace_token_flows(read_table(spark, tables_dir, "eth_token_transfers"))


def token_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_overlap(read_table(spark, tables_dir, "eth_token_transfers"), read_table(spark, tables_dir, "eth_contracts"))
