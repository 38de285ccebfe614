"""Exact accounts: monthly statements of token accounts, and flows of the chain's own currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.exact import ExactSum, limbs_needed
from chainlake.operators.joins import with_block_time
from chainlake.plans.models import TRANSFER_COLUMNS
from chainlake.plans.usage import nft_contracts
from chainlake.sources.tables import read_table


def _whole(text: Column) -> Column:
    return text.rlike("^[0-9]+$")


def account_statements(transfers: DataFrame, blocks: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly statement of every token account: ``opening_balance, received, sent, closing_balance``, exact to the last unit.

    One row per token, holder and month with a transfer. Balances start at zero and may turn negative where earlier transfers
    aren't loaded. Transfers of NFTs, of blocks without a time, and with values that aren't whole numbers
    are left out; repeated rows count once.

    Transfers are shuffled by block once, for both their time and their repeats, and meet again as monthly sums.
    """
    amounts = transfers.select(*TRANSFER_COLUMNS).where(_whole(F.col("value"))).join(nft_contracts(contracts), "token_address", "left_anti")
    size = limbs_needed(amounts, F.col("value"), room=2)
    received, sent, closing = (ExactSum(n, size) for n in ("received", "sent", "closing"))
    timed = with_block_time(amounts, blocks).where("block_timestamp is not null").select(*TRANSFER_COLUMNS, F.trunc("block_timestamp", "month").alias("month"))
    legs = F.explode(F.array(F.struct(F.col("to_address").alias("holder"), F.lit(True).alias("incoming")), F.struct(F.col("from_address").alias("holder"), F.lit(False).alias("incoming"))))
    legs = timed.distinct().select("token_address", "month", "value", legs.alias("leg"))
    incoming = F.col("leg.incoming")
    monthly = legs.select(
        "token_address", F.col("leg.holder").alias("holder_address"), "month",
        *received.of_digits(F.when(incoming, F.col("value"))), *sent.of_digits(F.when(~incoming, F.col("value"))),
    )
    account = ["token_address", "holder_address"]
    monthly = monthly.groupBy(*account, "month").agg(*received.total(), *sent.total())
    so_far = Window.partitionBy(*account).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = [F.sum(F.col(i) - F.col(o)).over(so_far).alias(c) for i, o, c in zip(received.columns, sent.columns, closing.columns, strict=True)]
    texts = monthly.select(*account, "month", received.text().alias("received"), sent.text().alias("sent"), *net)
    texts = texts.select(*account, "month", "received", "sent", closing.text().alias("closing_balance"))
    before = F.lag("closing_balance", 1, "0").over(Window.partitionBy(*account).orderBy("month"))
    return texts.select(*account, "month", before.alias("opening_balance"), "received", "sent", "closing_balance")


def native_flows(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """What every account sent, received and paid in fees in the chain's own currency, exact to the last unit.

    A failed transaction moves nothing but costs its fee: gas used times the price paid. A transaction without a receiver pays into
    the contract that it created. Returns ``address, transactions`` (sent), ``sent, received, fees`` and ``net_change``.

    The copies of a transaction meet under its hash, together with its receipts. What it means for each account is
    summed up within each task before it is shuffled, so busy accounts stay spread out.
    """
    payment = F.struct("from_address", "to_address", "value")
    by_hash = transactions.groupBy("hash").agg(F.collect_set(payment).alias("payments"), F.max("gas_price").alias("gas_price"))
    results = receipts.groupBy(F.col("transaction_hash").alias("hash")).agg(
        F.max("contract_address").alias("created"), F.max("gas_used").alias("gas"), F.max("effective_gas_price").alias("paid"),
        F.max(F.coalesce(F.col("status") == 0, F.lit(False))).alias("failed"),
    )
    joined = by_hash.join(results, "hash", "left").withColumn("price", F.coalesce("paid", "gas_price").cast("string"))
    moved = lambda p: F.when(_whole(p["value"]) & ~F.coalesce("failed", F.lit(False)), p["value"]).otherwise("0")
    leg = lambda address, n=0, sent=None, received=None, gas=None, price=None: F.struct(
        address.alias("address"), F.lit(n).alias("n"), *(
            (F.lit(None) if v is None else v).cast(kind).alias(name)
            for name, v, kind in (("sent", sent, "string"), ("received", received, "string"), ("gas", gas, "long"), ("price", price, "string"))
        ),
    )
    senders = F.array_distinct(F.transform("payments", lambda p: p["from_address"]))
    legs = F.concat(
        F.transform("payments", lambda p: leg(p["from_address"], sent=moved(p))),
        F.transform("payments", lambda p: leg(F.coalesce(p["to_address"], F.col("created")), received=moved(p))),
        F.transform(senders, lambda a: leg(a, n=1, gas=F.col("gas"), price=F.col("price"))),
    )
    size = max(limbs_needed(transactions.where(_whole(F.col("value"))), F.col("value"), room=2), 5)
    sent, received, fees, net = (ExactSum(n, size) for n in ("sent", "received", "fees", "net"))
    flat = joined.select(F.explode(legs).alias("leg")).select("leg.*").where("address is not null")
    flat = flat.select("address", "n", *sent.of_digits(F.col("sent")), *received.of_digits(F.col("received")), *fees.of_product(F.col("price"), F.col("gas")))
    summed = flat.groupBy("address").agg(F.sum("n").alias("transactions"), *sent.total(), *received.total(), *fees.total())
    change = [(F.col(r) - F.col(s) - F.col(f)).alias(c) for r, s, f, c in zip(received.columns, sent.columns, fees.columns, net.columns, strict=True)]
    return summed.select("*", *change).select(
        "address", "transactions", sent.text().alias("sent"), received.text().alias("received"), fees.text().alias("fees"), net.text().alias("net_change")
    )


def account_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_statements(*(read_table(spark, tables_dir, f"eth_{n}") for n in ("token_transfers", "blocks", "contracts")))


def native_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return native_flows(read_table(spark, tables_dir, "eth_transactions"), read_table(spark, tables_dir, "eth_receipts"))
