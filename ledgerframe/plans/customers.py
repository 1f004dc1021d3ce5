"""Reports on customers across holders, accounts and loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.as_of import lookup_as_of
from ledgerframe.plans import accounts, holders
from ledgerframe.session import publish, read_table


def customer_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every customer owns and owes after the day's holder changes and transfers.

    Holders, accounts and open loans are stacked and summed per customer in one aggregate, so a customer's
    accounts and loans never multiply each other, and a busy customer is summed before the shuffle.
    """
    merged = holders.holder_change_merge(spark, tables_dir).select("customer_id", F.lit(True).alias("is_holder"), "name")
    owners = read_table(spark, tables_dir, "accounts").select("account_id", "customer_id")
    closing = accounts.transfer_replay_balances(spark, tables_dir).select("account_id", F.col("closing_balance").alias("balance"))
    owned = owners.join(closing, "account_id").select("customer_id", F.lit(1).alias("account"), "balance")
    is_open = F.coalesce(F.col("status") != "Closed", F.lit(True))
    loans = read_table(spark, tables_dir, "loans").select(
        "customer_id", is_open.cast("int").alias("loan"), *[F.when(is_open, F.col(c)).alias(c) for c in ("principal", "emi", "due_date")]
    )
    rows = merged.unionByName(owned, allowMissingColumns=True).unionByName(loans, allowMissingColumns=True)

    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    positions = rows.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.coalesce(F.max("is_holder"), F.lit(False)).alias("is_holder"),
        F.max("name").alias("name"),
        total("account", "bigint").alias("n_accounts"),
        total("balance", "decimal(28,2)").alias("balance_total"),
        total("loan", "bigint").alias("n_loans"),
        total("principal", "bigint").alias("principal_total"),
        total("emi", "bigint").alias("emi_total"),
        F.min("due_date").alias("next_due"),
    )
    return publish(positions, "customer_positions")


def transfer_parties_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who owned both accounts of every transfer, with name and VIP flag as they stood when it was requested."""
    transfers = read_table(spark, tables_dir, "transfers").dropDuplicates(["transfer_id"]).select("transfer_id", "requested_at", "src", "dst")
    owners = read_table(spark, tables_dir, "accounts").select("account_id", "customer_id")
    for side in ("src", "dst"):
        owner = owners.select(F.col("account_id").alias(side), F.col("customer_id").alias(f"{side}_customer_id"))
        transfers = transfers.join(owner, side, "left").drop(side)
    transfers = publish(transfers, "transfer_owners")
    # The snapshot holds from the start, and every change outranks it.
    first = read_table(spark, tables_dir, "holders").select("customer_id", F.lit(None).cast("timestamp").alias("at"), F.lit(-(1 << 63)).alias("seq"), F.lit("upsert").alias("op"), "name", "is_vip")
    changes = read_table(spark, tables_dir, "holder_updates").select("customer_id", F.col("changed_at").alias("at"), "seq", "op", "name", "is_vip")
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_customer_id").alias("customer_id")) for side in ("src", "dst")])
    asked = transfers.select("transfer_id", F.col("requested_at").alias("at"), F.inline(sides))
    found = lookup_as_of(asked.where("customer_id is not null"), first.unionByName(changes), "customer_id", "at", "seq", ["op", "name", "is_vip"], "holders_as_of")
    known = found.where("lower(found.op) != 'delete'").select("transfer_id", "side", F.struct("found.name", "found.is_vip").alias("holder"))
    known = known.groupBy("transfer_id").agg(*[F.first(F.when(F.col("side") == side, F.col("holder")), ignorenulls=True).alias(side) for side in ("src", "dst")])
    rows = transfers.join(known, "transfer_id", "left")
    columns = [c for side in ("src", "dst") for c in (
        F.col(f"{side}_customer_id"), F.col(side).isNotNull().alias(f"{side}_is_holder"), F.col(f"{side}.name").alias(f"{side}_name"), F.col(f"{side}.is_vip").alias(f"{side}_is_vip"),
    )]
    return publish(rows.select("transfer_id", *columns), "transfer_parties")
