"""The pay sheet: what each person gets per month from all ledgers and from piecework."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatally.operators.lookups import name_key, user_ids

PIECEWORK = "piecework"


def amounts(ledger: DataFrame, piecework: DataFrame, users: DataFrame) -> DataFrame:
    """``source, period_start, person_uid, name, amount, payee``: sums per ledger scheme or piecework assignee.

    ``payee`` is the person's row of ``users``, null for amounts that nobody can be paid.
    Assignees are found by name, ignoring case and trailing spaces.
    """
    credited = ledger.groupBy(F.col("scheme").alias("source"), "period_start", "person_uid").agg(
        F.coalesce(F.sum("bonus"), F.lit(0.0)).alias("amount")
    )
    earned = piecework.join(user_ids(users), name_key("assignee") == F.col("name_key"), "left").select(
        F.lit(PIECEWORK).alias("source"), "period_start", F.col("user_id").alias("person_uid"),
        F.col("assignee").alias("name"), F.col("pay").cast("double").alias("amount"),
    )
    payees = users.select(F.col("id").alias("person_uid"), F.struct("display_name", "email_address").alias("payee"))
    return credited.unionByName(earned, allowMissingColumns=True).join(payees, "person_uid", "left")


def unpaid(amounts: DataFrame) -> DataFrame:
    """Amounts without a payee, with their month and source."""
    return amounts.filter("payee IS NULL").select("period_start", "source", "person_uid", "name", "amount")


def pay_sheet(amounts: DataFrame) -> DataFrame:
    """One row per payee and month with ledger rows or closings; the total may be negative."""
    piece = F.col("source") == PIECEWORK
    paid = amounts.filter("payee IS NOT NULL").groupBy("person_uid", "period_start", "payee").agg(
        F.coalesce(F.sum(F.when(~piece, F.col("amount"))), F.lit(0.0)).alias("ledger_pay"),
        F.coalesce(F.sum(F.when(piece, F.col("amount"))), F.lit(0.0)).cast("long").alias("piecework_pay"),
    )
    return paid.select(
        "person_uid", "period_start", "payee.*", "ledger_pay", "piecework_pay",
        (F.col("ledger_pay") + F.col("piecework_pay")).alias("total"),
    )
