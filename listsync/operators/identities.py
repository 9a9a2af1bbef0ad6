"""Which e-mails belong to one person, through chains of shared ids and e-mails."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from listsync.llm.components import smallest_reachable
from listsync.workspace import new_run_dir

GUEST_ID = 0


def plain_email(column: str) -> Column:
    """An e-mail without white space around it and with A to Z in lower case; null
    if nothing is left."""
    text = F.translate(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text != "", text)


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def contact_identities(tables: list[DataFrame]) -> DataFrame:
    """One row for each e-mail (see :func:`plain_email`) in ``tables``, which have a
    ``customer_id`` and an ``email``: the ``person``, named by their least e-mail, and
    how many ``emails`` and ``customers`` (ids) the person has.

    Rows belong to one person if they share an id or an e-mail, directly or through
    other rows. Id 0 marks guests and links nothing."""
    known = F.when(F.col("customer_id") != GUEST_ID, F.col("customer_id"))
    rows = reduce(DataFrame.unionByName, [t.select(known.alias("customer_id"), plain_email("email").alias("email")) for t in tables])
    path = new_run_dir(rows.sparkSession, "contacts")
    rows = _kept(rows.where("email is not null").distinct(), f"{path}/rows")
    # Each e-mail goes to the least of its ids, so that only e-mails with several
    # ids link anything, and what is linked are numbers.
    homes = _kept(rows.groupBy("email").agg(F.min("customer_id").alias("home"), F.max("customer_id").alias("last")), f"{path}/homes")
    shared = homes.where("home < last").select("email", "home")
    linked = smallest_reachable(rows.join(shared, "email").select(F.col("customer_id").alias("a"), F.col("home").alias("b")))

    def led(ids: DataFrame, column: str) -> DataFrame:
        """``ids`` with the least id of the person as ``leader``."""
        return ids.join(linked, F.col(column) == F.col("node"), "left").withColumn("leader", F.coalesce("least_id", column))

    emails = led(homes.where("home is not null"), "home").select("leader", "email")
    customers = led(rows.where("customer_id is not null").select("customer_id").distinct(), "customer_id")
    people = (emails.groupBy("leader").agg(F.min("email").alias("person"), F.count("*").alias("emails"))
              .join(customers.groupBy("leader").agg(F.count("*").alias("customers")), "leader"))
    alone = homes.where("home is null").select(
        "email", F.col("email").alias("person"), F.lit(1).cast("bigint").alias("emails"), F.lit(0).cast("bigint").alias("customers"))
    return emails.join(people, "leader").select("email", "person", "emails", "customers").unionByName(alone)
