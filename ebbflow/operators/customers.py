"""Customers behind devices and accounts.

A device and an account belong together if one event carries both. Over any
number of such links they form customers: one person's phone, laptop and shared
accounts. A device that falls silent is then only a lost customer if the others
are silent too.

Events are first reduced to one row for each pair of device and account. The
linked sets are found in rounds in which every node tells its neighbours the
smallest one it knows. Links never multiply, and the number of rounds grows with
the logarithm of the longest chain. An account on very many devices is one key
of these joins; adaptive execution splits it over tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.functions import DAY_MICROS

DEVICE = "user_pseudo_id"
ACCOUNT = "user_id"
SILENT_AFTER = 2 * DAY_MICROS
Store = Callable[[DataFrame], DataFrame]


def linked_sets(links: DataFrame, store: Store) -> DataFrame:
    """``node`` and ``smallest``, the smallest node reachable, for every node in ``links(a, b)``.

    Nodes may be of any type that has an order. ``store`` writes a table and
    reads it back, so that a lost executor only repeats the current round.
    """
    links = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Larger neighbours move to the smallest neighbour of each node.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = both.groupBy("a").agg(F.min("b").alias("other")).select("a", F.least("a", "other").alias("smallest"))
        links = both.where("b > a").join(known, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct()
        # Then smaller neighbours do, and the node itself.
        known = links.groupBy("a").agg(F.min("b").alias("smallest"))
        ends = F.explode(F.array("a", "b")).alias("node")
        links = store(links.join(known, "a").select(ends, "smallest").where("node != smallest").select(F.col("node").alias("a"), F.col("smallest").alias("b")).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    inner = links.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
    return inner.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("smallest")).distinct())


def seen_together(flat: DataFrame) -> DataFrame:
    """When each pair of device and account, either of them null included, was last seen."""
    return flat.groupBy(DEVICE, ACCOUNT).agg(F.max("event_timestamp").alias("last_seen"))


def customer_members(seen: DataFrame, store: Store) -> DataFrame:
    """Every device and account as ``node(kind, id)`` (kind 0: device, 1: account), when it was last seen, and its ``customer``, the smallest node linked to it.

    ``seen`` is the stored result of ``seen_together``. Devices sort before
    accounts, so a customer with a device is named after one.
    """
    device, account = F.struct(F.lit(0).alias("kind"), F.col(DEVICE).alias("id")), F.struct(F.lit(1).alias("kind"), F.col(ACCOUNT).alias("id"))
    found = linked_sets(seen.where(F.col(DEVICE).isNotNull() & F.col(ACCOUNT).isNotNull()).select(account.alias("a"), device.alias("b")), store)
    each = F.explode(F.array(device, account)).alias("node")
    nodes = seen.select("last_seen", each).where("node.id is not null").groupBy("node").agg(F.max("last_seen").alias("last_seen"))
    return nodes.join(found, "node", "left").select("node", "last_seen", F.coalesce("smallest", "node").alias("customer"))


def link_customers(flat: DataFrame, store: Store, silent_after: int = SILENT_AFTER) -> DataFrame:
    """One row per device with its customer, named after the customer's smallest device id.

    ``device_silent`` and ``customer_silent`` tell whether the device, or any
    device or account of its customer, was last seen more than ``silent_after``
    microseconds before the end of the data.
    """
    seen = store(seen_together(flat))
    members = customer_members(seen, store)
    customers = members.groupBy("customer").agg(
        F.count_if(F.col("node.kind") == 0).alias("customer_devices"),
        F.count_if(F.col("node.kind") == 1).alias("customer_accounts"),
        F.max("last_seen").alias("customer_seen"),
    )
    end = F.broadcast(seen.agg((F.max("last_seen") - F.lit(silent_after)).alias("still_there")))
    devices = members.where("node.kind = 0").join(customers, "customer").crossJoin(end)
    return devices.select(
        F.col("node.id").alias(DEVICE),
        F.col("customer.id").alias("customer_id"),
        "customer_devices",
        "customer_accounts",
        (F.col("last_seen") <= F.col("still_there")).alias("device_silent"),
        (F.col("customer_seen") <= F.col("still_there")).alias("customer_silent"),
    )
