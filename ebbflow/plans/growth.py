"""Jobs about the value of customers: growth accounting, channel credit and lifetime value."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ebbflow.operators import attribution, customers, growth, lifetime_value
from ebbflow.operators.deposits import user_deposit_totals
from ebbflow.operators.sessions import sessionize
from ebbflow.plans import inputs
from ebbflow.sources.tables import SnapshotTable, publish_view, store_step, warehouse_root

GROWTH_VIEW = "v_customer_growth_accounting"


def customer_growth_accounting(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Weekly deposit volume that is new, won back, expanded, reduced or lost, customer by customer; published as a view."""
    store = store_step(spark, root)
    flat = inputs.distinct_flat(spark, data_dir)
    members = store(customers.customer_members(store(customers.seen_together(flat)), store))
    return publish_view(spark, growth.growth_accounting(flat, members), GROWTH_VIEW, root=root)


def deposit_attribution(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Deposits credited to acquisition channels over all sessions of the journeys that led up to them."""
    totals = user_deposit_totals(inputs.distinct_flat(spark, data_dir, with_any_slot=True))
    return attribution.deposit_attribution(sessionize(inputs.distinct_flat(spark, data_dir)), totals, store_step(spark, root))


def deposit_lifetime_value(spark: SparkSession, data_dir: str, days: int = 30, root: str | None = None) -> DataFrame:
    """What every depositing device will bring in over the next ``days``.

    The fitted parameters are stored next to the values, in the same snapshot."""
    store = store_step(spark, root)
    devices = store(lifetime_value.deposit_days(inputs.distinct_flat(spark, data_dir)))
    model = lifetime_value.fit_deposit_rhythm(devices, store)
    values = lifetime_value.deposit_lifetime_value(devices, model, days)
    parameters = spark.createDataFrame([(json.dumps(model.report()),)], "info_json string").coalesce(1)
    path = SnapshotTable(spark, warehouse_root(spark, root), "deposit_lifetime_value").write_parts({"values": values, "model": parameters})
    return spark.read.schema(values.schema).parquet(f"{path}/values")
