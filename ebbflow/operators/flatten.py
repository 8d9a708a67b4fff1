"""Flattening the nested export into one scalar row per event.

A raw row carries its parameters as a key/value list with one value slot per
type. Flattening reads four keys by exact slot, lifts the traffic-source and
geo struct fields, parses the shard date and renames e-commerce events to the
app's product names. Rows that cannot be read safely are not flattened: they
are routed to a quarantine table with a reason instead.

All of it is one projection over the scan: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow import schemas
from ebbflow.functions import (
    alias_event_name,
    event_param,
    is_valid_shard_date,
    param_occurrences,
)

# Parameter keys read by flattening; each may occur at most once per row.
READ_KEYS = ("page_location", "ga_session_id", "engagement_time_msec", "value")

BAD_EVENT_DATE = "bad_event_date"
REPEATED_PARAM = "repeated_param"


def rejection_reason(keys: tuple[str, ...] = READ_KEYS) -> Column:
    """Why a raw row cannot be flattened, or NULL when it can.

    First match wins: a shard date that is not a real ``yyyyMMdd`` date, then
    a read key present more than once (its value would be ambiguous).
    """
    counts = [param_occurrences("event_params", k) for k in keys] or [F.lit(0)]
    most = counts[0] if len(counts) == 1 else F.greatest(*counts)
    repeated = most > 1
    return F.when(~is_valid_shard_date("event_date"), F.lit(BAD_EVENT_DATE)).when(
        repeated, F.lit(REPEATED_PARAM)
    )


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Raw rows with their rejection ``reason`` column (NULL when readable)."""
    return raw.withColumn("reason", rejection_reason())


def validate_raw_events(raw: DataFrame) -> DataFrame:
    """Every raw row that flattening rejects, with all raw columns and a reason."""
    return with_rejection_reason(raw).where(F.col("reason").isNotNull())


# Flat column -> (parameter key, value slot) read from the parameter list.
FLAT_PARAMS: dict[str, tuple[str, str]] = {
    "page_location": ("page_location", "string_value"),
    "ga_session_id": ("ga_session_id", "int_value"),
    "engagement_time_msec": ("engagement_time_msec", "int_value"),
    "deposit_amount_usd": ("value", "int_value"),
}


def flat_columns(
    aliases: Mapping[str, str] | None = None,
    params: Mapping[str, tuple[str, str]] | None = None,
) -> list[Column]:
    """The projection from a raw row to a flat event row."""
    params = FLAT_PARAMS if params is None else params
    return [
        F.col("event_date"),
        F.try_to_date(F.col("event_date"), "yyyyMMdd").alias("event_date_parsed"),
        F.col("event_timestamp"),
        F.col("event_name"),
        alias_event_name("event_name", aliases).alias("fintech_event_name"),
        F.col("user_pseudo_id"),
        F.col("user_id"),
        *[event_param("event_params", key, slot).alias(name) for name, (key, slot) in params.items()],
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("geo.country").alias("country"),
    ]


def flatten_events(
    raw: DataFrame,
    aliases: Mapping[str, str] | None = None,
    extra: Mapping[str, Column] | None = None,
    params: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """One flat row per readable raw row; repeated rows stay repeated.

    ``aliases`` renames event names (default ``EVENT_ALIASES``), ``params``
    chooses the parameter columns (default ``FLAT_PARAMS``) and ``extra`` adds
    named columns computed from the raw row (for example the parameter value
    in another slot) after the standard flat columns.
    """
    cols = flat_columns(aliases, params) + [c.alias(n) for n, c in (extra or {}).items()]
    keys = READ_KEYS if params is None else tuple(dict.fromkeys(k for k, _ in params.values()))
    return raw.where(rejection_reason(keys).isNull()).select(*cols)


def flatten_with_rejects(raw: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Every raw row once: flat columns, the rejection ``reason`` (NULL when
    readable), a ``rejected`` flag and, for rejected rows only, the whole raw
    row as ``raw``. Writing this once, partitioned by ``rejected``, publishes
    the flat table and the quarantine from a single scan of the export."""
    reason = rejection_reason()
    raw_struct = F.struct(*[F.col(c) for c in schemas.RAW_COLUMNS])
    return raw.select(
        *flat_columns(aliases),
        reason.alias("reason"),
        reason.isNotNull().alias("rejected"),
        F.when(reason.isNotNull(), raw_struct).alias("raw"),
    )


def any_slot_amount() -> Column:
    """Deposit amount from whichever numeric slot carries it (int first), else 0."""
    return F.coalesce(
        event_param("event_params", "value", "int_value").cast("double"),
        event_param("event_params", "value", "double_value"),
        F.lit(0.0),
    )


#: Equal rows are equal in these columns, which already tell most events apart.
TELLING_COLUMNS = ("event_date", "event_timestamp", "event_name", "user_pseudo_id", "event_bundle_sequence_id")
#: Up to this many keys of repeated rows are sent to every task.
MOST_KEYS = 4_000_000


def repeat_key() -> Column:
    """A hash that equal raw rows share."""
    return F.xxhash64(*TELLING_COLUMNS).alias("repeat_key")


def repeated_keys(raw: DataFrame, earlier: DataFrame | None = None) -> DataFrame | None:
    """``repeat_key`` of the rows of ``raw`` that may occur again in it or in ``earlier``; None if these are too many to send around."""
    seen = raw.select(repeat_key(), F.lit(True).alias("new"))
    if earlier is not None:
        seen = seen.unionByName(earlier.select(repeat_key(), F.lit(False).alias("new")))
    counts = seen.groupBy("repeat_key").agg(F.count("*").alias("n"), F.max("new").alias("new"))
    keys = counts.where("n > 1 and new").select("repeat_key")
    return keys if keys.limit(MOST_KEYS + 1).count() <= MOST_KEYS else None


def split_repeats(raw: DataFrame, keys: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Rows of ``raw`` that surely occur once, and those with one of the ``keys`` (all rows, if these are None).

    Whole rows are compared, and moved, for the second part alone.
    """
    if keys is None:
        return raw.where(F.lit(False)), raw
    same_key = repeat_key() == F.col("repeat_key")
    return raw.join(F.broadcast(keys), same_key, "left_anti"), raw.join(F.broadcast(keys), same_key, "left_semi")


def dedupe_raw_events(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row with ``copies`` = how often it was delivered.

    Equality is over every column, nested lists element by element and NULL
    equal to NULL -- exactly the grouping semantics of Spark. Rows without a
    repeat stay where they are; only the others are shuffled.
    """
    once, repeated = split_repeats(raw, repeated_keys(raw))
    counted = repeated.groupBy(*schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return once.select(*schemas.RAW_COLUMNS, F.lit(1).cast("long").alias("copies")).unionByName(counted)


def distinct_raw_events(raw: DataFrame) -> DataFrame:
    """Distinct raw rows, the input of every 'repeats counted once' job."""
    once, repeated = split_repeats(raw, repeated_keys(raw))
    return once.unionByName(repeated.dropDuplicates())


def new_raw_events(raw: DataFrame, earlier: DataFrame) -> DataFrame:
    """Distinct rows of ``raw`` that are not in ``earlier``."""
    keys = repeated_keys(raw, earlier)
    once, repeated = split_repeats(raw, keys)
    return once.unionByName(repeated.subtract(split_repeats(earlier, keys)[1]))


def distinct_flat_events(raw: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Flatten applied to distinct raw rows (repeated deliveries counted once).

    Rows without a repeat are flattened in place, so a job reads only the columns
    it needs of them. Of the others, invalid rows are dropped before the shuffle.
    """
    keys = repeated_keys(raw)
    distinct = split_repeats(raw, keys)[1].where(rejection_reason().isNull()).dropDuplicates()
    repeated = flatten_events(distinct, extra=extra)
    if keys is None:
        return repeated
    flat = flatten_events(raw, extra={**(extra or {}), "repeat_key": repeat_key()})
    marked = flat.join(F.broadcast(keys.withColumn("repeated", F.lit(True))), "repeat_key", "left")
    return marked.where(F.col("repeated").isNull()).select(*repeated.columns).unionByName(repeated)
