"""Expressions over one export row: parameter lookup and event-name aliasing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product-facing names of the e-commerce events the app's tagging reuses:
# a purchase is a deposit, checkout starts identity verification, viewing an
# item is viewing yield rates and adding to cart starts a crypto buy.
EVENT_ALIASES: dict[str, str] = {
    "purchase": "deposit_money",
    "begin_checkout": "start_kyc_verification",
    "view_item": "view_yield_rates",
    "add_to_cart": "initiate_crypto_buy",
}


def _keys(params: Column) -> Column:
    return params["key"]


def event_param(params: str | Column, key: str, slot: str) -> Column:
    """Value of ``key`` in the ``slot`` field (``string_value``, ``int_value`` or
    ``double_value``) of a key/value parameter list.

    A missing key, a NULL or empty list, or a value held in another slot gives
    NULL. The lookup finds the key's position in the list's key column and
    reads that element -- plain array expressions that whole-stage codegen
    compiles (lambda-based ``filter`` would be interpreted row by row), and
    the list is never exploded into extra rows.
    """
    params = F.col(params) if isinstance(params, str) else params
    pos = F.array_position(_keys(params), F.lit(key))
    return F.get(params, (pos - 1).cast("int"))["value"][slot]


def param_occurrences(params: str | Column, key: str) -> Column:
    """How many entries of the parameter list carry ``key`` (0 for NULL lists)."""
    params = F.col(params) if isinstance(params, str) else params
    keys = _keys(params)
    return F.coalesce(F.size(keys) - F.size(F.array_remove(keys, F.lit(key))), F.lit(0))


def alias_event_name(name: str | Column, aliases: Mapping[str, str] | None = None) -> Column:
    """Exact, case-sensitive renaming of event names; other names pass through."""
    name = F.col(name) if isinstance(name, str) else name
    aliases = EVENT_ALIASES if aliases is None else aliases
    out = None
    for raw, alias in aliases.items():
        out = F.when(name == raw, F.lit(alias)) if out is None else out.when(name == raw, F.lit(alias))
    return name if out is None else out.otherwise(name)
