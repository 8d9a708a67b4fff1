"""Chat conversations in one text form, with roles repaired at the least cost.

A legal conversation is an optional system turn, then user and assistant turns
by turns, with the assistant last. Where the given roles break this, dynamic
programming over the automaton of legal turns finds the cheapest mix of merging
a turn with the one before, relabelling it, and putting in an empty turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {code: name for name, code in ROLES.items()}
#: Turns that may follow each.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
END = "<|im_end|>\n"
MERGE, MERGE_OTHER, RELABEL, NAME_UNKNOWN, INSERT = 1, 4, 3, 1, 2


def _label_cost(given: int | None, role: int) -> int:
    return 0 if given == role else NAME_UNKNOWN if given is None else RELABEL


def repair(roles: list[int | None]) -> tuple[int, list[tuple[int, int | None]]]:
    """Cost, and the legal turns as pairs of role and turn number; a merged turn repeats the role, an empty one has no number.

    ``None`` is a role that is missing or unknown. No turns at all stay none.
    """
    if not roles:
        return 0, []
    best = {START: 0}
    steps: list[dict[int, tuple[int, tuple[int, ...]]]] = []
    for given in roles:
        new: dict[int, tuple[int, int, tuple[int, ...]]] = {}

        def offer(cost: int, role: int, came: int, put_in: tuple[int, ...]) -> None:
            if role not in new or cost < new[role][0]:
                new[role] = (cost, came, put_in)

        for last, cost in best.items():
            if last != START:
                offer(cost + (MERGE if given == last else MERGE_OTHER), last, last, (last,))
            for role in FOLLOWS[last]:
                offer(cost + _label_cost(given, role), role, last, ())
                for after in FOLLOWS[role]:  # an empty turn in between
                    offer(cost + INSERT + _label_cost(given, after), after, last, (START, role))
        best = {role: cost for role, (cost, _, _) in new.items()}
        steps.append({role: (came, put_in) for role, (_, came, put_in) in new.items()})
    # The assistant is last; an empty turn or two can see to that.
    ends = {ASSISTANT: (), USER: (ASSISTANT,), SYSTEM: (USER, ASSISTANT)}
    last = min(best, key=lambda role: (best[role] + INSERT * len(ends[role]), -role))
    cost, out = best[last] + INSERT * len(ends[last]), [(role, None) for role in reversed(ends[last])]
    for k in range(len(roles) - 1, -1, -1):
        came, put_in = steps[k][last]
        out.append((last, k))
        if len(put_in) == 2:
            out.append((put_in[1], None))
        last = came
    return cost, out[::-1]


def render(turns: list[tuple[int, int | None]], merged: list[bool], texts: list[str]) -> str:
    """Each turn between ``<|im_start|>`` with its role and ``<|im_end|>``; merged turns share one, a line each. The marks' brackets are spaced out within texts."""
    parts: list[str] = []
    for (role, k), joined in zip(turns, merged):
        parts.append("\n" if joined else f"{END if parts else ''}<|im_start|>{NAMES[role]}\n")
        parts.append("" if k is None else texts[k].replace("<|", "< |"))
    return "".join(parts) + (END if parts else "")


#: Conversations, or characters of them, in one batch of results.
BATCH_CHATS, BATCH_CHARACTERS = 1000, 1 << 24


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    names = ["conv_id", "n_turns", "cost", "roles", "chat"]
    kinds = [first.schema.types[0], pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string()]
    packed = lambda done: pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(zip(*done), kinds)], names)
    rows = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
    done, size = [], 0
    for (conv_id, _), group in groupby(rows, key=lambda row: row[:2]):
        turns = [(role, text) for (_, _, _, role, text), _ in groupby(group)]  # rows that repeat exactly count once
        cost, legal = repair([ROLES.get((role or "").strip().lower()) for role, _ in turns])
        merged = [k > 0 and legal[k][0] == legal[k - 1][0] for k in range(len(legal))]
        done.append((conv_id, len(turns), cost, [NAMES[role] for (role, _), joined in zip(legal, merged) if not joined], render(legal, merged, [text or "" for _, text in turns])))
        size += len(done[-1][-1])
        if len(done) >= BATCH_CHATS or size >= BATCH_CHARACTERS:
            yield packed(done)
            done, size = [], 0
    if done:
        yield packed(done)


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its repaired ``roles``, the repair's ``cost`` and the ``chat`` as text.

    Turns are in order of ``turn``, ties by role and text. Exact repeats of a row
    count once. A null text is an empty one, a null or unknown role is free to
    become any. Nothing tells which rows without a ``conv_id`` belong together, so
    each makes a conversation of its own.
    """
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(0)
    turns = conversations.select("conv_id", alone.alias("alone"), "turn", "role", "text")
    ordered = turns.repartition("conv_id", "alone").sortWithinPartitions(*turns.columns)
    return ordered.mapInArrow(_format, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, cost long, roles array<string>, chat string")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as one training text."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
