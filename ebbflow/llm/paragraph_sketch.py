"""Fingerprints of documents that tell which paragraphs two versions do not share.

A document's fingerprint is an invertible Bloom lookup sketch: every paragraph's
64-bit digest is added to three cells, each of which keeps a count and two
exclusive-or sums, of the digests and of their check hashes. Subtracting the
fingerprints of two versions cancels what they share. Peeling then reads the
rest: a cell with a single digest gives it away, and taking it out of its other
cells frees the next.

A fingerprint grows with its document: digests are dealt by their first bits into
a power of two of groups, with a row of cells each. Neighbouring groups add up to
those of a smaller fingerprint, so any two can be compared. Where peeling gets
stuck, larger sketches are made of that group's digests. All steps are Spark
expressions on one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A paragraph ends with its line; a long line is cut after each sentence.
PARAGRAPH_END = r"\n+|(?<=[.!?]) +"
#: Cells of a group, and the most digests a group of a fingerprint holds on average.
CELLS = 18
STORED_GROUP = 4
#: Digests of both documents in a group of the larger sketches, and the cells tried one after the other.
GROUP = 6
TRIED_CELLS = (18, 54)
ROUNDS = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of the paragraphs of a text; none for null or an empty text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda x: x != "")
    return F.array_distinct(F.transform(parts, lambda x: F.xxhash64(x)))


#: The fields of an entry that name its cell in each third of a sketch.
PLACES = "ijk"


def _entry(digest: Column, count: Column, cells: int) -> Column:
    """A digest with the three cells it belongs to, by their places within each third of the sketch."""
    third = cells // 3
    return _let(
        F.xxhash64(digest, F.lit(cells)),
        lambda h: F.struct(
            count.alias("n"),
            digest.alias("d"),
            h.alias("c"),
            *(F.pmod(F.shiftright(h, 20 * k), F.lit(third)).cast("int").alias(place) for k, place in enumerate(PLACES)),
        ),
    )


EMPTY = {"n": 0, "d": 0, "c": 0}


def _add(cell: Column, entries: Column) -> Column:
    return F.aggregate(entries, cell, lambda s, e: F.struct((s["n"] + e["n"]).alias("n"), s["d"].bitwiseXOR(e["d"]).alias("d"), s["c"].bitwiseXOR(e["c"]).alias("c")))


def _add_all(cells: Column, entries: Column, count: int) -> Column:
    """``cells`` with every entry added to its three. A third's cells only look at the one place that an entry has there."""
    third = count // 3

    def part(k: int) -> Column:
        return F.transform(F.slice(cells, k * third + 1, third), lambda cell, at: _add(cell, F.filter(entries, lambda e: e[PLACES[k]] == at)))

    return F.concat(*(part(k) for k in range(3)))


def sketch(digests: Column, cells: int = CELLS, less: Column | None = None) -> Column:
    """Cells of count, digests and their check hashes; those of the digests ``less`` are taken away."""
    empty = F.array_repeat(F.struct(*(F.lit(v).cast("long").alias(k) for k, v in EMPTY.items())), cells)
    counted = lambda part, n: F.transform(part, lambda d: _entry(d, F.lit(n).cast("long"), cells))
    entries = counted(digests, 1) if less is None else F.concat(counted(digests, 1), counted(less, -1))
    return _let(entries, lambda e: _add_all(empty, e, cells))


def _power(n: Column, most: int) -> Column:
    """Of two, for as many groups as hold ``most`` of ``n`` digests or fewer on average."""
    return F.ceil(F.log2(F.greatest(n / most, F.lit(1.0))))


def _split(digests: Column, power: Column, bits: int) -> Column:
    """Digests in two to the ``power`` groups, in order of the 31 bits from ``bits`` on."""
    place = lambda d, groups: F.shiftright(F.shiftrightunsigned(d, bits).bitwiseAND(F.lit(2**31 - 1)) * groups, 31)

    def dealt(n: Column) -> Column:
        # Groups of groups, so that a long document is not read once for each small one.
        within = lambda part, w: F.transform(F.sequence(w * n["small"], (w + 1) * n["small"] - 1), lambda g: F.filter(part, lambda d: place(d, n["wide"] * n["small"]) == g))
        return F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), n["wide"] - 1), lambda w: _let(F.filter(digests, lambda d: place(d, n["wide"]) == w), lambda part: within(part, w))))

    size = lambda k: F.pow(F.lit(2.0), k).cast("long")
    return F.when(power == 0, F.array(digests)).otherwise(_let(F.struct(size(F.floor(power / 2)).alias("wide"), size(power - F.floor(power / 2)).alias("small")), dealt))


def grouped(digests: Column) -> Column:
    """The digests in the groups of the document's fingerprint."""
    return _let(digests, lambda d: _split(d, _power(F.size(d), STORED_GROUP), 33))


def fingerprint(groups: Column) -> Column:
    """The cells of each group of ``grouped`` digests."""
    return F.transform(groups, lambda digests: sketch(digests))


def to_text(cells: Column) -> Column:
    """A fingerprint as a string: groups between semicolons, their cells between commas, each as count, digests and check hashes, or nothing if empty."""
    written = lambda c: F.when((c["n"] == 0) & (c["d"] == 0), "").otherwise(F.concat_ws(":", c["n"].cast("string"), F.hex(c["d"]), F.hex(c["c"])))
    return F.concat_ws(";", F.transform(cells, lambda group: F.concat_ws(",", F.transform(group, written))))


def from_text(text: Column) -> Column:
    """The fingerprint that ``to_text`` has written."""

    def cell(written: Column) -> Column:
        part = F.split(written, ":")
        hashed = lambda k: F.conv(part[k], 16, -10).cast("long")
        empty = written == ""
        return F.struct(F.when(empty, 0).otherwise(F.nullif(part[0], F.lit("")).cast("long")).alias("n"), *(F.when(empty, 0).otherwise(hashed(k)).alias(name) for k, name in ((1, "d"), (2, "c"))))

    return F.transform(F.split(text, ";"), lambda group: F.transform(F.split(group, ","), cell))


def difference(a: Column, b: Column) -> Column:
    """One sketch less the other: what both hold cancels out."""
    return F.zip_with(a, b, lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["d"].bitwiseXOR(y["d"]).alias("d"), x["c"].bitwiseXOR(y["c"]).alias("c")))


def peel(left: Column, cells: int) -> Column:
    """Digests that a ``difference`` of two sketches still holds, as ``found``; ``done`` tells if all were recovered."""

    def step(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["d"], F.lit(cells)) == c["c"]))
        entries = F.array_distinct(F.transform(single, lambda c: _entry(c["d"], -c["n"], cells)))
        return _let(
            entries,
            lambda e: F.when(F.size(e) == 0, state).otherwise(
                F.struct(_add_all(state["cells"], e, cells).alias("cells"), F.concat(state["found"], F.transform(e, lambda x: x["d"])).alias("found"))
            ),
        )

    start = F.struct(left.alias("cells"), F.array().cast("array<long>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.struct(s["found"].alias("found"), F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["d"] == 0)).alias("done")))


def _folded(parts: Column, groups: Column, join: Callable[[Column], Column]) -> Column:
    """``parts`` brought down to a number of ``groups`` by joining neighbours."""
    each = (F.size(parts) / groups).cast("int")
    return F.when(F.size(parts) == groups, parts).otherwise(F.transform(F.sequence(F.lit(0), groups - 1), lambda g: join(F.slice(parts, g * each + 1, each))))


def _sum_of_cells(rows: Column) -> Column:
    add = lambda x, y: F.struct((x["n"] + y["n"]).alias("n"), x["d"].bitwiseXOR(y["d"]).alias("d"), x["c"].bitwiseXOR(y["c"]).alias("c"))
    return F.aggregate(F.slice(rows, 2, F.size(rows)), rows[0], lambda total, row: F.zip_with(total, row, add))


def compare(a: Column, b: Column) -> Column:
    """What two fingerprints tell by themselves: for each group the digests ``found`` in only one, and whether these are all (``done``)."""
    groups = F.least(F.size(a), F.size(b))
    return F.zip_with(_folded(a, groups, _sum_of_cells), _folded(b, groups, _sum_of_cells), lambda x, y: peel(difference(x, y), CELLS))


def _resketched(a: Column, b: Column) -> Column:
    """Digests that only one of two sets holds, by larger sketches made for both; what no sketch can peel is compared outright."""

    def tried(x: Column, y: Column, sizes: tuple[int, ...]) -> Column:
        if not sizes:
            return F.concat(F.array_except(x, y), F.array_except(y, x))
        cells, *larger = sizes
        return _let(peel(sketch(x, cells, less=y), cells), lambda p: F.when(p["done"], p["found"]).otherwise(tried(x, y, tuple(larger))))

    power = _power(F.size(a) + F.size(b), GROUP)
    return F.flatten(F.zip_with(_split(a, power, 0), _split(b, power, 0), lambda x, y: tried(x, y, TRIED_CELLS)))


def with_differing(docs: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """``docs`` with the digests that only one of two documents holds, in the column ``name``.

    ``a`` and ``b`` name columns of ``grouped`` digests; their fingerprints are in
    ``{a}_print`` and ``{b}_print``. The digests serve only the groups that the
    fingerprints cannot tell.
    """
    told, kept = F.col("_told"), docs.columns
    groups = F.size(told)
    stuck = lambda parts: F.flatten(F.filter(_folded(F.col(parts), groups, F.flatten), lambda _, g: ~told[g]["done"]))
    found = F.flatten(F.transform(F.filter(told, lambda p: p["done"]), lambda p: p["found"]))
    steps = docs.select("*", compare(F.col(f"{a}_print"), F.col(f"{b}_print")).alias("_told"))
    steps = steps.select(*kept, found.alias("_found"), stuck(a).alias("_a"), stuck(b).alias("_b"))
    return steps.select(*kept, F.concat("_found", _resketched(F.col("_a"), F.col("_b"))).alias(name))


def share_in_both(n_both: Column, differing: Column) -> Column:
    """Share of the ``n_both`` paragraphs of two documents together that stand in both: 1 for equal sets, 0 if nothing is shared."""
    return F.when(n_both == 0, 1.0).otherwise(1 - F.size(differing) / n_both)


def likeness(a: Column, b: Column) -> Column:
    """``share_in_both`` of two documents whose digests are at hand."""
    return share_in_both(F.size(a) + F.size(b), _resketched(a, b))
