"""Fingerprints of texts that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is
added to one cell in each of three rows, and a cell keeps the number of
digests in it, their exclusive or, and that of their checksums.  Taking one
table from another cancels what both texts hold.  A cell left with a single
digest gives it away; taking that digest out of its other cells uncovers
more, until the tables are empty and all differences are known.

A table this small recovers a dozen differences.  If it fails, the digests
are dealt by their leading bits to as many tables as their number needs, and
a table that fails again is made larger.  Work therefore grows in step with
the texts, however long they are.  All of it is plain column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells in each of the three rows of a table, a power of two.
WIDTH = 8
#: Widths tried in turn on digests that a smaller table can't tell apart.
WIDER = (8, 64)
#: Digests of both texts that share a table after the first has failed.
SHARED = 8

#: Lines are paragraphs; what is longer than this counts as several.
PARAGRAPH = 400
#: The first characters of a text are cut finely, so that short texts have paragraphs too.
HEAD, HEAD_PARAGRAPH = 128, 16

_ROWS = 3
_ROW_BITS = 20
_POWERS = [1 << k for k in range(30, -1, -1)]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _bind(body: Callable, first) -> Callable[[Column], Column]:
    return lambda x: body(first, x)


def _check(key: Column) -> Column:
    return F.hash(key).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))


def _cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), key.cast("long").alias("key"), check.cast("long").alias("check"))


def _add(cell: Column, n: Column, key: Column, check: Column) -> Column:
    return _cell(cell["n"] + n, cell["key"].bitwiseXOR(key), cell["check"].bitwiseXOR(check))


def _column(key: Column, row: int, width: int) -> Column:
    return F.shiftrightunsigned(key, _ROW_BITS * row).bitwiseAND(F.lit(width - 1).cast("long"))


def _cells(width: int, fill: Callable[[int, Column], Column]) -> Column:
    """A table's rows one after the other; ``fill`` gives the cell of a row and column."""
    columns = F.sequence(F.lit(0).cast("long"), F.lit(width - 1).cast("long"))
    return F.concat(*[F.transform(columns, _bind(fill, row)) for row in range(_ROWS)])


def _table(keys: Column, width: int, minus: Column | None = None) -> Column:
    """The table of ``keys``, less that of ``minus``."""
    def fill(row: int, column: Column) -> Column:
        def here(held: Column) -> Column:
            return F.filter(held, lambda k: _column(k, row, width) == column)

        cell = F.aggregate(here(keys), _cell(F.lit(0), F.lit(0), F.lit(0)), lambda c, k: _add(c, F.lit(1), k, _check(k)))
        return cell if minus is None else F.aggregate(here(minus), cell, lambda c, k: _add(c, F.lit(-1), k, _check(k)))

    return _cells(width, fill)


def _subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: _add(x, -y["n"], y["key"], y["check"]))


def _peel(cells: Column, width: int) -> Column:
    """All digests of a table with their signs, or null if they can't be told apart."""
    def single(cells: Column) -> Column:
        return F.array_distinct(F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["key"]))))

    def state(cells: Column, found: Column) -> Column:
        return F.struct(cells.alias("cells"), single(cells).alias("single"), found.alias("found"))

    def without(held: Column) -> Column:
        def fill(row: int, column: Column) -> Column:
            cell = F.get(held["cells"], (column + row * width).cast("int"))
            return F.aggregate(F.filter(held["single"], lambda k: _column(k["key"], row, width) == column), cell,
                               lambda c, k: _add(c, -k["n"], k["key"], k["check"]))
        return _cells(width, fill)

    def step(held: Column, _: Column) -> Column:
        return F.when(F.size(held["single"]) == 0, held).otherwise(
            _let(without(held), lambda cells: state(cells, F.concat(held["found"], held["single"]))))

    # Each step takes out one digest at least, and a table can't give away more than it has cells.
    nothing = F.filter(cells, lambda c: F.lit(False))
    start = _let(cells, lambda cells: state(cells, nothing))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROWS * width)), start, step,
                       lambda end: F.when(F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0)), end["found"]))


def _below(keys: Column, bound: Column, powers: Column) -> Column:
    """How many of the sorted ``keys`` are less than ``bound``."""
    return F.aggregate(powers, F.lit(0), lambda at, step: F.when(
        F.get(keys, at + step - 1) < bound, at + step).otherwise(at))


def _retry(a: Column, b: Column) -> Column:
    """Differences by many tables, each for the digests that begin with the same bits."""
    def part(x: Column, y: Column) -> Column:
        tried = [_peel(_table(x, width, y), width) for width in WIDER]
        # Digests that even the widest table mixes up are compared themselves.
        rest = [F.transform(F.array_except(x, y), lambda k: _cell(F.lit(1), k, _check(k))),
                F.transform(F.array_except(y, x), lambda k: _cell(F.lit(-1), k, _check(k)))]
        return F.coalesce(*tried, F.concat(*rest))

    def parts(bits: Column, powers: Column) -> Column:
        last = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def cut(keys: Column, i: Column) -> Column:
            def start(i: Column) -> Column:
                lowest = F.call_function("shiftleft", i, F.lit(64) - bits).bitwiseXOR(F.lit(-(1 << 63)))
                return _below(keys, lowest, powers)
            end = F.when(i == last, F.size(keys)).otherwise(start(i + 1))
            return _let(start(i), lambda at: F.slice(keys, at + 1, end - at))

        return F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: _let(
            F.struct(cut(a, i).alias("a"), cut(b, i).alias("b")), lambda held: part(held["a"], held["b"]))))

    most = F.greatest(F.size(a), F.size(b))
    bits = F.greatest(F.lit(0), F.floor(F.log2((F.size(a) + F.size(b) + 1) / F.lit(float(SHARED))))).cast("int")
    return _let(F.struct(bits.alias("bits"), F.filter(F.lit(_POWERS), lambda p: p <= most).alias("powers")),
                lambda held: parts(held["bits"], held["powers"]))


def fingerprint(text: Column) -> Column:
    """``keys`` (sorted digests of the distinct paragraphs) and ``cells`` (the table) of a text.

    Neither the order of paragraphs nor how often they repeat counts, so equal
    texts have equal fingerprints.  A null text is empty and has no paragraph.
    Make this a column of its own before comparing it.
    """
    def cut(part: Column, length: int) -> Column:
        return F.regexp_extract_all(part, F.lit(rf"[^\n]{{1,{length}}}\n?|\n"), F.lit(0))

    whole = F.coalesce(text, F.lit(""))
    found = F.concat(cut(F.substring(whole, 1, HEAD), HEAD_PARAGRAPH),
                     cut(F.substring(whole, HEAD + 1, (1 << 31) - 1), PARAGRAPH))
    keys = F.sort_array(F.array_distinct(F.transform(found, lambda p: F.xxhash64(p))))
    return _let(keys, lambda k: F.struct(k.alias("keys"), _table(k, WIDTH).alias("cells")))


def as_string(made: Column) -> Column:
    """A fingerprint's table as text: number, digests and checksums of each cell."""
    return F.array_join(F.transform(made["cells"], lambda c: F.concat_ws(
        ".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))), "-")


def differences(a: Column, b: Column) -> Column:
    """Digests of the paragraphs that only one text has: ``n`` is 1 for those of ``a``, -1 for those of ``b``."""
    def recover(held: Column) -> Column:
        x, y = held["a"], held["b"]
        return F.coalesce(_peel(_subtract(x["cells"], y["cells"]), WIDTH), _retry(x["keys"], y["keys"]))

    return _let(F.struct(a.alias("a"), b.alias("b")), recover)


def likeness(a: Column, others: Column) -> Column:
    """For each of the array ``others``, the share of both texts' paragraphs that the other has too.

    It is 1 for two empty texts.  One call for several fingerprints is planned
    much faster than a call for each.
    """
    def share(b: Column) -> Column:
        total = F.size(a["keys"]) + F.size(b["keys"])
        return F.when(total == 0, F.lit(1.0)).otherwise(1 - F.size(differences(a, b)) / total)

    return F.transform(others, share)
