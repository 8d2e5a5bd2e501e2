"""Scalar column helpers: names, form-value parsing, dates, arrays, structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Accepted written date forms: ISO year-month-day with two-digit month and
# day, or month/day/year with one- or two-digit month and day.
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
INTEGER_RE = r"^[+-]?[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trim spaces; an empty result means the value was not supplied."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """True for null, empty or all-space text."""
    return blank_to_null(c).isNull()


def parse_date(c: ColumnOrName) -> Column:
    """Trimmed yyyy-mm-dd or m/d/yyyy text to a date; null if not a real day."""
    t = blank_to_null(c)
    return (F.when(t.rlike(ISO_DATE_RE), F.try_to_date(t, "yyyy-MM-dd"))
             .when(t.rlike(US_DATE_RE), F.try_to_date(t, "M/d/yyyy")))


def parse_long(c: ColumnOrName) -> Column:
    """Trimmed optional sign and digits to bigint; null otherwise or on overflow."""
    t = blank_to_null(c)
    return F.when(t.rlike(INTEGER_RE), t.try_cast("bigint"))


def parse_int(c: ColumnOrName) -> Column:
    """Trimmed optional sign and digits to int; null otherwise or on overflow."""
    t = blank_to_null(c)
    return F.when(t.rlike(INTEGER_RE), t.try_cast("int"))


def unparsable(raw: ColumnOrName, parsed: Column) -> Column:
    """A supplied (non-blank) value that did not parse."""
    return blank_to_null(raw).isNotNull() & parsed.isNull()


def shift_years(d: ColumnOrName, years: ColumnOrName) -> Column:
    """Date plus whole years (negative to go back), clamping Feb 29."""
    return F.add_months(_col(d), _col(years) * 12)


def array_pick(values: list, index: Column) -> Column:
    """Element ``index`` (0-based) of a literal list; null when out of range."""
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def struct_build(**fields: ColumnOrName) -> Column:
    """A struct column with the given field names, in the given order."""
    return F.struct(*[_col(c).alias(name) for name, c in fields.items()])


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose pass condition is not true, else null.

    A rule passes only when its condition is true; a null outcome fails.
    """
    out = None
    for name, ok in rules:
        failed = ~F.coalesce(ok, F.lit(False))
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out if out is not None else F.lit(None).cast("string")


def stamp_context(df, as_of=None, user: str | None = None):
    """Add the statement's time, date and user as columns.

    Given values are literals, so the plan is reproducible; otherwise the
    session's ``current_timestamp()``, ``current_date()`` and
    ``current_user()`` are used, each fixed once per query.
    """
    now = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return df.withColumns({
        "stamped_at": now,
        "stamped_on": now.cast("date"),
        "stamped_by": F.lit(user) if user is not None else F.current_user(),
    })


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
