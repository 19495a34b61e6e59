"""Typed readings of text fields and the small scalar rules of the marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import MONEY

# A whole number, optionally signed; anything else is not an id or a quantity.
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
# A calendar date at the start of the field; a time part may follow.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def to_long(v: Column) -> Column:
    return F.when(v.rlike(_INTEGER), v.try_cast("bigint"))


def to_int(v: Column) -> Column:
    return F.when(v.rlike(_INTEGER), v.try_cast("int"))


def to_money(v: Column) -> Column:
    """Decimal(18,2), rounded half-up to cents; unparseable text is NULL."""
    return v.try_cast(MONEY)


def to_sale_date(v: Column) -> Column:
    """The date in the first ten characters; a time of day is dropped."""
    return F.when(v.rlike(_DATE_PREFIX), F.substring(v, 1, 10).try_cast("date"))


def month_key(d: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def money_out(amount: Column) -> Column:
    """Exact decimal sums leave the job as doubles only at the very end."""
    return amount.cast("double")
