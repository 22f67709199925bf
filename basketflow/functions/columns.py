"""Column expressions for event fields.

Every expression here is a built-in Spark function, so it runs inside whole-stage code
generation. Casts use the ``try_`` forms: bad input becomes NULL instead of failing the
job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard price tiers: (upper bound included, label); the first match wins and a
# price that matches none (above 1000, NULL or NaN) is Luxury.
PRICE_TIERS = [
    ("lt", 50.0, "1. Budget (<$50)"),
    ("le", 150.0, "2. Entry ($50-$150)"),
    ("le", 500.0, "3. Mid-Range ($150-$500)"),
    ("le", 1000.0, "4. Premium ($500-$1000)"),
]
LUXURY_TIER = "5. Luxury ($1000+)"

# Wire times are 'yyyy-MM-dd HH:mm:ss', optionally followed by ' UTC'.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_level(code: str | Column, level: int) -> Column:
    """Part ``level`` (1-based) of a dotted category path; NULL when it has no such part.

    ``'toys.'`` has an empty second part, which stays empty text.
    """
    return F.get(F.split(_col(code), "[.]"), level - 1)


def clean_price(price: str | Column) -> Column:
    """A price with NaN turned into NULL."""
    return F.nanvl(_col(price), F.lit(None).cast("double"))


def money_parts(price: str | Column) -> tuple[Column, Column]:
    """A price as an exact two-place decimal, and as a double if it has more than 16 digits
    before the point. One of them is NULL, both are for a price that is NULL or NaN."""
    value = clean_price(price)
    exact = value.try_cast("decimal(18,2)")
    return exact, F.when(exact.isNull(), value)


def money_total(exact: str | Column, rest: str | Column) -> Column:
    """The sum of prices in two parts as a double; NULL if there is none.

    The decimals are summed exactly, so their total does not depend on row order.
    """
    total, more = F.sum(exact).cast("double"), F.sum(rest)
    return F.coalesce(total + more, total, more)


def money_sum(price: str | Column) -> Column:
    """The sum of all prices as a double; NULL if there is none."""
    return money_total(*money_parts(price))


def is_event(event_type: str | Column, name: str) -> Column:
    """True for events of exactly this type, False otherwise (never NULL)."""
    return F.coalesce(_col(event_type) == F.lit(name), F.lit(False))


def weekday(ts: str | Column) -> Column:
    """Day of week in the session time zone, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ts))


def event_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp (in the session time zone)."""
    return F.to_date(_col(ts))


def parse_event_time(text: str | Column) -> Column:
    """Wire time text to a timestamp; anything but the wire format is NULL.

    The common case (exactly 19 characters, optionally followed by ' UTC') is checked
    with cheap length and suffix tests; the strict pattern then rejects anything else.
    """
    t = _col(text)
    body = F.when(F.length(t) == 19, t).when(
        (F.length(t) == 23) & t.endswith(" UTC"), F.substring(t, 1, 19)
    )
    return F.try_to_timestamp(body, F.lit(EVENT_TIME_PATTERN))


def parse_whole_number(text: str | Column, target: str) -> Column:
    """Numeric text (decimal or exponent form) whose value is whole, as ``target``.

    '12.0' and '1.2E1' give 12; fractions, words and values outside the target type
    give NULL.
    """
    t = _col(text)
    exact = t.try_cast("decimal(38,18)")
    return F.coalesce(t.try_cast(target), F.when(exact == F.floor(exact), exact.try_cast(target)))


def parse_price(text: str | Column) -> Column:
    """A price from decimal or exponent text; names such as NaN or Infinity, type suffixes
    and other text give NULL."""
    t = _col(text)
    return F.when(~t.rlike(r"[^0-9eE.+\-\s]"), t.try_cast("double"))


def strip_nonfinite_quotes(text: str | Column) -> Column:
    """Bare NaN and Infinity tokens decode as quoted text; drop the quotes."""
    t = _col(text)
    return F.when(t.startswith('"'), F.regexp_replace(t, r'^"(NaN|-?Infinity)"$', "$1")).otherwise(t)


def price_tier(price: str | Column) -> Column:
    """The dashboard's price tier label for a price."""
    p = _col(price)
    expr = None
    for op, bound, label in PRICE_TIERS:
        cond = (p < bound) if op == "lt" else (p <= bound)
        cond = cond & ~F.isnan(p)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(LUXURY_TIER)


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a seed and key columns.

    It depends only on the seed and the key values, never on row order or partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
