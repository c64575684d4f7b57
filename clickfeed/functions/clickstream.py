"""Parsing rules for web hits: event codes, product items, referrers and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by "trimmed" in the parsing rules: space, tab, LF, CR, FF, VT.
WHITESPACE = " \t\n\r\f\u000b"

# The event code of a purchase hit.
PURCHASE = 1
# Event codes of the shopping steps used by the funnel reports.
PRODUCT_VIEW = 2
CHECKOUT = 11
CART_ADD = 12

# Markers that introduce a search keyword in a referrer, case-sensitive.
SEARCH_MARKERS = "[pqk]="

# Visits end after this many seconds without a hit.
VISIT_GAP_SECONDS = 1800


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def split_list(c) -> Column:
    """Split a packed list on every comma; empty and untrimmed items are kept."""
    return F.split(_col(c), ",")


def event_code(token) -> Column:
    """A token's integer code: trimmed, base-10, optional sign, 32-bit; else null."""
    t = trim_ws(token)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def event_codes(event_list) -> Column:
    """The integer code of every comma-separated token (null where not an integer)."""
    return F.transform(split_list(event_list), event_code)


def _code_pattern(code: int) -> str:
    """Regex matching one comma-separated token that, trimmed, is the integer ``code``.

    ``\\s`` is exactly the trimmed white space; '+' and leading zeros are allowed as in
    an integer literal.  Matching stays in the JVM with whole-stage code generation.
    """
    if code <= 0:
        raise ValueError("event codes are positive")
    return rf"(?<=^|,)\s*\+?0*{code}\s*(?=,|$)"


def holds_code(event_list, code: int) -> Column:
    """True when some token of the event list is the integer ``code``.

    Null lists give false, so the result can be used directly as a filter or flag.
    """
    return F.coalesce(_col(event_list).rlike(_code_pattern(code)), F.lit(False))


def code_count(event_list, code: int) -> Column:
    """How many tokens of the event list are the integer ``code`` (null for a null list)."""
    return F.regexp_count(_col(event_list), F.lit(_code_pattern(code)))


def purchase_tokens(event_list) -> Column:
    """One element per token equal to the purchase code; '1,1' gives two."""
    return F.array_repeat(F.lit(PURCHASE), code_count(event_list, PURCHASE))


def field(item, index: int, sep: str = ";") -> Column:
    """The ``index``-th (0-based) ``sep``-separated field of ``item``; null if too short."""
    return F.get(F.split(_col(item), sep), index)


def product_revenue(item) -> Column:
    """Revenue text of a product item: its fourth ';' field, kept as text."""
    return field(item, 3)


def product_name(item) -> Column:
    """Product name of an item: its second ';' field, as is."""
    return field(item, 1)


def search_keyword(referrer) -> Column:
    """Text after the first p=, q= or k= up to the next '&', the next marker or the end.

    Case-sensitive and unanchored ('?group=7&q=kite' gives '7'); nothing is decoded.
    Null when the referrer is null or has no marker.
    """
    return F.get(F.split(F.get(F.split(_col(referrer), SEARCH_MARKERS), 1), "&"), 0)


def referrer_domain(referrer) -> Column:
    """Text after the first '//' up to the next '/' or the end; null without '//'.

    Case, 'www.', ports, query strings and fragments are kept as they are.
    """
    return F.get(F.split(F.get(F.split(_col(referrer), "//"), 1), "/"), 0)


# Latest epoch second a timestamp can hold (9999-12-31 23:59:59 UTC); larger digit
# runs cannot be times and are treated as invalid instead of failing the query.
MAX_EPOCH_SECONDS = 253402300799


def event_seconds(hit_time_gmt) -> Column:
    """Event time as epoch seconds (bigint) from text; trimmed digits only, else null."""
    t = trim_ws(hit_time_gmt)
    secs = t.try_cast("bigint")
    return F.when(t.rlike(r"^[0-9]+$") & (secs <= MAX_EPOCH_SECONDS), secs)


def event_time(hit_time_gmt) -> Column:
    """Event time from epoch-seconds text: trimmed digits only, else null."""
    return F.timestamp_seconds(event_seconds(hit_time_gmt))


def local_time(date_time) -> Column:
    """Site-local wall-clock time from 'yyyy-MM-dd HH:mm:ss' text; null if invalid."""
    return F.try_to_timestamp(_col(date_time), F.lit("yyyy-MM-dd HH:mm:ss"))


def local_day(date_time) -> Column:
    """Site-local calendar date of a 'yyyy-MM-dd HH:mm:ss' text; null if invalid."""
    return F.to_date(local_time(date_time))


def revenue_amount(text) -> Column:
    """Revenue text as decimal(20,2): trimmed digits, optional '.' and up to two digits."""
    t = trim_ws(text)
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]{0,2})?$"), t.try_cast("decimal(20,2)"))
