"""Column expressions shared by all operators.

All of these are built-in Spark expressions (no Python UDFs), so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from furlong.functions import codes

# A plain optionally-signed integer, surrounding ASCII spaces allowed.
INT_PATTERN = r"^ *[+-]?[0-9]+ *$"
# A plain decimal number (no exponent, no letters), surrounding ASCII spaces allowed.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Text to bigint; NULL when NULL, not a plain integer, or out of range."""
    c = col(c)
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    """Text to double; NULL when NULL or not a plain decimal number ('12d' gives NULL)."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def tenths(c: str | Column) -> Column:
    """Text holding tenths (odds, weights, splits) as a decimal value."""
    return parse_double(c) / F.lit(10)


def strict_int(c: str | Column, what: str) -> Column:
    """Text to bigint that fails the job on a non-NULL value that is not an integer."""
    c = col(c)
    return (F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when(c.rlike(INT_PATTERN), F.trim(c).cast("bigint"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{what}: not an integer: "), c)).cast("bigint")))


def strict_double(c: str | Column, what: str) -> Column:
    """Text to double that fails the job on a non-NULL value that is not a number."""
    c = col(c)
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(c.rlike(DECIMAL_PATTERN), F.trim(c).cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{what}: not a number: "), c)).cast("double")))


def digits_only_int(c: str | Column) -> Column:
    """Every non-digit removed, then read as an integer (NULL when nothing is left)."""
    return parse_int(F.regexp_replace(col(c), r"[^0-9]", ""))


def digits_dots_double(c: str | Column) -> Column:
    """All but digits and dots removed, then read as a double (NULL when unparsable)."""
    return parse_double(F.regexp_replace(col(c), r"[^0-9.]", ""))


def decode(c: str | Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Exact-match code to label; other values and NULL give `default` (NULL by default)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), col(c))
    return looked if default is None else F.coalesce(looked, default)


def flag(pred: Column, yes: str = codes.YES, no: str | None = codes.NO) -> Column:
    """Predicate to a text flag; NULL counts as false.  `no=None` gives yes/NULL flags."""
    out = F.when(pred, F.lit(yes))
    return out if no is None else out.otherwise(F.lit(no))


def bands(value: Column, spec: Iterable[tuple[str, float | None, float | None]]) -> Column:
    """First band whose inclusive [lo, hi] holds the value gives its label; none gives NULL."""
    out = None
    for label, lo, hi in spec:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= F.lit(lo))
        if hi is not None:
            cond = cond & (value <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def race_prefix(c: str | Column) -> Column:
    """Race id (16 characters) of a runner id."""
    return F.substring(col(c), 1, 16)


def start_time(date_text: str | Column, hhmm_text: str | Column) -> Column:
    """Zone-less start date-time from yyyyMMdd and HH:mm text (':' removed, read as HHmm).

    NULL when either part is NULL; any other malformed text fails the job (strict parse).
    """
    return F.to_timestamp_ntz(F.concat(col(date_text), F.replace(col(hhmm_text), F.lit(":"), F.lit(""))),
                              F.lit("yyyyMMddHHmm"))


def parse_ymd(c: str | Column) -> Column:
    """yyyyMMdd text to a date; NULL when invalid."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def date_label(d: Column) -> Column:
    """yyyy年MM月dd日(曜) for a date, weekday character Sunday first; NULL for NULL."""
    weekday = F.element_at(F.array(*[F.lit(w) for w in codes.WEEKDAYS]), F.dayofweek(d))
    return F.concat(F.date_format(d, "yyyy年MM月dd日"), F.lit("("), weekday, F.lit(")"))


# Japan Standard Time has had a fixed +09:00 offset without daylight saving since 1951.
TOKYO_OFFSET_SECONDS = 9 * 3600


def tokyo_hhmm(ts: str | Column) -> Column:
    """An instant's Asia/Tokyo wall-clock time as HH:mm, independent of the session zone."""
    secs = F.pmod(F.unix_seconds(col(ts)) + F.lit(TOKYO_OFFSET_SECONDS), F.lit(86400))
    return F.when(col(ts).isNotNull(),
                  F.format_string("%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int")))


def tokyo_year(ts: Column) -> Column:
    """Calendar year in Asia/Tokyo of an instant."""
    return F.year(F.date_from_unix_date(F.floor((F.unix_seconds(ts) + F.lit(TOKYO_OFFSET_SECONDS)) / 86400).cast("int")))


def btrim_ws(c: str | Column) -> Column:
    """Remove leading and trailing ASCII and ideographic (U+3000) spaces."""
    return F.btrim(col(c), F.lit(" 　"))
