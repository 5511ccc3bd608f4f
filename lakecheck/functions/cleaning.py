"""Column expressions that clean and flag raw text values.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never leave the JVM.  Parsing never throws under ANSI mode: unparseable text becomes null.

Each cleaning step exists as a ``*_sql`` builder that turns SQL text into SQL text, so a whole
projection reaches Spark as one expression per column, and as a ``Column`` function that
applies the same expression to a named column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw values that mean "missing" wherever they appear as the whole value of a field.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]

# After stripping, these two spellings of a missing value also become null.
STRIPPED_NULLS = ["None", "nan"]

# The Unicode White_Space characters, stripped from both ends of cleaned text.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# A plain decimal or scientific number, optionally signed and padded; nothing else parses.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An ISO-8601 calendar date.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# An ISO-8601 date-time: date, 'T' or space, hours and minutes, optional seconds and fraction.
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(s: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(values: list[str]) -> str:
    return ", ".join(sql_string(v) for v in values)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ----------------------------------------------------------------------------- SQL text builders

def null_token_sql(x: str) -> str:
    """Null when the whole value is one of ``NULL_TOKENS``, else the value unchanged."""
    return f"(CASE WHEN {x} IN ({_in_list(NULL_TOKENS)}) THEN NULL ELSE {x} END)"


def _unicode_literal(s: str) -> str:
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in s) + "'"


def strip_space_sql(x: str) -> str:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return f"trim(BOTH {_unicode_literal(WHITE_SPACE)} FROM {x})"


def clean_text_sql(x: str) -> str:
    """Strip white space; the stripped spellings ``None`` and ``nan`` become null ('' stays '')."""
    s = strip_space_sql(x)
    return f"(CASE WHEN {s} IN ({_in_list(STRIPPED_NULLS)}) THEN NULL ELSE {s} END)"


def parse_date_sql(x: str, fmt: str = "yyyy-MM-dd") -> str:
    """A real calendar date written exactly as ``fmt``, else null.

    For the default ISO format the text must also have exactly four, two and two digits.
    """
    parsed = f"try_to_date({x}, {sql_string(fmt)})"
    if fmt == "yyyy-MM-dd":
        return f"(CASE WHEN {x} RLIKE {sql_string(_ISO_DATE)} THEN {parsed} END)"
    return parsed


def parse_datetime_sql(x: str) -> str:
    """An ISO-8601 date-time as ``timestamp_ntz``, else null."""
    return f"(CASE WHEN {x} RLIKE {sql_string(_ISO_DATETIME)} THEN try_cast({x} AS TIMESTAMP_NTZ) END)"


def parse_number_sql(x: str) -> str:
    """A finite double, else null.  NaN, infinities and junk such as ``1,250.00`` are null."""
    d = f"(CASE WHEN {x} RLIKE {sql_string(_NUMBER)} THEN try_cast({x} AS DOUBLE) END)"
    return f"(CASE WHEN NOT isnan({d}) AND abs({d}) != double('infinity') THEN {d} END)"


def round2_sql(x: str) -> str:
    """Round half to even at two places, the way array libraries round money."""
    return f"(rint(({x}) * 100.0) / 100.0)"


def parse_count_sql(x: str) -> str:
    """An integer count: the number truncated toward zero, 0 when missing or unparseable."""
    d = parse_number_sql(x)
    return f"coalesce(CAST(CASE WHEN abs({d}) < 2147483648.0 THEN {d} END AS INT), 0)"


def flag_sql(predicate: str) -> str:
    """A never-null validity flag: a null predicate counts as false."""
    return f"coalesce({predicate}, false)"


def email_is_valid_sql(x: str) -> str:
    """Has an ``@`` and a ``.`` somewhere after the last ``@``."""
    return flag_sql(f"(contains({x}, '@') AND contains(substring_index({x}, '@', -1), '.'))")


def date_in_range_sql(x: str, lo: dt.date, hi: dt.date | dt.datetime) -> str:
    """``lo <= x <= hi``, both ends inclusive; null is false."""
    hi_date = hi.date() if isinstance(hi, dt.datetime) else hi
    return flag_sql(f"({x} BETWEEN DATE'{lo.isoformat()}' AND DATE'{hi_date.isoformat()}')")


# ----------------------------------------------------------------------------- Column forms

def null_token(c: Column | str) -> Column:
    """Null when the whole value is one of ``NULL_TOKENS``, else the value unchanged."""
    if isinstance(c, str):
        return F.expr(null_token_sql(quote_name(c)))
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Strip white space and turn the stripped spellings ``None`` and ``nan`` into null."""
    if isinstance(c, str):
        return F.expr(clean_text_sql(quote_name(c)))
    s = strip_space(c)
    return F.when(s.isin(STRIPPED_NULLS), F.lit(None).cast("string")).otherwise(s)


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """A real calendar date written exactly as ``fmt``, else null."""
    if isinstance(c, str):
        return F.expr(parse_date_sql(quote_name(c), fmt))
    parsed = F.call_function("try_to_date", c, F.lit(fmt))
    return F.when(c.rlike(_ISO_DATE), parsed) if fmt == "yyyy-MM-dd" else parsed


def parse_datetime(c: Column | str) -> Column:
    """An ISO-8601 date-time as ``timestamp_ntz``, else null."""
    if isinstance(c, str):
        return F.expr(parse_datetime_sql(quote_name(c)))
    return F.when(c.rlike(_ISO_DATETIME), c.try_cast("timestamp_ntz"))


def parse_number(c: Column | str) -> Column:
    """A finite double, else null."""
    if isinstance(c, str):
        return F.expr(parse_number_sql(quote_name(c)))
    d = F.when(c.rlike(_NUMBER), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def round2(c: Column) -> Column:
    """Round half to even at two places, the way array libraries round money."""
    return F.rint(c * 100.0) / 100.0


def flag(predicate: Column) -> Column:
    """A never-null validity flag: a null predicate counts as false."""
    return F.coalesce(predicate, F.lit(False))


def email_is_valid(c: Column | str) -> Column:
    """Has an ``@`` and a ``.`` somewhere after the last ``@``."""
    if isinstance(c, str):
        return F.expr(email_is_valid_sql(quote_name(c)))
    return flag(c.contains("@") & F.substring_index(c, "@", -1).contains("."))


def date_in_range(c: Column | str, lo: dt.date, hi: dt.date | dt.datetime) -> Column:
    """``lo <= c <= hi``, both ends inclusive; null is false."""
    if isinstance(c, str):
        return F.expr(date_in_range_sql(quote_name(c), lo, hi))
    hi_date = hi.date() if isinstance(hi, dt.datetime) else hi
    return flag(c.between(F.lit(lo), F.lit(hi_date)))
