"""Rules for decoding crawled text fields, as Spark SQL expressions.

Every crawled shop field is nullable text. Each rule below is written once,
as SQL expression text over a column reference, so a wide projection is
built with one call into the JVM per column rather than one per function;
the ``Column`` helpers wrap the same text for DataFrame code. Everything is
a built-in expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.config import MISSING_TIME, PLATFORM_IDS

# Anchored with \A and \z: Java's "$" also matches before a final line break.
_INT_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_DIGITS_TEXT = r"\A[0-9]+\z"


def _sql_regex(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def blank_number_sql(c: str) -> str:
    """SQL: the text is null, '' or 'null' (it decodes to zero)."""
    return f"({c} IS NULL OR {c} = '' OR {c} = 'null')"


def malformed_int_sql(c: str) -> str:
    """SQL: non-blank text that is not a signed ASCII integer fitting 32 bits."""
    well_formed = f"({c} RLIKE {_sql_regex(_INT_TEXT)} AND try_cast({c} AS INT) IS NOT NULL)"
    return f"(NOT {blank_number_sql(c)} AND NOT {well_formed})"


def malformed_decimal_sql(c: str) -> str:
    """SQL: non-blank text that is not a signed ASCII decimal number."""
    return f"(NOT {blank_number_sql(c)} AND NOT {c} RLIKE {_sql_regex(_DECIMAL_TEXT)})"


def blank_to_zero_int_sql(c: str) -> str:
    """SQL: 0 for blank text, else the integer value.

    Callers drop malformed text first; what is left always casts, so
    ``try_cast`` never hides an error here.
    """
    return f"CASE WHEN {blank_number_sql(c)} THEN 0 ELSE try_cast({c} AS INT) END"


def blank_to_zero_double_sql(c: str) -> str:
    """SQL: 0.0 for blank text, else the decimal value as a double."""
    return f"CASE WHEN {blank_number_sql(c)} THEN CAST(0.0 AS DOUBLE) ELSE try_cast({c} AS DOUBLE) END"


def digits_or_zero_sql(c: str) -> str:
    """SQL: the value when the whole text is ASCII digits fitting an int, else 0."""
    return f"CASE WHEN {c} RLIKE {_sql_regex(_DIGITS_TEXT)} THEN coalesce(try_cast({c} AS INT), 0) ELSE 0 END"


def missing_time_sql(c: str) -> str:
    """SQL: the missing-time text for null or '', else the text unchanged."""
    return f"coalesce(nullif({c}, ''), '{MISSING_TIME}')"


def platform_id_sql(c: str = "`platform`") -> str:
    """SQL: platform ID of a source table prefix (TM 1, JD 2, FS 3), else null."""
    cases = " ".join(f"WHEN '{prefix}' THEN {pid}" for prefix, pid in PLATFORM_IDS.items())
    return f"CAST(CASE {c} {cases} END AS INT)"


def province_key_sql(c: str) -> str:
    """SQL: the province used for counting; null and '' count as the text 'null'."""
    return f"coalesce(nullif({c}, ''), 'null')"


def true_flag_sql(c: str) -> str:
    """SQL: exactly the text 'true'; null and other spellings are not true."""
    return f"({c} <=> 'true')"


# --- the same rules as Column objects, for DataFrame code -----------------

def blank_to_zero_int(name: str) -> Column:
    """0 for blank text in column ``name``, else its integer value."""
    return F.expr(blank_to_zero_int_sql(quoted(name)))


def blank_to_zero_double(name: str) -> Column:
    """0.0 for blank text in column ``name``, else its decimal value."""
    return F.expr(blank_to_zero_double_sql(quoted(name)))


def digits_or_zero(name: str) -> Column:
    """The value of all-digit text in column ``name`` fitting an int, else 0."""
    return F.expr(digits_or_zero_sql(quoted(name)))


def is_malformed_int(name: str) -> Column:
    """Non-blank text in column ``name`` that is not a 32-bit signed integer."""
    return F.expr(malformed_int_sql(quoted(name)))


def is_malformed_decimal(name: str) -> Column:
    """Non-blank text in column ``name`` that is not a signed decimal number."""
    return F.expr(malformed_decimal_sql(quoted(name)))


def with_missing_time(name: str) -> Column:
    """Column ``name`` with the missing-time text for null or ''."""
    return F.expr(missing_time_sql(quoted(name)))


def platform_id(name: str = "platform") -> Column:
    """Platform ID of the source table prefix in column ``name``."""
    return F.expr(platform_id_sql(quoted(name)))


def province_key(name: str) -> Column:
    """Province of column ``name`` for counting; null and '' become 'null'."""
    return F.expr(province_key_sql(quoted(name)))


def is_true_flag(name: str) -> Column:
    """Column ``name`` is exactly the text 'true'."""
    return F.expr(true_flag_sql(quoted(name)))


def platform_prefix(platform_ids: int | list[int] | tuple[int, ...]) -> list[str]:
    """Source table prefixes of the given platform IDs, for scan filters."""
    ids = [platform_ids] if isinstance(platform_ids, int) else list(platform_ids)
    by_id = {v: k for k, v in PLATFORM_IDS.items()}
    return [by_id[i] for i in ids if i in by_id]
