"""Column expressions that turn raw extract text into typed values.

All functions return native Spark ``Column`` expressions, so they stay inside whole-stage code
generation and never call Python per row.  Two families exist:

* strict conversions, which fail the job on text that is not a number (a load must not silently
  turn a bad file into NULLs), and
* lenient conversions, which turn unparseable text into NULL (used where the source is known to
  carry placeholders such as ``n/d`` or ``-``).

Strict conversions raise through ``raise_error`` instead of relying on the session's ANSI setting,
so they behave the same whatever ``spark.sql.ansi.enabled`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after Brazilian separators have been rewritten: optional sign, digits,
# optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An optional sign followed by decimal digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Leading or trailing white space (Java's \s: space, tab, line breaks, form feed).
OUTER_WHITESPACE = r"^\s+|\s+$"

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020 only)."""
    return F.trim(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(_col(c), OUTER_WHITESPACE, "")


def strict_cast(c: Column | str, to: str, what: str) -> Column:
    """Cast text to ``to``; NULL stays NULL and any text the cast rejects fails the job."""
    c = _col(c)
    converted = c.try_cast(to)
    return (
        F.when(c.isNull(), F.lit(None).cast(to))
        .when(converted.isNotNull(), converted)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {what} text: '"), c, F.lit("'"))).cast(to)
        )
    )


def strict_int(c: Column | str) -> Column:
    """Integer code from digit text ('05' is 5); non-integer text fails the job."""
    return strict_cast(c, "int", "integer")


def decimal_comma(c: Column | str, to: str = MONEY_TYPE) -> Column:
    """Number written with ',' as the decimal point and no thousands mark, rounded half up.

    '1500,50' is 1500.50. Text that is not a number fails the job.
    """
    return strict_cast(F.translate(_col(c), ",", "."), to, "decimal")


def decimal_comma_int(c: Column | str) -> Column:
    """Integer code written as a decimal-comma number: round half up to 2 places, then truncate.

    '49' is 49, '49,90' is 49, '49,999' is 50. Text that is not a number fails the job.
    """
    return decimal_comma(c, "decimal(10,2)").cast("int")


def money_text(c: Column | str) -> Column:
    """Brazilian money text rewritten to plain notation: outer spaces stripped, '.' dropped, ',' to '.'."""
    return F.translate(F.translate(trim_spaces(c), ".", ""), ",", ".")


def lenient_money(c: Column | str) -> Column:
    """Brazilian money text as DECIMAL(18,2); anything that is not a number becomes NULL.

    '1.234,56' is 1234.56, '12.5' is 125.00 (every dot is a thousands mark), '1e3' is 1000.00;
    '-', 'n/d', 'R$ 1,00', '(1,00)' and '1,2,3' are NULL, and so is a value too large for the type.
    """
    plain = money_text(c)
    return F.when(F.regexp_like(plain, F.lit(DECIMAL_NUMBER)), plain.try_cast(MONEY_TYPE))


def money_rejected(c: Column | str) -> Column:
    """True when the text is present but :func:`lenient_money` turns it into NULL."""
    c = _col(c)
    return c.isNotNull() & lenient_money(c).isNull()


def lenient_int(c: Column | str) -> Column:
    """Count text as INT when it is an optional sign and digits within 32 bits, else NULL.

    Outer white space is ignored ('007' is 7, ' 12 ' is 12); '12.0', '1.234', '1e2', '0x10',
    'N/D' and '2147483648' are NULL.
    """
    s = strip_whitespace(c)
    return F.when(F.regexp_like(s, F.lit(SIGNED_DIGITS)), s.try_cast("int"))


def int_rejected(c: Column | str) -> Column:
    """True when the text is present but :func:`lenient_int` turns it into NULL."""
    c = _col(c)
    return c.isNotNull() & lenient_int(c).isNull()


# --- the same rules as DuckDB SQL text, used by reference queries that check the Spark jobs ---------


def lenient_money_sql(column: str) -> str:
    """DuckDB expression equal to :func:`lenient_money` applied to ``column``."""
    plain = f"replace(replace(trim({column}, ' '), '.', ''), ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({plain}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({plain} AS DECIMAL(18,2)) END"
    )


def lenient_int_sql(column: str) -> str:
    """DuckDB expression equal to :func:`lenient_int` applied to ``column``."""
    stripped = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+') THEN TRY_CAST({stripped} AS INTEGER) END"
