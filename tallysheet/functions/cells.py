"""Lenient parsers for manually entered cells. They never raise on malformed input.

A cell is *blank* if it is null or empty, and *invalid* if it is non-blank but cannot be parsed. The ``try_``
parsers return null in both cases; the others return 0. All take a column name. They run on every cell of the
largest tables, so each has a fast path for the common format and normalizes only the remaining values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted number and date formats.
_PLAIN_NUMBER_PATTERN = r"\A[0-9]++\.?[0-9]*+\z"
_NUMBER_PATTERN = (
    r"(?i)\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)\z"
)
_YEAR_PATTERN = r"(?!0000)([0-9]{4})"
_YEAR_FIRST_PATTERN = rf"{_YEAR_PATTERN}-([0-9][0-9]?)-([0-9][0-9]?)"
_MONTH_FIRST_PATTERN = rf"([0-9][0-9]?)/([0-9][0-9]?)/{_YEAR_PATTERN}"
_TIME_PATTERN = r"( [0-9][0-9]?:[0-9]{2}:[0-9]{2})"
_DATE_PATTERN = (
    rf"(?U)\A\s*+(?:{_YEAR_FIRST_PATTERN}|{_MONTH_FIRST_PATTERN}){_TIME_PATTERN}?\s*+\z"
)


def text(cell: str) -> Column:
    """Return the raw cell value as a string, replacing null with ``''``."""
    return F.expr(f"coalesce(cast(`{cell}` AS string), '')")


def is_non_blank(cell: str) -> Column:
    """Return whether the cell is neither null nor empty. Whitespace-only cells count as non-blank."""
    return F.expr(f"`{cell}` IS NOT NULL AND `{cell}` != ''")


def trim_whitespace(cell: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text(cell), F.lit(_WHITESPACE_CHARS))


def label(cell: str) -> Column:
    """Normalize a label by trimming and upper-casing it, so that its variants compare equal."""
    return F.upper(trim_whitespace(cell))


def row_hash(*columns: str) -> Column:
    """Return a SHA-256 digest that matches only when all columns match, treating null as ``''``.

    Used in place of wide rows in shuffles. Value lengths are hashed too, so column boundaries are unambiguous.
    """
    value_exprs = [f"coalesce(`{name}`, '')" for name in columns]
    lengths_sql = ", ".join(f"octet_length({cell})" for cell in value_exprs)
    return F.expr(
        f"unhex(sha2(concat({', '.join(value_exprs)}, ':', xxhash64({lengths_sql})), 256))"
    )


def _number_sql(cell: str) -> str:
    cleaned = f"replace(btrim({cell}, '{_WHITESPACE_CHARS}'), ',')"
    return f"""
        CASE WHEN {cell} = '0' THEN 0D
             WHEN {cell} != '' THEN double(
                 CASE WHEN {cell} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {cell}
                      WHEN {cleaned} RLIKE r'{_NUMBER_PATTERN}' THEN {cleaned}
                 END)
        END"""


def _force_codegen_split(expr: str) -> str:
    """Reference an expression twice so that Spark generates a separate method for it. The value is unchanged.

    When inlined, a dozen parsers produce a method too large for the JVM to optimise, and scans run three times slower.
    """
    return f"greatest({expr}, {expr})"


def try_number(cell: str) -> Column:
    """Parse an ASCII decimal or infinity, ignoring commas and surrounding whitespace."""
    return F.expr(_force_codegen_split(_number_sql(f"`{cell}`")))


def number(cell: str) -> Column:
    """Parse a number, defaulting to 0. Negative and infinite values are preserved."""
    return F.coalesce(try_number(cell), F.lit(0.0))


def finite_number(cell: str) -> Column:
    """Parse a number, returning 0 for blank, invalid or infinite values."""
    value = _number_sql(f"`{cell}`")
    # Subtracting the value from itself gives 0 if it is finite and NaN if it is infinite.
    return F.expr(f"coalesce(nanvl({value} - {value} + {value}, 0D), 0D)")


def _score_sql(cell: str) -> str:
    without_percent = _number_sql(f"replace({cell}, '%')")
    return (
        f"if(contains({cell}, '%') AND contains({cell}, ','), NULL, {without_percent})"
    )


def _ratio_sql(score: str) -> str:
    score = _force_codegen_split(score)
    clamped = f"least(greatest(0D, {score} / if({score} > 1, 100, 1)), 1D)"
    # Resolve apparent rounding ties using the double's exact value. Unlike round and bround,
    # format_number does this, and is wrong only at 0.00005.
    return f"""
        CASE WHEN {clamped} * 1e4 % 1 != 0.5D THEN rint({clamped} * 1e4) / if({score} IS NULL, NULL, 1e4)
             WHEN {score} = 0.00005D THEN 0.0001D
             ELSE double(format_number({clamped}, 4))
        END"""


def try_parse_score(cell: str) -> Column:
    """Parse the unscaled number in a ratio cell. ``%`` is ignored, but is invalid in combination with a comma."""
    return F.expr(_force_codegen_split(_score_sql(f"`{cell}`")))


def try_parse_ratio(cell: str) -> Column:
    """Parse a ratio, clamped to [0, 1] and rounded to four decimal places.

    The scale is inferred from magnitude alone: any value above 1 is a percentage. So ``95%``, ``95`` and ``0.95``
    are equivalent, and ``1%`` parses as 1.
    """
    return F.expr(_ratio_sql(_score_sql(f"`{cell}`")))


def ratio(cell: str) -> Column:
    """Parse a ratio, defaulting to 0."""
    return F.coalesce(try_parse_ratio(cell), F.lit(0.0))


def plain_ratio(cell: str) -> Column:
    """Parse a ratio using the project report's rules: a cell containing ``%`` is invalid and yields 0."""
    return F.coalesce(F.expr(_ratio_sql(_number_sql(f"`{cell}`"))), F.lit(0.0))


def try_timestamp(cell: str) -> Column:
    """Parse a valid ``yyyy-M-d`` or ``M/d/yyyy`` date, with optional `` H:mm:ss``, as a ``timestamp_ntz``."""
    cell = f"`{cell}`"
    # Normalize both formats to year-month-day. In the last branch, the other format's capture groups are empty.
    year = f"substring_index({cell}, '/', -1)"
    month_and_day = f"substring_index({cell}, '/', 2)"
    timestamp_sql = rf"""
        try_cast(CASE
            WHEN {cell} RLIKE r'\A{_YEAR_FIRST_PATTERN}\z' THEN {cell}
            WHEN {cell} RLIKE r'\A{_MONTH_FIRST_PATTERN}\z' THEN {year} || '-' || replace({month_and_day}, '/', '-')
            WHEN {cell} RLIKE r'{_DATE_PATTERN}' THEN regexp_replace({cell}, r'{_DATE_PATTERN}', '$1$6-$2$4-$3$5$7')
        END AS timestamp_ntz)"""
    return F.expr(_force_codegen_split(timestamp_sql))
