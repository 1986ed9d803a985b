"""Column expressions that read delimited text the way the JVM's ``String.split`` does.

Every function here takes and returns a :class:`pyspark.sql.Column` and is made of
built-in Spark expressions, so parsing runs inside whole-stage code generation and
never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain signed decimal integer: optional sign, ASCII digits only, nothing else.
# \A and \z anchor the whole text; "$" would also match before a final line break.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A stored double: optional sign, then a decimal or scientific number, Infinity or
# NaN, with surrounding blanks (characters up to U+0020) ignored.
DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    r"[\x00-\x20]*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add computed columns through a one-row ``inline``, evaluated once per row.

    The optimizer keeps a generated column as a single value. A plain projection
    would be inlined into every predicate pushed below it, so the same split or
    number read would run several times per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split at every ``sep`` with no quoting rules and drop trailing empty fields.

    An empty text gives one empty field and a text made only of separators gives
    no field at all, as ``String.split`` does.
    """
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    return F.when((trimmed == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, split_pattern(sep))
    )


def split_pattern(sep: str) -> str:
    """The pattern for ``split`` at a single literal character.

    A lone character that is not a pattern operator goes through the JVM's fast
    single-character split; operators are escaped.
    """
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    return "\\" + sep if sep in ".$|()[{^?*+\\" else sep


def split_keep_trailing(c: Column | str, sep: str = ",", pieces: int = -1) -> Column:
    """Split at ``sep`` and keep trailing empty fields (cheaper than
    :func:`split_fields`; the leading fields are the same).

    With ``pieces > 0`` at most that many elements are made and the last one holds
    the rest of the text, so a reader of the first ``pieces - 1`` fields does not pay
    for cutting up a long tail.
    """
    return F.split(_col(c), split_pattern(sep), pieces)


def strip_quotes(c: Column | str) -> Column:
    """Delete every double-quote character, wherever it is."""
    return F.translate(_col(c), '"', "")


def unquoted_fields(fields: Column | str) -> Column:
    """Delete the double quotes inside every element of a split line."""
    return F.transform(_col(fields), strip_quotes)


def field(fields: Column | str, index: int, unquote: bool = True) -> Column:
    """The field at a 0-based position, NULL when the line is shorter."""
    value = F.get(_col(fields), index)
    return strip_quotes(value) if unquote else value


def int_or_null(c: Column | str) -> Column:
    """Read a 32-bit integer: empty text is 0, a plain signed integer in range is
    its value, anything else (blanks, decimal point, overflow, letters) is NULL."""
    c = _col(c)
    return F.when(c == "", F.lit(0)).when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def flag_to_boolean(c: Column | str) -> Column:
    """A flag is false only when it is empty or exactly ``0``; any other text is true."""
    return ~_col(c).isin("", "0")


def double_or_null(c: Column | str) -> Column:
    """Read a stored double (``0.07``, ``1.0E-4``, ``Infinity``, ``NaN``), NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def ratio(numerator: Column | str, denominator: Column | str, on_zero: str = "infinity") -> Column:
    """Divide as doubles.

    ``on_zero="infinity"`` follows IEEE division (a positive numerator over zero is
    +Infinity, a negative one -Infinity, zero over zero NaN); ``on_zero="null"``
    gives NULL for a zero divisor, as SQL division does.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    if on_zero == "infinity":
        return F.when(d == 0, n * F.lit(float("inf"))).otherwise(n / d)
    if on_zero == "null":
        return F.when(d != 0, n / d)
    raise ValueError(f"on_zero must be 'infinity' or 'null', not {on_zero!r}")


def java_double_text(c: Column | str) -> Column:
    """Print a double as the JVM prints it, with the fewest digits that read back exactly.

    Magnitudes from 10^-3 up to 10^7 are written plainly with at least one digit after
    the point (``0.0734``, ``12.0``); others as mantissa ``E`` exponent (``1.0E-4``,
    ``1.2345E7``). NaN, Infinity, -Infinity, 0.0 and -0.0 are spelled as the JVM does.
    The digits are the shortest ``%.Ne`` rendering that casts back to the same value,
    so the text is exact even where the JVM's own ``toString`` adds digits.

    Intermediate values are bound once through lambda variables so the expression
    stays small; it is meant for result rows, not for every input row.
    """
    x = _col(c).cast("double")
    a = F.abs(x)
    candidates = F.array(*[F.format_string(f"%.{k}e", a) for k in range(17)])
    shortest = F.get(F.filter(candidates, lambda s: s.cast("double") == a), 0)

    def split_scientific(s: Column) -> Column:
        digits = F.regexp_replace(F.translate(F.regexp_extract(s, r"^([^e]+)e", 1), ".", ""), "0+$", "")
        exp = F.regexp_extract(s, r"e([+-]?[0-9]+)$", 1).cast("int")
        return F.struct(digits.alias("digits"), exp.alias("exp"))

    def render(t: Column) -> Column:
        digits, exp = t["digits"], t["exp"]
        n = F.length(digits)
        rest = F.when(n > 1, F.substring(digits, 2, 64)).otherwise(F.lit("0"))
        scientific = F.concat(F.substring(digits, 1, 1), F.lit("."), rest, F.lit("E"), exp.cast("string"))
        padded = F.rpad(digits, F.greatest(exp + 1, n), F.lit("0"))
        frac = F.substring(padded, exp + 2, F.lit(64))
        plain_big = F.concat(
            F.substring(padded, F.lit(1), exp + 1),
            F.lit("."),
            F.when(frac == "", F.lit("0")).otherwise(frac),
        )
        plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        plain = F.when(exp >= 0, plain_big).otherwise(plain_small)
        return F.when((exp >= -3) & (exp < 7), plain).otherwise(scientific)

    parts = F.transform(F.array(shortest), split_scientific)
    body = F.get(F.transform(parts, render), 0)
    special = F.isnan(x) | (a == F.lit(float("inf"))) | (x == 0)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(special, x.cast("string"))
        .otherwise(F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), body))
    )


def utc_instant(c: Column | str) -> Column:
    """A timestamp without time zone holding UTC wall-clock time, as that instant.

    Built from the epoch microseconds of the wall clock, so the result does not
    depend on the session time zone and has no daylight-saving ambiguity.
    """
    ts = _col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    micros = (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    )
    return F.timestamp_micros(micros)


def utc_wall_clock(c: Column | str) -> Column:
    """A timestamp instant as UTC wall-clock time without time zone (the way the
    raw tables store times), whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))
