"""Column expressions shared by the queries.

Everything here is a built-in Spark expression evaluated in the JVM, except
``six_decimals``, which runs as an Arrow-batched pandas UDF on result rows only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Departure clock time HHMM, possibly unpadded. Group 1 is the hour, matched
# greedily: '930' is 09:30, '130' is 13:00, and '2400' never matches.
DEP_TIME_PATTERN = r"^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$"


# A decimal number, with an exponent or without.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive(c: str | Column) -> Column:
    """True for a number above zero. NULL and NaN never qualify.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the explicit
    NaN test keeps unparsed values out of every weight and delay.
    """
    c = col(c)
    return (c > 0) & ~F.isnan(c)


def is_number(c: str | Column) -> Column:
    """Not NULL and not NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def truncated_weight(c: str | Column = "flights") -> Column:
    """A weight truncated toward zero, as a long (0.5 -> 0, 2.0 -> 2)."""
    return col(c).try_cast(T.LongType())


def parsed_number(text: str | Column) -> Column:
    """A decimal number parsed from text; any other text, and a number too large for a double, becomes NULL.

    A cast alone would also take Java's forms, such as ``5D`` or ``Infinity``.
    """
    text = col(text)
    number = text.try_cast(T.DoubleType())
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parsed_int(text: str | Column) -> Column:
    """An integer parsed from text, else NULL."""
    return col(text).try_cast(T.IntegerType())


def parsed_date(text: str | Column) -> Column:
    """A valid yyyy-mm-dd date parsed from text, else NULL."""
    return F.try_to_date(col(text), "yyyy-MM-dd")


def dep_hour(dep_time: str | Column = "dep_time") -> Column:
    """Hour of a departure time, NULL unless the whole text is a valid clock time.

    One regular-expression evaluation: the hour group is never empty in a
    match, and the extract is empty when the text does not match.
    """
    return F.nullif(F.regexp_extract(col(dep_time), DEP_TIME_PATTERN, 1), F.lit("")).cast("int")


def flight_label(carrier: str | Column = "carrier", flight_num: str | Column = "flight_num") -> Column:
    """Flight label 'carrier-number', for example 'AA-10'."""
    return F.concat(col(carrier), F.lit("-"), col(flight_num))


def key_id(*parts: str | Column) -> Column:
    """The composite key of a serving item: its key columns joined by ':'. A
    NULL part is empty text, so its place stays visible (``:ABC``, ``ABC:``)."""
    return F.concat_ws(":", *[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts])


def csv_field(c: str | Column) -> Column:
    """A text value as a CSV field: quoted, inner quotes doubled, only when it
    holds a comma, a double quote, CR or LF."""
    c = col(c)
    return F.when(
        c.rlike('[,"\r\n]'),
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(c)


def two_decimals(c: str | Column) -> Column:
    """A double written with exactly two decimals ('-5.00', 'NaN'); NULL stays NULL.

    Java's formatter would write a NULL argument as 'null' cut to the
    precision ('nu'), hence the explicit test.
    """
    c = col(c)
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def _exact_decimal_udf():
    """Build the formatting UDF.

    Its body is defined inside this function so it is shipped to executors by
    value and only needs numpy and pandas there, not this package.
    """

    def six_decimals_batch(values):
        import numpy as np
        import pandas as pd

        arr = values.to_numpy(dtype="float64", na_value=np.nan)
        out = pd.Series(np.char.mod("%.6f", arr), index=values.index, dtype=object)
        out[values.isna()] = None
        return out

    return F.pandas_udf(six_decimals_batch, T.StringType())


_six_decimals_udf = _exact_decimal_udf()


def six_decimals(c: str | Column) -> Column:
    """A double with exactly six decimals, rounding the exact binary value with
    ties to even (0.0078125 -> '0.007812').

    Java's formatter rounds the shortest decimal form half-up instead, so this
    is an Arrow-batched pandas UDF; it runs on result rows (one per route,
    carrier or day), never on flight rows.
    """
    return _six_decimals_udf(col(c).cast("double"))


def rounded_six(c: str | Column) -> Column:
    """The double nearest to ``six_decimals(c)``."""
    return six_decimals(c).cast("double")


def shortest_decimal(c: str | Column) -> Column:
    """The shortest decimal that reads back as the same double, in positional
    form with at least one digit after the point ('45.0', '-3.5').

    Whole numbers, as most delays are, are written as such. Others try one
    decimal, then two and so on; few values need many. NULL and NaN give NULL.
    """
    c = col(c).cast("double")

    def longer(found: Column, k: Column) -> Column:
        text = F.call_function("format_string", F.concat(F.lit("%."), k.cast("string"), F.lit("f")), c)
        return F.coalesce(found, F.when(text.cast("double") == c, text))

    # A loop, since twenty written-out cases make code too long for Java to compile.
    exact = F.coalesce(F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(None).cast("string"), longer), c.cast("string"))
    whole = (c != 0) & (F.abs(c) < 1e15) & (c % 1 == 0)  # zero may have a sign
    return F.when(whole, F.concat(c.cast("long").cast("string"), F.lit(".0"))).when(is_number(c), exact)
