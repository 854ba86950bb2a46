"""Column functions of collocation scoring.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places to which NPMI is rounded before it is ranked; the rounding keeps
# ranks stable across engines that differ in the last bits of a logarithm.
RANK_PLACES = 9

_FOUR_ASCII_DIGITS = r"\A[0-9]{4}\z"
_ASCII_DIGITS = r"\A[0-9]+\z"


def year_to_decade(year: Column) -> Column:
    """Decade of a year field: exactly four ASCII digits give the first three
    digits followed by 0; anything else (Arabic-Indic digits, a leading
    space, five digits, an empty field) gives NULL."""
    y = year.try_cast("int")
    return F.when(year.rlike(_FOUR_ASCII_DIGITS), y - y % 10).cast("int")


def parse_count(count: Column) -> Column:
    """A match count: one or more ASCII digits that fit a signed 64-bit
    integer.  Signs, spaces, points, exponents and overflow give NULL."""
    return F.when(count.rlike(_ASCII_DIGITS), count.try_cast("bigint"))


def pmi(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Pointwise mutual information with natural logarithms."""
    return F.log(c12) + F.log(n) - F.log(c1) - F.log(c2)


def npmi(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """PMI normalised by ``-ln(c12 / n)``; lies in [-1, 1]."""
    return pmi(c12, c1, c2, n) / -F.log(c12.cast("double") / n)


def relative_npmi(npmi_col: Column, npmi_sum: Column) -> Column:
    """A pair's share of its decade's NPMI sum, or 0 if the sum is not
    positive."""
    return F.when(npmi_sum > 0, npmi_col / npmi_sum).otherwise(F.lit(0.0))


def rank_score(npmi_col: Column) -> Column:
    """The value pairs are ranked on: NPMI rounded to ``RANK_PLACES``."""
    return F.round(npmi_col, RANK_PLACES)


def is_perfect_pair(c12: Column, c1: Column, c2: Column) -> Column:
    """Words that occur only with each other (NPMI of 1), judged exactly on
    the integer counts rather than on the rounded double."""
    return (c12 == c1) & (c12 == c2)


def shortest_scientific(x: Column) -> Column:
    """Scientific rendering ``d.ddde±XX`` of a double with the fewest digits
    that read back as the same value."""
    candidates = [F.format_string(f"%.{p}e", x) for p in range(17)]
    return F.coalesce(*[F.when(c.cast("double") == x, c) for c in candidates])


def double_text_from_scientific(x: Column, sci: Column) -> Column:
    """Layout of the collocation output from ``shortest_scientific``:
    magnitudes from 0.001 up to 10^7 are written plainly with at least one
    digit after the point (``0.5``, ``1.0``), others as mantissa ``E``
    exponent (``5.0E-4``)."""
    mantissa = F.regexp_extract(sci, r"^-?([0-9.]+)e", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"(?<=.)0+$", "")
    exp = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    n_digits = F.length(digits)
    rest = F.substr(digits, F.lit(2), F.lit(1000))
    scientific = F.concat(
        sign, F.substr(digits, F.lit(1), F.lit(1)), F.lit("."),
        F.when(rest == "", F.lit("0")).otherwise(rest),
        F.lit("E"), exp.cast("string"))
    whole = F.when(n_digits >= exp + 1, F.substr(digits, F.lit(1), exp + 1)) \
        .otherwise(F.rpad(digits, exp + 1, "0"))
    frac = F.when(n_digits > exp + 1, F.substr(digits, exp + 2, F.lit(1000))) \
        .otherwise(F.lit("0"))
    plain_large = F.concat(sign, whole, F.lit("."), frac)
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_large).otherwise(plain_small)
    magnitude = F.abs(x)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x == 0, F.lit("0.0"))
            .when((magnitude >= 1e-3) & (magnitude < 1e7), plain)
            .otherwise(scientific))


def with_double_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the text of double column ``source`` (see
    ``double_text_from_scientific``).  Two projections keep each expression
    small enough for code generation."""
    tmp = f"__{target}_sci"
    return (df.withColumn(tmp, shortest_scientific(F.col(source)))
              .withColumn(target, double_text_from_scientific(F.col(source), F.col(tmp)))
              .drop(tmp))
