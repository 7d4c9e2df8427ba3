"""Column expressions shared by the pipelines.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation; nothing calls back into Python.

Flags are two-valued: a missing input yields 0, never NULL, which is why
``flag(p)`` is ``when(p, 1).otherwise(0)`` rather than ``p.cast("int")``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "yyyy-MM-dd"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Text that reads as a plain decimal number: optional sign, digits, optional point.
_NUMBER_SHAPE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (NULL counts as false)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def equals_flag(c: str | Column, value) -> Column:
    return flag(col_of(c) == F.lit(value))


def compare_flag(c: str | Column, op: str, bound) -> Column:
    x = col_of(c)
    ops = {"<": x < bound, ">": x > bound, "<=": x <= bound, ">=": x >= bound}
    return flag(ops[op])


def membership_flag(c: str | Column, values: Iterable) -> Column:
    return flag(col_of(c).isin(list(values)))


def present_flag(c: str | Column) -> Column:
    return flag(col_of(c).isNotNull())


def same_value_flag(a: str | Column, b: str | Column) -> Column:
    """1 when ``a`` is present and equals ``b``; two NULLs are not the same."""
    return flag(col_of(a).isNotNull() & (col_of(a) == col_of(b)))


def parse_date_strict(c: str | Column, what: str = "date") -> Column:
    """Parse ``YYYY-MM-DD`` text; any other non-null text fails the job."""
    x = col_of(c)
    failure = F.raise_error(F.concat(F.lit(f"invalid {what}: "), x)).cast("date")
    return F.coalesce(parse_date_lenient(x), F.when(x.isNotNull(), failure))


def parse_date_lenient(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD`` text; anything else becomes NULL."""
    x = col_of(c)
    return F.when(x.rlike(_DATE_SHAPE), F.try_to_date(x, DATE_PATTERN))


def is_valid_date(c: str | Column) -> Column:
    return parse_date_lenient(c).isNotNull()


def day_span(start: str | Column, end: str | Column) -> Column:
    """Whole days from start to end; same day is 0 and negatives are kept."""
    return F.datediff(col_of(end), col_of(start))


def age_at(dob: str | Column, as_of: str = "2009-12-31") -> Column:
    """Age as floor(days / 365.25) at ``as_of`` (not calendar age)."""
    days = F.datediff(F.to_date(F.lit(as_of)), col_of(dob)).cast("double")
    return F.floor(days / F.lit(365.25)).cast("int")


def coerce_numeric(c: str | Column) -> Column:
    """A number, or NULL when the text is not a plain decimal number (NaN too)."""
    x = col_of(c).cast("string")
    return F.when(x.rlike(_NUMBER_SHAPE), F.trim(x).try_cast("double"))


def map_lookup(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Exact, case-sensitive lookup of a label in a literal map."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(float(value))]
    looked = F.try_element_at(F.create_map(*pairs), col_of(c))
    if default is None:
        return looked
    return F.coalesce(looked, F.lit(float(default)))


def cyclical(n: str | Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*n/period."""
    angle = F.lit(2 * math.pi) * col_of(n).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def row_sum(cols: Iterable[str | Column]) -> Column:
    """Sum across columns; an empty list gives 0."""
    return reduce(lambda acc, c: acc + col_of(c), list(cols), F.lit(0))


def row_count_present(cols: Iterable[str | Column]) -> Column:
    """How many of the columns are non-null in this row."""
    return reduce(lambda acc, c: acc + present_flag(c), list(cols), F.lit(0))


def fill_unknown(c: str | Column, token: str = "Unknown") -> Column:
    return F.coalesce(col_of(c).cast("string"), F.lit(token))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; 0 when the divisor is 0."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def f_beta(tp: str | Column, fp: str | Column, fn: str | Column, beta: float) -> Column:
    """(1+b^2)TP / ((1+b^2)TP + b^2 FN + FP); 0 for a zero denominator."""
    b2 = float(beta) ** 2
    num = F.lit(1.0 + b2) * col_of(tp)
    return ratio_or_zero(num, num + F.lit(b2) * col_of(fn) + col_of(fp))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
