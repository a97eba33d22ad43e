"""Scalar column functions used by the signals, rules and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stress_signals.config import NORMAL, REGIME_CUTOFFS


def logistic(score: Column) -> Column:
    """1 / (1 + exp(-score)); very negative scores give 0.0 (exp overflows to +inf)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def classify_regime(prob: Column) -> Column:
    """CRISIS >= 0.85, STRESS >= 0.75, WATCH >= 0.60, otherwise NORMAL."""
    expr = None
    for label, cutoff in REGIME_CUTOFFS:
        cond = prob >= F.lit(cutoff)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(NORMAL))


def fixed(x: Column, decimals: int) -> Column:
    """``x`` with ``decimals`` fixed decimals and no grouping, rounding half to even
    on the binary value (6.125 -> '6.12'), like Python's ``'{:.2f}'``."""
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def grouped(x: Column, decimals: int = 0) -> Column:
    """``x`` with thousands separators, like Python's ``'{:,.0f}'``."""
    return F.format_number(x, decimals)


def percent(x: Column, decimals: int = 1) -> Column:
    """A fraction as a percentage, like Python's ``'{:.1%}'``."""
    return F.concat(fixed(x * F.lit(100.0), decimals), F.lit("%"))


def iso_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def dated_text(value_text: Column, d: Column) -> Column:
    """'<value> on <yyyy-MM-dd>', or 'n/a' when there is no value."""
    return F.coalesce(F.concat(value_text, F.lit(" on "), iso_date(d)), F.lit("n/a"))


def threshold_phrase(stress: Column, crisis: Column, unit: str, decimals: int) -> Column:
    """'STRESS at <s><u> and CRISIS at <c><u>' with u = ' <unit>' or ''."""
    suffix = F.lit(f" {unit}" if unit else "")
    return F.concat(
        F.lit("STRESS at "),
        fixed(stress, decimals),
        suffix,
        F.lit(" and CRISIS at "),
        fixed(crisis, decimals),
        suffix,
    )


def is_valid_number(x: Column) -> Column:
    """True for a non-null, non-NaN double."""
    return x.isNotNull() & ~F.isnan(x)


def clean_double(x: Column) -> Column:
    """NULL for NaN, the value otherwise."""
    return F.when(is_valid_number(x), x)
