"""Number parsing, rounding and the energy formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargewell.functions.codes import CAPACITY_FACTORS

HOURS_PER_MONTH = 24 * 30


def trimmed(text: Column) -> Column:
    """Text without the white space around it, tabs and line breaks included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_decimal(text: Column) -> Column:
    """Text with surrounding white space read as a finite double, else NULL."""
    number = trimmed(text)
    value = F.when(number.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), number).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_integer(text: Column) -> Column:
    """Text with surrounding white space read as an integer, else NULL."""
    number = trimmed(text)
    return F.when(number.rlike(r"^[+-]?\d+$"), number.try_cast("int"))


def round_half_up(value: Column, digits: int = 0) -> Column:
    """Round half away from zero (numeric rounding)."""
    return F.round(value, digits)


def round_measure(value: Column) -> Column:
    """Round a float measure (kWh, kW) to a whole number, ties to even.

    The value is first rounded to 6 decimals so that summation-order noise in
    the last bits cannot move a result across a tie.
    """
    return F.bround(F.round(value, 6), 0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Quotient as double; NULL when the denominator is NULL or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def energy_kwh(minutes: Column, power_kw: Column) -> Column:
    """Energy of ``minutes`` of charging at the rated power."""
    return minutes / F.lit(60) * power_kw


def capacity_factor(sub_category_id: Column) -> Column:
    """Capacity factor of a warehouse sub-category; NULL where none applies."""
    pairs = []
    for key, factor in CAPACITY_FACTORS.items():
        pairs += [F.lit(key), F.lit(factor)]
    return F.try_element_at(F.create_map(*pairs), sub_category_id)


def monthly_production_kwh(total_power_kw: Column, sub_category_id: Column) -> Column:
    """Estimated monthly production: power x 24 h x 30 days x capacity factor."""
    return total_power_kw * F.lit(24) * F.lit(30) * capacity_factor(sub_category_id)


def recode(value: Column, mapping: dict) -> Column:
    """Dictionary lookup; unknown or NULL keys give NULL."""
    pairs = []
    for key, target in mapping.items():
        pairs += [F.lit(key), F.lit(target)]
    return F.when(value.isNotNull(), F.try_element_at(F.create_map(*pairs), value))
