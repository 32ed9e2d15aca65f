"""Column expressions over orders and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only status that counts as delivered, compared exactly: 'Delivered' or
# 'delivered ' are other values.
DELIVERED = "delivered"


def is_delivered(status: Column) -> Column:
    """True for exactly 'delivered', false for any other text, NULL for NULL."""
    return status == F.lit(DELIVERED)


def delivered(status: Column) -> Column:
    """Filter form of :func:`is_delivered`: NULL status is not delivered."""
    return status.isNotNull() & (status == F.lit(DELIVERED))


def normalised_status(status: Column) -> Column:
    """Warehouse shipment status compared after trimming and lower-casing."""
    return F.lower(F.trim(status))


def decimal(col: Column, precision: int, scale: int) -> Column:
    return col.cast(f"decimal({precision},{scale})")


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero (``F.round`` on a decimal, never ``bround``)."""
    return F.round(col, places)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``part / whole * 100`` rounded half away from zero, in exact decimal arithmetic.

    A zero ``whole`` raises instead of yielding NULL.
    """
    ratio = decimal(part, 22, 2) / decimal(whole, 22, 2)
    checked = F.when(
        decimal(whole, 22, 2) == 0, F.raise_error(F.lit("division by a zero total"))
    ).otherwise(ratio * 100)
    return round_half_up(checked, places).cast(f"decimal({5 + places},{places})")


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, exact to the microsecond; NULL if either is NULL."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(3_600_000_000.0)
