"""What the stock movements tell: where units came from, when stock ran out, and which records are wrong.

A busy warehouse and product may have a large share of all movements, so nothing here sorts all
movements of one pair together: running totals go day by day, and matching goes by blocks of units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.operators.running import running_total
from martsmith.plans.wms import current_stock
from martsmith.session import written

PLACE = ["warehouse_id", "product_id"]

# Units of one warehouse and product that are matched in one group of rows; each row has at least one unit.
UNITS_PER_BLOCK = 1 << 20

# The block of movements without a time, after every day.
NO_DAY = (1 << 31) - 1


def _day(moment: Column) -> Column:
    return F.coalesce(F.unix_date(moment.cast("date")), F.lit(NO_DAY))


def _placed(rows: DataFrame) -> DataFrame:
    return rows.filter("warehouse_id is not null and product_id is not null")


def stock_fifo_layers(movements: DataFrame, units_per_block: int = UNITS_PER_BLOCK) -> DataFrame:
    """Which incoming movement each outgoing unit came from, first in first out, per warehouse and product.

    Units are counted in the order of their movements, those without a time last; the nth unit that left is the
    nth that came in, even where it was booked in later.  One row per incoming and outgoing movement with common
    units.  ``out_id`` is NULL for units still there, ``in_id`` for units that left but never came in.
    """
    taken = _placed(movements).filter("quantity <> 0").select(
        *PLACE, "id", "moved_at", "unit_cost", (F.col("quantity") > 0).alias("_came"),
        F.abs(F.col("quantity").cast("long")).alias("_units"),
    )
    order = [F.col("moved_at").asc_nulls_last(), F.col("id")]
    reached = running_total(taken, [*PLACE, "_came"], _day(F.col("moved_at")), order, "_units", "_end")

    # Between two neighbouring ends, all units belong to the same two movements: the next to end on either side.
    ends = (
        reached.groupBy(*PLACE, "_end")
        .agg(
            F.max(F.when(F.col("_came"), F.struct("id", "moved_at", "unit_cost"))).alias("_in"),
            F.max(F.when(~F.col("_came"), F.col("id"))).alias("_out"),
        )
        .withColumn("_block", F.floor(F.col("_end") / units_per_block))
    )
    down = Window.partitionBy(*PLACE).orderBy(F.desc("_block"))
    above = down.rowsBetween(Window.unboundedPreceding, -1)
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_end")))
    neighbours = (
        ends.groupBy(*PLACE, "_block")
        .agg(F.max("_end").alias("_last"), first("_in").alias("_in"), first("_out").alias("_out"))
        .select(
            *PLACE, "_block", F.lead("_last").over(down).alias("_start"),
            F.last("_in", ignorenulls=True).over(above).alias("_next_in"),
            F.last("_out", ignorenulls=True).over(above).alias("_next_out"),
        )
    )
    inside = Window.partitionBy(*PLACE, "_block").orderBy(F.desc("_end"))
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = ends.join(neighbours, [*PLACE, "_block"]).select(
        *PLACE,
        F.coalesce(F.last("_in", ignorenulls=True).over(so_far), "_next_in").alias("_in"),
        F.coalesce(F.last("_out", ignorenulls=True).over(so_far), "_next_out").alias("out_id"),
        (F.col("_end") - F.coalesce(F.lead("_end").over(inside), "_start", F.lit(0))).alias("units"),
    )
    return matched.select(
        *PLACE, F.col("_in.id").alias("in_id"), "out_id", "units",
        F.col("_in.moved_at").alias("received_at"), F.col("_in.unit_cost").alias("unit_cost"),
    )


def stockout_periods(movements: DataFrame) -> DataFrame:
    """Periods in which the balance of a warehouse and product was 0 or less, with the lowest balance.

    Movements of the same moment count together.  ``out_until`` is NULL while the stock is still out.
    """
    moments = (
        _placed(movements).filter("quantity is not null and moved_at is not null")
        .groupBy(*PLACE, "moved_at").agg(F.sum("quantity").alias("_change"))
    )
    by_time = (PLACE, _day(F.col("moved_at")), [F.col("moved_at")])
    balances = running_total(moments, *by_time, "_change", "_balance")
    stocked = written(balances.withColumn("_stocked", (F.col("_balance") > 0).cast("long")), "stock_balances")
    # A period lies between two moments with stock.  It is numbered by those before it; the next one ends it.
    numbered = running_total(stocked, *by_time, "_stocked", "_number")
    out = F.col("_stocked") == 0
    return (
        numbered.groupBy(*PLACE, (F.col("_number") - F.col("_stocked")).alias("_period"))
        .agg(
            F.min(F.when(out, F.col("moved_at"))).alias("out_from"),
            F.min(F.when(~out, F.col("moved_at"))).alias("out_until"),
            F.min(F.when(out, F.col("_balance"))).alias("lowest"),
        )
        .filter("out_from is not null")
        .drop("_period")
    )


def stock_record_differences(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Warehouses and products whose current record differs from the movements booked up to its time.

    Without a record, or without its time, all movements count.  ``recorded`` is NULL where no quantity is on record.
    """
    current = current_stock(_placed(inventory)).select(*PLACE, "quantity_on_hand", "updated_at")
    dated = _placed(movements).filter("quantity is not null and moved_at is not null")
    in_time = F.col("updated_at").isNull() | (F.col("moved_at") <= F.col("updated_at"))
    booked = dated.join(current, PLACE, "left").select(
        *PLACE, F.lit(None).cast("int").alias("recorded"), F.when(in_time, F.col("quantity")).alias("booked")
    )
    recorded = current.select(*PLACE, F.col("quantity_on_hand").alias("recorded"), F.lit(None).cast("int").alias("booked"))
    return (
        booked.unionByName(recorded)
        .groupBy(*PLACE)
        .agg(F.max("recorded").alias("recorded"), F.coalesce(F.sum("booked"), F.lit(0)).alias("booked"))
        .withColumn("difference", F.coalesce("recorded", F.lit(0)) - F.col("booked"))
        .filter("difference <> 0")
    )
