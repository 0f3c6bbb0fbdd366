"""Orders, quotes and deliveries over time: what came before, after or at once.

One customer or rider can hold a large share of all rows, so no job puts a whole
history into one task. Rows are handled per id and UTC day, and only totals per day
are carried from one day to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.functions.expressions import MICROS_PER_DAY, utc_date
from courierlens.operators.dedupe import current_orders, unique_requests
from courierlens.sources.tables import Tables

MICROS_PER_MINUTE = 60_000_000


def _handed_over(placed: Column) -> Column:
    """Microsecond at which an order with known delivery minutes was handed over."""
    return placed + F.round(F.col("delivery_time_minutes") * MICROS_PER_MINUTE).cast("long")


def quote_conversions_of(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Each request with the next order of its customer, or nulls if none follows."""
    asked = unique_requests(requests, ["user_id", "requested_at"])
    placed = current_orders(orders, ["order_id", "user_id", "placed_at", "delivery_time_minutes"])
    order = F.struct("placed_at", "order_id", "delivery_time_minutes")
    nothing = F.lit(None).cast(placed.select(order.alias("x")).schema["x"].dataType)
    events = (
        asked.where("user_id is not null")
        .select("user_id", F.col("requested_at").alias("at"), "request_id",
                nothing.alias("order"))
        .union(placed.where("user_id is not null")
               .select("user_id", "placed_at", F.lit(None).cast("long"), order))
        .withColumn("day", utc_date("at")))
    same_day = (Window.partitionBy("user_id", "day").orderBy(F.desc("at"))
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    later_days = (Window.partitionBy("user_id").orderBy(F.desc("day"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    days = (events.groupBy("user_id", "day").agg(F.min("order").alias("order"))
            .select("user_id", "day", F.min("order").over(later_days).alias("later")))
    matched = (events.withColumn("next", F.min("order").over(same_day))
               .where("request_id is not null").join(days, ["user_id", "day"])
               .withColumn("next", F.coalesce("next", "later")))
    guests = asked.where("user_id is null").select(
        "user_id", F.col("requested_at").alias("at"), "request_id", nothing.alias("next"))
    return (matched.select(guests.columns).union(guests)
            .select("request_id", "user_id", F.col("at").alias("requested_at"), "next.order_id",
                    "next.placed_at", "next.delivery_time_minutes"))


def order_history_features_of(orders: DataFrame) -> DataFrame:
    """Each current order with its customer's statistics as known when it was placed.

    An order counts from the microsecond after it was placed, and its delivery
    minutes from its hand-over, so nothing is used that was not yet known.
    """
    placed = current_orders(orders, ["order_id", "user_id", "placed_at", "order_value",
                                     "delivery_time_minutes"])
    sums = ["orders", "value", "valued", "minutes", "delivered"]

    def event(at: Column, order_id: Column, *amounts: Column) -> Column:
        return F.struct(at.alias("at"), order_id.cast("long").alias("order_id"),
                        *(x.cast("double").alias(name) for x, name in zip(amounts, sums)))

    at, value, minutes = F.unix_micros("placed_at"), F.col("order_value"), F.col(
        "delivery_time_minutes")
    zero, one, no_id = F.lit(0), F.lit(1), F.lit(None)
    timed = minutes.isNotNull() & ~F.isnan(minutes)
    events = (
        placed.where("user_id is not null")
        .select("user_id", F.explode(F.array_compact(F.array(
            event(at, F.col("order_id"), zero, zero, zero, zero, zero),
            event(at + 1, no_id, one, F.coalesce(value, zero), value.isNotNull().cast("int"),
                  zero, zero),
            F.when(timed, event(F.greatest(_handed_over(at), at + 1), no_id, zero, zero, zero,
                                minutes, one))))).alias("event"))
        .select("user_id", "event.*")
        .withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY)))
    same_day = (Window.partitionBy("user_id", "day").orderBy("at")
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earlier_days = (Window.partitionBy("user_id").orderBy("day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    days = (events.groupBy("user_id", "day").agg(*(F.sum(x).alias(x) for x in sums))
            .select("user_id", "day", *(F.coalesce(F.sum(x).over(earlier_days), F.lit(0.0))
                                        .alias(f"{x}_before") for x in sums)))
    known = (events.select("user_id", "day", "order_id", "at",
                           *(F.sum(x).over(same_day).alias(x) for x in sums))
             .where("order_id is not null").join(days, ["user_id", "day"]))
    total = {x: F.col(x) + F.col(f"{x}_before") for x in sums}
    known = known.select(
        "order_id", "user_id", F.timestamp_micros("at").alias("placed_at"),
        total["orders"].cast("long").alias("order_count"),
        F.try_divide(total["value"], total["valued"]).alias("avg_order_value"),
        F.try_divide(total["minutes"], total["delivered"]).alias("avg_delivery_time"))
    return known.union(placed.where("user_id is null").select(
        "order_id", "user_id", "placed_at", F.lit(0).cast("long"), F.lit(None).cast("double"),
        F.lit(None).cast("double")))


def rider_workload_of(riders: DataFrame, orders: DataFrame) -> DataFrame:
    """Per rider: deliveries, minutes with at least one under way, and the most at once.

    Deliveries are cut at midnight, which changes neither figure.
    """
    start, stop, day = F.col("start"), F.col("stop"), F.col("day")
    first_day = F.floor(start / MICROS_PER_DAY)
    pieces = (
        current_orders(orders, ["order_id", "delivery_partner_id", "placed_at",
                                "delivery_time_minutes"])
        .where("delivery_partner_id is not null and delivery_time_minutes > 0"
               " and not isnan(delivery_time_minutes)")
        .select(F.col("delivery_partner_id").alias("rider_id"),
                F.unix_micros("placed_at").alias("start"),
                _handed_over(F.unix_micros("placed_at")).alias("stop"))
        .withColumn("stop", F.greatest(stop, start + 1))
        .withColumn("day", F.explode(F.sequence(first_day, F.floor((stop - 1) / MICROS_PER_DAY)))))
    changes = (
        pieces.select("rider_id", "day", F.explode(F.array(
            F.struct(F.greatest(start, day * MICROS_PER_DAY).alias("at"), F.lit(1).alias("change"),
                     (day == first_day).cast("long").alias("begun")),
            F.struct(F.least(stop, (day + 1) * MICROS_PER_DAY).alias("at"),
                     F.lit(-1).alias("change"), F.lit(0).cast("long").alias("begun")))).alias("x"))
        .groupBy("rider_id", "day", "x.at")
        .agg(F.sum("x.change").alias("change"), F.sum("x.begun").alias("begun")))
    in_day = Window.partitionBy("rider_id", "day").orderBy("at")
    work = (changes.withColumn("under_way", F.sum("change").over(in_day))
            .withColumn("lasts", F.lead("at").over(in_day) - F.col("at"))
            .groupBy("rider_id").agg(
                F.sum("begun").alias("deliveries"),
                F.sum(F.when(F.col("under_way") > 0, F.col("lasts"))).alias("busy"),
                F.max("under_way").alias("most")))
    return riders.select("rider_id").join(work, "rider_id", "left").select(
        "rider_id", F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        F.coalesce(F.col("busy") / MICROS_PER_MINUTE, F.lit(0.0)).alias("busy_minutes"),
        F.coalesce("most", F.lit(0)).cast("long").alias("most_at_once"))


def customer_retention_of(orders: DataFrame) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    month = F.trunc(utc_date("placed_at"), "month")
    active = (current_orders(orders, ["order_id", "user_id", "placed_at"])
              .where("user_id is not null").select("user_id", month.alias("month")).distinct()
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id"))))
    since = F.months_between("month", "cohort_month").cast("long")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("customers"))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("customers") / size)


def reorder_curve_of(orders: DataFrame) -> DataFrame:
    """``days, waiting, reordered, still_waiting``: share of waits for a customer's next
    order that last longer than so many days (Kaplan-Meier).

    Each order starts a wait. A customer's last order waits until the latest order of all
    and counts as waiting up to then, not as lost.
    """
    placed = current_orders(orders, ["order_id", "user_id", "placed_at"]).select(
        "order_id", "user_id", F.unix_micros("placed_at").alias("at"))
    latest = placed.agg(F.max("at")).scalar()
    known = placed.where("user_id is not null").withColumn(
        "day", F.floor(F.col("at") / MICROS_PER_DAY))
    later_day = Window.partitionBy("user_id").orderBy("day")
    firsts = (known.groupBy("user_id", "day").agg(F.min("at").alias("first"))
              .select("user_id", "day", F.lead("first").over(later_day).alias("later")))
    same_day = Window.partitionBy("user_id", "day").orderBy("at", "order_id")
    ends = F.coalesce("next", "later")
    waits = (known.withColumn("next", F.lead("at").over(same_day))
             .join(firsts, ["user_id", "day"])
             .select(ends.isNotNull().alias("ended"),
                     F.floor((F.coalesce(ends, latest) - F.col("at")) / MICROS_PER_DAY)
                     .alias("days")))
    # One row for each number of days, so these windows stay small.
    counts = waits.groupBy("days").agg(F.count("*").alias("n"),
                                       F.count_if("ended").alias("reordered"))
    longer = Window.orderBy(F.desc("days"))
    return (counts.withColumn("waiting", F.sum("n").over(longer)).where("reordered > 0")
            .select("days", "waiting", "reordered",
                    F.product(1 - F.col("reordered") / F.col("waiting"))
                    .over(Window.orderBy("days")).alias("still_waiting")))


# ------------------------------------------------------------ jobs

def quote_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which quote requests led to orders, and how long delivery took."""
    t = Tables(spark, data_dir)
    return quote_conversions_of(t.eta_requests, t.orders)


def order_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statistics for training models without looking ahead."""
    return order_history_features_of(Tables(spark, data_dir).orders)


def rider_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each rider is."""
    t = Tables(spark, data_dir)
    return rider_workload_of(t.riders, t.orders)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of customers by the month of their first order."""
    return customer_retention_of(Tables(spark, data_dir).orders)


def reorder_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers take to order again, to see when one counts as lost."""
    return reorder_curve_of(Tables(spark, data_dir).orders)
