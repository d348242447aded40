"""What was known when: how complete a month's sales were as its deliveries arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null
from panelcast.operators.series import with_month_date
from panelcast.sources.feed import valid_month


def sales_completeness(raw: DataFrame, ages: int = 12) -> DataFrame:
    """Per sales month and age (1 to ``ages`` months): the sales known by then.

    A month is ``k`` months old at the end of the k-th month after it; what was loaded before
    that counts. ``n_known`` and ``known_sales`` take each restaurant's latest delivery so far,
    ``final_sales`` the latest of all. Ages that the feed has not reached yet are left out.

    Each delivery replaces the one before, so it adds the difference between the two at the age
    it arrives: all ages come from one pass instead of one deduplication each.
    """
    amount = F.coalesce(nan_to_null(F.col("target_amount")), F.lit(0.0))
    rows = with_month_date(raw.filter(valid_month())).select(
        "RN", "ds", "loaded_at", amount.alias("amount"))
    by_time = Window.partitionBy("RN", "ds").orderBy("loaded_at")
    arrived = F.trunc(F.col("loaded_at").cast("date"), "month")
    events = rows.select(
        "ds", F.months_between(arrived, "ds").cast("int").alias("arrival"),
        F.col("amount") - F.coalesce(F.lag("amount").over(by_time), F.lit(0.0)),
        (F.row_number().over(by_time) == 1).cast("long"), "loaded_at",
    ).toDF("ds", "arrival", "change", "new", "loaded_at")
    per_age = events.groupBy("ds", "arrival").agg(
        F.sum("change").alias("change"), F.sum("new").alias("new"),
        F.max("loaded_at").alias("loaded_at"))

    def known(column: str, age: int):
        return F.coalesce(F.sum(F.when(F.col("arrival") <= age, F.col(column))), F.lit(0))

    by_month = per_age.groupBy("ds").agg(
        F.sum("change").alias("final_sales"),
        F.array(*[F.struct(F.lit(age).alias("age"), known("new", age).alias("n_known"),
                           known("change", age).alias("known_sales"))
                  for age in range(1, ages + 1)]).alias("known"))
    latest = raw.filter(valid_month()).select(F.max("loaded_at")).scalar()
    return (by_month.select("ds", F.inline("known"), "final_sales")
            .filter(F.add_months("ds", F.col("age") + 1).cast("timestamp_ntz") <= latest)
            .withColumn("known_share", F.try_divide("known_sales", F.when(
                F.col("final_sales") != 0, F.col("final_sales")))))


def estimate_final_sales(raw: DataFrame, key: str, ages: int = 12) -> DataFrame:
    """Per key, sales month and age: the sales known by then and what they should grow to.

    The known sales are divided by the share that was known at this age of all months which had
    reached the last age by then, so later deliveries never change an estimate. The share is
    that of the whole feed. A restaurant counts for the key of its latest delivery so far: a
    delivery adds its amount to its own key and takes the amount before it from the key it had.
    """
    amount = F.coalesce(nan_to_null(F.col("target_amount")), F.lit(0.0))
    rows = with_month_date(raw.filter(valid_month())).select(
        "RN", "ds", "loaded_at", F.col(key).alias("key"), amount.alias("amount"))
    by_time = Window.partitionBy("RN", "ds").orderBy("loaded_at")
    arrived = F.months_between(F.trunc(F.col("loaded_at").cast("date"), "month"), "ds").cast("int")
    one = F.lit(1).cast("long")
    changes = (rows.withColumns({"old_key": F.lag("key").over(by_time),
                                 "old_amount": F.lag("amount").over(by_time)})
               .select("ds", arrived.alias("arrival"), F.inline(F.array(
                   F.struct(F.col("key"), F.col("amount"), one.alias("n")),
                   F.struct(F.col("old_key").alias("key"), (-F.col("old_amount")).alias("amount"),
                            (-one).alias("n")))))
               .filter(F.col("key").isNotNull())
               .groupBy("key", "ds", "arrival").agg(F.sum("amount").alias("amount"),
                                                    F.sum("n").alias("n")))

    def known(column: str, age: int):
        return F.coalesce(F.sum(F.when(F.col("arrival") <= age, F.col(column))), F.lit(0))

    by_key = changes.groupBy("key", "ds").agg(
        F.sum("amount").alias("final_sales"),
        F.array(*[F.struct(F.lit(age).alias("age"), known("n", age).alias("n_known"),
                           known("amount", age).alias("known_sales"))
                  for age in range(1, ages + 1)]).alias("known")).select(
        "key", "ds", F.inline("known"), "final_sales").filter("n_known > 0")

    estimated = F.try_divide("known_sales", F.when(F.col("expected_share") != 0,
                                                   F.col("expected_share")))
    return (by_key.join(_expected_shares(sales_completeness(raw, ages), ages), ["ds", "age"])
            .select(F.col("key").alias(key), "ds", "age", "known_sales", "expected_share",
                    estimated.alias("estimated_sales"), "final_sales"))


def _expected_shares(completeness: DataFrame, ages: int) -> DataFrame:
    """Per month and age, the share known at this age of the months that were complete by then."""
    complete = completeness.filter(F.col("age") == ages).select(
        "ds", F.col("known_sales").alias("complete"))
    learned = completeness.join(complete, "ds").select(
        F.add_months("ds", ages - F.col("age")).alias("ds"), "age",
        F.col("known_sales").alias("known"), "complete", F.lit(False).alias("asked"))
    asked = completeness.select("ds", "age", F.lit(0.0).alias("known"), F.lit(0.0).alias("complete"),
                                F.lit(True).alias("asked"))
    so_far = Window.partitionBy("age").orderBy("ds").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = F.sum("complete").over(so_far)
    share = F.try_divide(F.sum("known").over(so_far), total)
    return (learned.unionByName(asked).withColumn("expected_share", share).filter("asked")
            .select("ds", "age", "expected_share"))


def sales_change_drivers(current: DataFrame, key: str, months: int = 12) -> DataFrame:
    """Per key and month: the change against ``months`` earlier, by what its restaurants did.

    A restaurant is continuing if the key has it in both months, gained if only in the later
    and lost if only in the earlier one. Every row stands for its own month and for the month
    that it is compared with later, so one shuffle by restaurant finds the pairs.
    """
    amount = F.coalesce(nan_to_null(F.col("target_amount")), F.lit(0.0))
    rows = with_month_date(current.filter(F.col(key).isNotNull()))
    nothing = F.lit(None).cast("double")
    both = rows.select(key, "RN", F.inline(F.array(*[
        F.struct(ds.alias("ds"), now.alias("now"), before.alias("before"))
        for ds, now, before in ((F.col("ds"), amount, nothing),
                                (F.add_months("ds", months), nothing, amount))])))
    pairs = both.groupBy(key, "RN", "ds").agg(F.max("now").alias("now"),
                                              F.max("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    continuing = now.isNotNull() & before.isNotNull()
    gained, lost = before.isNull(), now.isNull()

    def total(value, where):
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0.0))

    return (pairs.groupBy(key, "ds").agg(
        F.sum("now").alias("y"), F.sum("before").alias("y_before"),
        F.count_if(continuing).alias("n_continuing"), F.count_if(gained).alias("n_gained"),
        F.count_if(lost).alias("n_lost"), total(now - before, continuing).alias("change_continuing"),
        total(now, gained).alias("sales_gained"), total(before, lost).alias("sales_lost"))
        .filter(F.col("y").isNotNull() & F.col("y_before").isNotNull()))
