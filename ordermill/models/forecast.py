"""Daily sales forecasting with a linear trend per region, scaled by shared weekday seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import null_to_zero, safe_divide
from ordermill.functions.times import date_literal, explode_days
from ordermill.plans.sales import sales_day
from ordermill.scratch import materialize_with_metrics

FORECAST_DAYS = 28

# Half-life of the exponential decay applied to each day's weight in the fit.
HALF_LIFE_DAYS = 180

# Added to the variance of the day offsets to shrink the slope to near zero for short histories.
SLOPE_DAMPING = 20**2

# Smoothing: shrink each weekday factor toward 1 with this many pseudo-observations.
PRIOR_DAYS = 2


def sales_forecast(
    ledger: DataFrame, start_date: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Return forecast and actual sales per region for `horizon_days` days from `start_date`.

    Only orders before `start_date` are used for fitting. Orders are summed by region and day once;
    the weighted least squares fits are aggregations over those daily totals.
    """
    start = date_literal(start_date)
    daily_sales, metrics = materialize_with_metrics(
        ledger.dropna(subset=["region", "purchased_at"])
        .groupBy("region", sales_day())
        .agg(F.sum("paid").alias("actual_sales")),
        opened=F.min("sales_day"),
    )
    history = (
        daily_sales.filter(F.col("sales_day") < start)
        .select("region")
        .distinct()
        .withColumn(
            "sales_day",
            explode_days(date_literal(metrics["opened"]), F.date_sub(start, 1)),
        )
        .join(daily_sales, ["region", "sales_day"], "left")
    )
    day = F.datediff("sales_day", start).cast("double")
    sales = null_to_zero("actual_sales").cast("double")
    weight = F.pow(0.5, -day / HALF_LIFE_DAYS)

    def weighted_mean(value: Column) -> Column:
        return safe_divide(F.sum(weight * value), F.sum(weight))

    slope = (weighted_mean(day * sales) - weighted_mean(day) * weighted_mean(sales)) / (
        weighted_mean(day * day) - weighted_mean(day) ** 2 + SLOPE_DAMPING
    )
    trends = history.groupBy("region").agg(
        slope.alias("slope"),
        (weighted_mean(sales) - slope * weighted_mean(day)).alias("level"),
    )

    weekday = F.weekday("sales_day").alias("weekday")
    relative_sales = safe_divide(
        F.col("sales"), F.avg("sales").over(Window.partitionBy())
    )
    factor = (relative_sales * F.col("seen") + PRIOR_DAYS) / (
        F.col("seen") + PRIOR_DAYS
    )
    seasonality = (
        history.groupBy(weekday)
        .agg(
            weighted_mean(sales).alias("sales"),
            F.count_distinct("sales_day").alias("seen"),
        )
        .select("weekday", factor.alias("factor"))
    )

    forecast = (F.col("level") + F.col("slope") * day) * F.coalesce(
        "factor", F.lit(1.0)
    )
    return (
        trends.withColumn(
            "sales_day", explode_days(start, F.date_add(start, horizon_days - 1))
        )
        .select("*", weekday)
        .join(seasonality, "weekday", "left")
        .join(daily_sales, ["region", "sales_day"], "left")
        .select(
            "region",
            "sales_day",
            F.greatest(forecast, F.lit(0.0)).alias("forecast_sales"),
            null_to_zero("actual_sales").alias("actual_sales"),
        )
    )
