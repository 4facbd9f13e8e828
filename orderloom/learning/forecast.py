"""Monthly demand forecasts per product type, using yearly seasonality and an exponential trend.

Facts are first aggregated to one row per type and month, so each window partition holds at most
one monthly series.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    months_between,
    percentile,
    sequence,
    try_divide,
    var_samp,
    when,
)

from orderloom.functions.keys import key
from orderloom.reports.revenue import payment_month
from orderloom.sources.joins import join_dimensions
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging, keep

# Bill count at which a type's own projection and the overall pattern are weighted equally.
BILLS_FOR_HALF_WEIGHT = 15_000
# The annual growth factor is clipped to [1 / MAX_GROWTH, MAX_GROWTH].
MAX_GROWTH = 2.0
# Monthly values are capped at this fraction above the series' 90th percentile to limit outliers.
MAX_EXCESS = 0.5


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2020, 12, 1),
    training_months: int = 30,
    horizon: int = 6,
) -> DataFrame:
    """Forecast the months after the training period, alongside actuals and the training mean.

    Low-volume types are mostly noise, so each type's projection is blended with the overall
    billing pattern. Facts after the training period never affect the forecast.
    """
    month = months_between(payment_month(), lit(first_month)).cast("int").alias("month")
    last_month = training_months + horizon - 1
    is_training = col("month") < training_months
    sales = (
        join_dimensions(
            Tables(spark, data_dir), product=[key("type_key")], payment=[month]
        )
        .where(isnotnull("type_key") & col("month").between(0, last_month))
        .groupBy("type_key", "month")
        .agg(
            F.sum("product_quantity").alias("sold"),
            count_distinct("payment_id").alias("bills"),
        )
    )
    with Staging(spark) as staging:
        series = _build_monthly_series(
            staging.write(sales, "monthly-demand"), training_months, last_month
        )
        projections = _forecast_series(series, when(is_training, col("sold"))).where(
            ~is_training
        )
        projections = keep(projections, "projections")
    ratio_to_mean = coalesce(try_divide("projected", "mean"), lit(1.0))
    overall_pattern = projections.where("type_key IS NULL").select(
        "month", ratio_to_mean.alias("pattern")
    )
    blended_forecast = expr("trust * projected + (1 - trust) * mean * pattern")
    return (
        projections.dropna(subset=["type_key"])
        .join(overall_pattern, "month")
        .select(
            "type_key",
            add_months(lit(first_month), "month").alias("month_start"),
            col("sold").alias("actual_quantity"),
            "baseline",
            F.round(greatest(blended_forecast, lit(0.0)), 3).alias("forecast"),
        )
    )


def _build_monthly_series(
    sales: DataFrame, training_months: int, last_month: int
) -> DataFrame:
    """Build a zero-filled monthly series for each type with sales in the training period.

    Adds the type's blend weight (`trust`) and training mean (`baseline`).
    """
    type_series = (
        sales.where(col("month") < training_months)
        .groupBy("type_key")
        .agg(
            (F.sum("bills") / (F.sum("bills") + BILLS_FOR_HALF_WEIGHT)).alias("trust"),
            (F.sum("sold") / training_months).alias("baseline"),
        )
        .withColumn("month", explode(sequence(lit(0), lit(last_month))))
        .join(sales, ["type_key", "month"], "left")
        .fillna(0, ["sold", "bills"])
    )
    # Add the bill counts across all types as an extra series with a null type_key.
    overall_series = type_series.groupBy("month").agg(F.sum("bills").alias("sold"))
    return type_series.unionByName(overall_series, allowMissingColumns=True)


def _forecast_series(series: DataFrame, observed: Column) -> DataFrame:
    """Add each series' `mean` over its observed months and a `projected` value for every month.

    Growth is estimated year over year. After detrending, each calendar month's deviation from the
    series level is shrunk according to the signal-to-noise ratio. Noise is estimated from
    year-over-year differences.
    """
    series_window = Window.partitionBy("type_key")
    season_window = Window.partitionBy("type_key", col("month") % 12)

    def lag_one_year(column: str) -> Column:
        return lag(column, 12).over(series_window.orderBy("month"))

    p90 = percentile(observed, 0.9).over(series_window)
    capped = when(observed.isNotNull(), least(observed, p90 + MAX_EXCESS * F.abs(p90)))

    is_comparable = isnotnull("value") & isnotnull("earlier")
    current_sum, prior_sum = (
        F.sum(when(is_comparable, col(c))).over(series_window)
        for c in ("value", "earlier")
    )
    yoy_ratio = coalesce(try_divide(current_sum, prior_sum), lit(1.0))
    growth = greatest(least(yoy_ratio, lit(MAX_GROWTH)), lit(1 / MAX_GROWTH))

    noise = avg(col("yearly_change") ** 2).over(series_window) / 2
    signal = greatest(var_samp("steady").over(series_window) - noise, lit(0.0))
    weight = try_divide(
        signal, signal + try_divide(noise, count("steady").over(season_window))
    )
    level = avg("steady").over(series_window)
    seasonal = coalesce(weight * (avg("steady").over(season_window) - level), lit(0.0))
    return (
        series.withColumn("value", capped)
        .withColumn("earlier", lag_one_year("value"))
        .withColumn("trend", growth ** (col("month") / 12))
        .withColumn("steady", col("value") / col("trend"))
        .withColumn("yearly_change", col("steady") - lag_one_year("steady"))
        .select(
            *series.columns,
            avg("value").over(series_window).alias("mean"),
            ((level + seasonal) * col("trend")).alias("projected"),
        )
    )
