"""Forecast daily demand per category, as a promotion baseline with trend and day-of-week seasonality."""

from datetime import date
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed
from shelfspark.functions.dates import date_of
from shelfspark.functions.numbers import safe_divide

# Lookback windows, in weeks, for estimating the marketplace's trend and current level.
TREND_WEEKS = 16
LEVEL_WEEKS = 8

# The fraction of the recent trend that is expected to continue.
TREND_DAMPING = 0.5

# Half-life of the exponential decay that weights sales in a category's share and weekday profile.
HALF_LIFE_WEEKS = 13

# Prior strength: at this many units, a category's weekday profile has the same weight as the marketplace's.
WEEKDAY_PRIOR_UNITS = 5000


def forecast_daily_units(
    fact: DataFrame, origin: date, horizon_days: int = 28
) -> DataFrame:
    """Return ``cat, sale_date, actual_items, forecast_items`` from ``origin`` on, trained on earlier sales only.

    The forecast is top-down: the marketplace's projected weekly units, times the category's share, times the
    weekday's share. Small categories therefore benefit from the marketplace's level and seasonality.
    """
    daily_sales = checkpointed(
        fact.groupBy("cat", date_of("ts").alias("sale_date")).agg(
            F.count("*").alias("units")
        )
    )
    # Measure age in whole weeks so that the decay doesn't favour any weekday.
    age = F.floor((F.datediff(F.lit(origin), "sale_date") - 1) / 7)
    history = daily_sales.withColumn("age", age).filter("age >= 0")
    weekly_totals = (
        history.groupBy(F.least("age", F.lit(TREND_WEEKS)))
        .sum("units")
        .take(TREND_WEEKS + 1)
    )
    level, slope = _fit_level_and_slope(dict(weekly_totals))

    weighted_history = history.withColumns(
        {
            "weekday": F.weekday("sale_date"),
            "weight": F.col("units") * F.pow(0.5, F.col("age") / HALF_LIFE_WEEKS),
        }
    )
    weekday_weights = F.array(
        *[F.expr(f"sum(if(weekday = {day}, weight, 0))") for day in range(7)]
    ).alias("pattern")
    profile = F.struct(weekday_weights, F.sum("weight").alias("weight"))
    forecast_days = (
        weighted_history.groupBy("cat")
        .agg(profile.alias("own"))
        .withColumn("market", weighted_history.agg(profile).scalar())
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .withColumn("sale_date", F.date_add(F.lit(origin), "ahead"))
    )

    weekday = F.weekday("sale_date")
    market_day_share = safe_divide(F.get("market.pattern", weekday), "market.weight")
    smoothed_weight = (
        F.get("own.pattern", weekday) + market_day_share * WEEKDAY_PRIOR_UNITS
    )
    day_share = smoothed_weight / (F.col("own.weight") + WEEKDAY_PRIOR_UNITS)
    weekly_units = F.greatest(
        level + slope * TREND_DAMPING * (F.col("ahead") + 4) / 7, F.lit(0.0)
    )
    forecast = F.zeroifnull(
        weekly_units * safe_divide("own.weight", "market.weight") * day_share
    )
    return forecast_days.join(daily_sales, ["cat", "sale_date"], "left").select(
        "cat",
        "sale_date",
        F.zeroifnull("units").alias("actual_items"),
        forecast.alias("forecast_items"),
    )


def _fit_level_and_slope(units_by_age: dict[int, int]) -> tuple[float, float]:
    """Estimate the latest week's units and the growth per week from units keyed by age in weeks.

    Both are medians (the slope is the Theil-Sen estimator), so they are robust to a promotion week in the history.
    """
    units = [
        units_by_age.get(age, 0)
        for age in range(min(max(units_by_age, default=0) + 1, TREND_WEEKS))
    ]
    slopes = [
        (units[newer] - units[older]) / (older - newer)
        for older in range(len(units))
        for newer in range(older)
    ]
    slope = median(slopes) if len(units) >= LEVEL_WEEKS else 0.0
    return (
        median(
            units_sold + slope * age
            for age, units_sold in enumerate(units[:LEVEL_WEEKS])
        ),
        slope,
    )
