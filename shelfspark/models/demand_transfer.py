"""Estimate how much of a withdrawn product's demand transfers to substitutes, using partner store sales.

A shelf is one price band in one store. Each withdrawal is a natural experiment: the transfer rate is the rest of
the shelf's sales uplift divided by the product's prior sales. Withdrawals split a shelf's history into periods of
constant assortment. Trend and seasonality are fitted within periods, so they aren't confounded with withdrawals.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, join_skewed_lookup, stored
from shelfspark.functions.literals import collection_literal
from shelfspark.functions.numbers import safe_divide
from shelfspark.operators.scoring import SKU_KEY

# A product counts as withdrawn if it has had no sales for longer than a plausible stockout, and would have sold
# at least this many units since at its prior sales rate. Slow-moving products can have long gaps by chance.
MIN_ZERO_SALES_WEEKS = 6
MIN_MISSED_UNITS = 12
# Number of shelf folds. The model is refitted with each fold held out to get the jackknife standard error.
NUM_FOLDS = 20
# Student's t critical value for a 95% confidence interval with NUM_FOLDS - 1 degrees of freedom.
T_CRITICAL_95 = 2.093
_SEASONALITY_ITERATIONS = 300

_SHELF_KEYS = ["store_id", "price_band"]


def _fold_id() -> Column:
    return F.pmod(F.xxhash64(*_SHELF_KEYS), F.lit(NUM_FOLDS)).alias("fold")


def _build_assortment_periods(sales: DataFrame) -> DataFrame:
    """Return one row per shelf and period, with its ``first`` and ``last`` week, ``units`` and closing withdrawals."""
    products = checkpointed(
        sales.groupBy(*_SHELF_KEYS, "product_id").agg(
            F.min("week_no").alias("listed"),
            F.max("week_no").alias("last_sold"),
            F.sum("units").alias("units"),
        )
    )
    stores = products.groupBy("store_id").agg(
        F.min("listed").alias("opened"), F.max("last_sold").alias("latest")
    )
    gap_weeks = F.col("latest") - F.col("last_sold")
    withdrawn = (gap_weeks >= MIN_ZERO_SALES_WEEKS) & (
        F.expr("units / (last_sold - opened + 1)") * gap_weeks >= MIN_MISSED_UNITS
    )
    lifecycles = join_skewed_lookup(products, stores, "store_id").withColumn(
        "exit", F.when(withdrawn, F.col("last_sold"))
    )
    # Period boundaries are distinct weeks, so the array size is bounded by the number of calendar weeks.
    shelves = lifecycles.groupBy(*_SHELF_KEYS).agg(
        F.concat(
            F.collect_set("exit"), F.array(F.min("opened") - 1, F.max("latest"))
        ).alias("cuts")
    )
    exits = lifecycles.filter(withdrawn).select(*_SHELF_KEYS, "product_id", "exit")
    first_week = (
        F.array_max(F.filter("cuts", lambda boundary: boundary < F.col("week_no"))) + 1
    )
    last_week = F.array_min(
        F.filter("cuts", lambda boundary: boundary >= F.col("week_no"))
    )
    return (
        join_skewed_lookup(
            join_skewed_lookup(sales, exits, [*_SHELF_KEYS, "product_id"], "left"),
            shelves,
            _SHELF_KEYS,
        )
        .withColumns({"first": first_week, "last": last_week})
        .groupBy(*_SHELF_KEYS, "first", "last")
        .agg(
            F.sum("units").alias("units"),
            F.expr("count_if(exit = week_no) AS exits"),
            F.expr("sum(units) FILTER (WHERE exit = last) AS leaving_units"),
            F.max(
                F.array_min(F.filter("cuts", lambda boundary: boundary > F.col("last")))
            ).alias("next_last"),
        )
    )


def _fit_seasonality(
    sales: DataFrame, periods: DataFrame
) -> tuple[int, list[list[float]]]:
    """Return the first week and the cumulative weekly demand index for each held-out fold, then for all data.

    Units are modelled as a period level times a weekly index. The fit needs only the totals per week and per
    week range, so the number of collected rows is bounded by the calendar.
    """
    week_totals = np.array(
        sales.groupBy(_fold_id(), "week_no").sum("units").collect(), np.int64
    ).reshape(-1, 3)
    range_totals = np.array(
        periods.groupBy(_fold_id(), "first", "last").sum("units").collect(), np.int64
    ).reshape(-1, 4)
    if not len(week_totals):
        return 0, []
    origin = int(week_totals[:, 1].min())
    num_weeks = int(np.ptp(week_totals[:, 1])) + 1

    def fit_index(held_out_fold: int) -> list[float]:
        _, week, weekly_units = week_totals[week_totals[:, 0] != held_out_fold].T
        _, first_week, last_week, units = range_totals[
            range_totals[:, 0] != held_out_fold
        ].T
        observed = np.bincount(week - origin, weekly_units, num_weeks)
        starts = first_week - origin
        ends = last_week - origin + 1
        cumulative_index = np.arange(num_weeks + 1.0)
        for _ in range(_SEASONALITY_ITERATIONS):
            levels = units / (cumulative_index[ends] - cumulative_index[starts])
            baseline = np.cumsum(
                np.bincount(starts, levels, num_weeks + 1)
                - np.bincount(ends, levels, num_weeks + 1)
            )
            cumulative_index[1:] = np.cumsum(
                np.divide(
                    observed, baseline[:-1], out=np.zeros(num_weeks), where=observed > 0
                )
            )
        return cumulative_index.tolist()

    return origin, [fit_index(held_out_fold) for held_out_fold in range(NUM_FOLDS + 1)]


def estimate_transfer_rates(store_sales: DataFrame) -> DataFrame:
    """Return ``price_band, exits, rate, standard_error`` for each band in which a product was withdrawn.

    Rows are deduplicated and filtered to positive units. The standard error is null unless withdrawals were
    observed in at least two folds.
    """
    sales = stored(store_sales.filter("units > 0").distinct())
    periods = checkpointed(_build_assortment_periods(sales))
    origin, seasonal_indexes = _fit_seasonality(sales, periods)

    def sum_index(first_week: Column, last_week: Column) -> Column:
        return (
            F.col("season")[last_week - origin + 1]
            - F.col("season")[first_week - origin]
        )

    next_period = F.lead(F.struct("last", "units")).over(
        Window.partitionBy(*_SHELF_KEYS).orderBy("first")
    )
    next_units = F.when(
        next_period["last"] == F.col("next_last"), next_period["units"]
    ).otherwise(0)
    index_before = sum_index(F.col("first"), F.col("last"))
    index_after = sum_index(F.col("last") + 1, F.col("next_last"))
    # Harmonic weighting: the shorter of the two adjacent periods limits a withdrawal's weight.
    weight = safe_divide(index_before * index_after, index_before + index_after)
    uplift = safe_divide("next_units", index_after) - safe_divide(
        F.col("units") - F.col("leaving_units"), index_before
    )
    fold_estimates = (
        periods.withColumn("next_units", next_units)
        .filter("exits > 0")
        .select(
            "*",
            F.posexplode(
                collection_literal(seasonal_indexes, "array<array<double>>")
            ).alias("left_out", "season"),
        )
        .filter(_fold_id() != F.col("left_out"))
        .groupBy("price_band", "left_out")
        .agg(
            F.sum("exits").alias("exits"),
            safe_divide(
                F.sum(weight * uplift),
                F.sum(weight * safe_divide("leaving_units", index_before)),
            ).alias("rate"),
        )
    )
    replicate = F.when(F.col("left_out") < NUM_FOLDS, F.col("rate"))
    return fold_estimates.groupBy("price_band").agg(
        F.max("exits").alias("exits"),
        F.max_by("rate", "left_out").alias("rate"),
        F.when(
            F.count(replicate) == NUM_FOLDS,
            F.sqrt((NUM_FOLDS - 1) * F.var_pop(replicate)),
        ).alias("standard_error"),
    )


def estimate_transferred_demand(
    delisted_skus: DataFrame, rates: DataFrame
) -> DataFrame:
    """Split each delisted SKU's GMV into transferred (within its band) and lost GMV, with a 95% confidence interval.

    Rates are clamped to [0, 1], and demand is valued at the delisted SKU's prices. In a band with no observed
    withdrawals, the rate and the derived amounts are null.
    """

    def clamped_rate(num_std_errors: float = 0) -> Column:
        rate = (
            F.col("rate") + num_std_errors * F.col("standard_error")
            if num_std_errors
            else F.col("rate")
        )
        return F.when(rate < 0, 0.0).when(rate > 1, 1.0).otherwise(rate)

    def scale_gmv(fraction: Column) -> Column:
        # Adding zero normalises -0.0 to 0.0.
        return F.zeroifnull("gmv").cast("double") * fraction + 0.0

    return join_skewed_lookup(delisted_skus, rates, "price_band", "left").select(
        "cat",
        *SKU_KEY,
        "reason",
        "items",
        scale_gmv(F.lit(1)).alias("gmv"),
        F.zeroifnull("exits").alias("exits"),
        clamped_rate().alias("transfer_rate"),
        "standard_error",
        scale_gmv(clamped_rate()).alias("transferred_gmv"),
        scale_gmv(1 - clamped_rate()).alias("lost_gmv"),
        scale_gmv(1 - clamped_rate(T_CRITICAL_95)).alias("lost_gmv_low"),
        scale_gmv(1 - clamped_rate(-T_CRITICAL_95)).alias("lost_gmv_high"),
    )
