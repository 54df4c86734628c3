"""Price history: validity periods per offer, and discounts against each product's trailing mean price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import join_skewed_lookup, stored
from shelfspark.functions.bands import band_for_price
from shelfspark.functions.dates import date_of, days
from shelfspark.functions.numbers import cents, safe_divide
from shelfspark.operators.fact import ITEM_KEY
from shelfspark.operators.ordering import add_running_totals
from shelfspark.policy import PriceBands

OFFER_KEY = ["product_id", "seller_id"]


def closing_sales(sales: DataFrame) -> DataFrame:
    """Return ``ts`` and ``price`` of each offer's last priced sale per day, breaking ties by highest price.

    Results are mergeable: reapplying this to a union of outputs equals applying it to the union of their inputs.
    """
    daily_groups = sales.filter("price IS NOT NULL").groupBy(*OFFER_KEY, date_of("ts"))
    return daily_groups.agg(F.max(F.struct("ts", "price")).alias("close")).select(
        *OFFER_KEY, "close.*"
    )


def build_price_periods(daily_closes: DataFrame, bands: PriceBands) -> DataFrame:
    """Build an SCD Type 2 history of each offer's closing price. The current period has a null ``valid_to``.

    An offer has one closing sale per day, so window partitions are bounded by days rather than sales volume.
    """
    window = Window.partitionBy(*OFFER_KEY).orderBy("ts")
    changes = daily_closes.withColumn("before", F.lag("price").over(window)).filter(
        "price IS DISTINCT FROM before"
    )
    return changes.select(
        *OFFER_KEY,
        date_of("ts").alias("valid_from"),
        date_of(F.lead("ts").over(window)).alias("valid_to"),
        "price",
        band_for_price("price", bands).alias("price_band"),
    )


def compute_trailing_discounts(fact: DataFrame, history_days: int = 28) -> DataFrame:
    """Compute each priced unit's discount against its product's mean price over the preceding ``history_days``.

    Each sale emits a +1 delta at its timestamp and a -1 delta ``history_days`` later. The trailing totals at
    a timestamp are the running sum of all strictly earlier deltas. This avoids a range join and lets a
    high-volume product's sales be distributed across many tasks.
    """
    sales = stored(
        fact.filter("price IS NOT NULL").select(*ITEM_KEY, "product_id", "ts", "price")
    )
    deltas = sales.select(
        "product_id",
        cents("price").alias("cents"),
        F.inline(
            F.array(
                F.struct("ts", F.lit(1).alias("sign")),
                F.struct(
                    (F.col("ts") + days(history_days)).alias("ts"),
                    F.lit(-1).alias("sign"),
                ),
            )
        ),
    )
    net_deltas = deltas.groupBy("product_id", "ts").agg(
        F.expr("sum(sign) AS items"),
        F.expr("sum(sign * cents) AS cents"),
        F.expr("bool_or(sign > 0) AS sold"),
    )
    history = (
        add_running_totals(
            net_deltas,
            ["product_id"],
            ["ts"],
            {"items_so_far": "items", "cents_so_far": "cents"},
        )
        .filter("sold")
        .selectExpr(
            "product_id",
            "ts",
            "items_so_far - items AS history_items",
            "cents_so_far - cents AS history_cents",
        )
    )
    # Dividing integers represents half-cent ties exactly, so rint rounds the quotient correctly.
    scaled_discount = F.greatest(
        F.col("history_cents") - cents("price") * F.col("history_items"), F.lit(0)
    )
    return join_skewed_lookup(sales, history, ["product_id", "ts"]).select(
        *sales.columns,
        "history_items",
        safe_divide("history_cents", F.col("history_items") * 100).alias(
            "reference_price"
        ),
        (F.rint(safe_divide(scaled_discount, "history_items")) / 100).alias("discount"),
    )
