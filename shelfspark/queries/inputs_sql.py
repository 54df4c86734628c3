"""DuckDB reference SQL for the fact table, plus exact rounding helpers shared by the other SQL modules."""


def round_half_even_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that divides two integers and rounds half-even in integer arithmetic; null on division by zero."""
    dividend = f"(abs({numerator})::HUGEINT * {10**scale})"
    divisor = f"nullif(abs({denominator})::HUGEINT, 0)"
    quotient = f"({dividend} // {divisor})"
    twice_remainder = f"(2 * ({dividend} % {divisor}))"
    rounded = f"({quotient} + ({twice_remainder} + {quotient} % 2 > {divisor})::INT)"
    return (
        f"((sign({numerator}) * sign({denominator}) * {rounded})::DOUBLE / {10**scale})"
    )


def round_half_away_sql(mean_expr: str, scale: int) -> str:
    """Return SQL that rounds a mean of doubles half away from zero, after removing floating-point summation error."""
    return f"(round(round(({mean_expr}) * {10**scale}, 9)) / {10**scale})"


def price_band_sql(price_expr: str) -> str:
    """Return a SQL expression that maps a price to its price band."""
    return (
        f"CASE WHEN {price_expr} < 25 THEN 'low' WHEN {price_expr} < 50 THEN 'mid' "
        f"WHEN {price_expr} < 100 THEN 'mid_high' ELSE 'high' END"
    )


def sales(as_of: str = "infinity") -> str:
    """Return SQL for delivered order items in all categories, using only orders and reviews from before ``as_of``."""
    return f"""
    SELECT i.order_id, order_item_id, product_id, seller_id, price, freight_value,
        order_purchase_timestamp AS ts, product_category_name_english AS cat,
        (SELECT avg(review_score) FROM order_reviews r
         WHERE r.order_id = i.order_id AND review_answer_timestamp < '{as_of}') AS review_score,
        {price_band_sql("price")} AS price_band, (price::DECIMAL(28, 2) * 100)::HUGEINT AS cents
    FROM order_items i
    JOIN order_headers USING (order_id)
    JOIN products USING (product_id)
    JOIN category_translation USING (product_category_name)
    WHERE order_status = 'delivered' AND order_purchase_timestamp < '{as_of}'"""


MARGIN = "CASE price_band WHEN 'low' THEN 0.20 WHEN 'mid' THEN 0.28 WHEN 'mid_high' THEN 0.35 WHEN 'high' THEN 0.40 END"
BAND_RANK = "list_position(['low', 'mid', 'mid_high', 'high'], price_band)"
IN_EVENT = "ts::DATE BETWEEN '2017-11-20' AND '2017-11-26'"
IN_BASELINE = "ts::DATE BETWEEN '2017-10-23' AND '2017-11-19'"
POLICY_CATEGORIES = "('housewares', 'bed_bath_table', 'furniture_decor')"

FULL_FACT = sales()
POLICY_FACT = f"SELECT * FROM ({FULL_FACT}) WHERE cat IN {POLICY_CATEGORIES}"
MAIN_FACT = f"SELECT * FROM ({FULL_FACT}) WHERE cat = 'housewares'"
