"""Explicit schemas for the input tables, which avoid the extra scan required by schema inference."""

MARKETPLACE_SCHEMAS = {
    "order_items": """
        order_id string, order_item_id bigint, product_id string, seller_id string,
        shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)""",
    "order_headers": """
        order_id string, customer_id string, order_status string,
        order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,
        order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz,
        order_estimated_delivery_date timestamp_ntz""",
    "products": """
        product_id string, product_category_name string, product_name_length int,
        product_description_length int, product_photos_qty int, product_weight_g int,
        product_length_cm int, product_height_cm int, product_width_cm int""",
    "category_translation": "product_category_name string, product_category_name_english string",
    "order_reviews": """
        review_id string, order_id string, review_score int, review_comment_title string,
        review_comment_message string, review_creation_date timestamp_ntz,
        review_answer_timestamp timestamp_ntz""",
    "order_customers": """
        customer_id string, customer_unique_id string, customer_zip_code_prefix string,
        customer_city string, customer_state string""",
}

# The raw export columns required to build the fact table. A decision run ignores all other columns.
FACT_INPUT_SCHEMAS = {
    "order_items": """
        order_id string, order_item_id bigint, product_id string, seller_id string,
        price decimal(18,2), freight_value decimal(18,2)""",
    "order_headers": "order_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    "products": "product_id string, product_category_name string",
    "category_translation": MARKETPLACE_SCHEMAS["category_translation"],
    "order_reviews": "order_id string, review_score int",
}

SCENARIO_SCHEMA = """
    scenario_id bigint, scenario_name string, price_band string, base_gmv double, margin_rate double,
    price_move double, elasticity double, delist_share double, affected_gmv_share double,
    traffic_lift double, promo_discount double"""

LEDGER_SCHEMAS = {
    "ledger_sources": """
        source_id string, title string, publisher string, published_at string, url string,
        source_tier string, notes string""",
    "ledger_claims": """
        claim_id string, statement string, claim_type string, source_ids string,
        assumption_ids string, status string, updated_at string""",
    "ledger_contradictions": """
        contradiction_id string, topic string, source_a string, source_b string,
        resolution string, status string""",
    "ledger_gaps": "gap_id string, description string, impact string, owner string, status string",
    "ledger_assumptions": "assumption_id string, name string, base string, sensitivity string, data_gap string",
}

SCHEMAS = {
    **MARKETPLACE_SCHEMAS,
    "store_sales": "store_id bigint, product_id string, week_no int, price_band string, units int",
    "whatif_scenarios": SCENARIO_SCHEMA,
    **LEDGER_SCHEMAS,
}
