"""Explicit input schemas. Nothing is inferred, so upstream schema changes fail loudly.

`log_offset` is a record's position in its log. It increases in arrival order and breaks ties
between equal event times.
"""

from typing import NamedTuple


class ChangelogSpec(NamedTuple):
    """Columns to populate from record metadata for a tombstone, which has no value to decode."""

    key: str | None
    deleted: str | None
    time: str | None


TRANSACTIONS = """
    log_offset bigint, transaction_id string, user_id string, merchant_id string,
    amount decimal(10,2), currency string, card_number string, ip_address string,
    device_id string, location string, region string, product_category string, quantity int,
    payment_method string, channel string, order_id string, transaction_time timestamp,
    is_fraud boolean
"""

RAW_ORDERS = """
    log_offset bigint, order_id string, customer_id string, product_id string, quantity int,
    unit_price decimal(10,2), order_status string, order_timestamp timestamp
"""

CUSTOMERS = """
    customer_id string, customer_name string, email string, segment string, country string,
    risk_score int, account_age_days int, home_lat double, home_lon double, fence_km double
"""

PROFILE_CHANGES = """
    log_offset bigint, customer_id string, customer_name string, email string, segment string,
    country string, region string, is_deleted boolean, changed_at timestamp
"""

PRODUCTS = """
    product_id string, product_name string, category string, brand string, cost decimal(10,2),
    min_stock_level int, reorder_quantity int
"""

INVENTORY_TRANSACTIONS = """
    log_offset bigint, transaction_id string, warehouse_id string, product_id string,
    transaction_type string, quantity int, transaction_timestamp timestamp
"""

WAREHOUSES = "warehouse_id string, warehouse_name string"

NATION = "n_nationkey int, n_name string, n_regionkey int"

CLICKSTREAM = """
    event_id string, user_id string, session_id string, page_url string, page_type string,
    event_type string, product_id string, referrer_url string, user_agent string,
    ip_address string, industry string, flags string, event_timestamp timestamp, log_offset bigint
"""

APP_METRICS = """
    metric_id string, service_name string, endpoint string, response_time_ms int, status_code int,
    error_message string, metric_timestamp timestamp
"""

SENSOR_READINGS = """
    device_id string, sensor_type string, sensor_value double, unit string, location string,
    asset_id string, reading_timestamp timestamp
"""

DEVICES = """
    device_id string, device_name string, asset_id string, asset_type string, manufacturer string,
    install_date date
"""

SENSOR_THRESHOLDS = """
    sensor_type string, asset_type string, min_normal_value double, max_normal_value double,
    critical_min double, critical_max double
"""

TOPIC_RECORDS = """
    log_offset bigint, topic string, record_key binary, record_value binary, record_time timestamp
"""

DOCUMENTS = "doc_id bigint, text string"

EMBEDDINGS = "vec_id bigint, embedding array<float>"

CONVERSATIONS = "conv_id bigint, turn bigint, role string, text string"

CHANGELOGS = {PROFILE_CHANGES: ChangelogSpec("customer_id", "is_deleted", "changed_at")}

SCHEMAS_BY_TABLE = {
    "app_metrics": APP_METRICS,
    "clickstream": CLICKSTREAM,
    "conversations": CONVERSATIONS,
    "customers": CUSTOMERS,
    "devices": DEVICES,
    "documents": DOCUMENTS,
    "embeddings": EMBEDDINGS,
    "inventory_transactions": INVENTORY_TRANSACTIONS,
    "nation": NATION,
    "products": PRODUCTS,
    "profile_changes": PROFILE_CHANGES,
    "raw_orders": RAW_ORDERS,
    "sensor_readings": SENSOR_READINGS,
    "sensor_thresholds": SENSOR_THRESHOLDS,
    "topic_records": TOPIC_RECORDS,
    "transactions": TRANSACTIONS,
}
