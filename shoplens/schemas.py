"""Fixed schemas of the shop tables, the raw ad log and the typed clicks."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One search, click, order or payment of a visit session.
VISIT_ACTION = _struct(
    ("date", StringType()),
    ("user_id", LongType()),
    ("session_id", StringType()),
    ("page_id", LongType()),
    ("action_time", StringType()),
    ("search_keyword", StringType()),
    ("click_category_id", LongType()),
    ("click_product_id", LongType()),
    ("order_category_ids", StringType()),
    ("order_product_ids", StringType()),
    ("pay_category_ids", StringType()),
    ("pay_product_ids", StringType()),
    ("city_id", LongType()),
)
ACTION_COLUMNS = VISIT_ACTION.fieldNames()

USER_PROFILE = _struct(
    ("user_id", LongType()),
    ("username", StringType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("professional", StringType()),
    ("gender", StringType()),
)

PRODUCT_CATALOG = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("extend_info", StringType()),
)

CITY_DIM = _struct(
    ("city_id", LongType()),
    ("city_name", StringType()),
    ("area", StringType()),
)

# Raw messages of the ad-click topic.
AD_LOG = _struct(
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("arrival_ts", TimestampType()),
    ("value", StringType()),
)

BLOCKED_USER = _struct(("user_id", StringType()))

AD_DIM = _struct(
    ("ads_id", LongType()),
    ("ad_name", StringType()),
    ("advertiser", StringType()),
)

SHOP_SCHEMAS = {
    "visit_action": VISIT_ACTION,
    "user_profile": USER_PROFILE,
    "product_catalog": PRODUCT_CATALOG,
    "city_dim": CITY_DIM,
}

# A valid ad click after parsing.
AD_CLICK = _struct(
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("arrival_ts", TimestampType()),
    ("ts", LongType()),
    ("day", StringType()),
    ("area", StringType()),
    ("city", StringType()),
    ("user_id", StringType()),
    ("ads_id", StringType()),
)

# Key-value serving rows: a hash key, a field in it and the field's value.
SERVING_ENTRY = _struct(
    ("hash_key", StringType()),
    ("field", StringType()),
    ("value", StringType()),
)
