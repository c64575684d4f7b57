"""Fixed schemas of the inputs and the message contracts, kept as data."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve hit columns of the analytics feed, in file order.  Both time columns are
# read as text: their formats vary and the purchase extraction does not use them.
HIT_COLUMNS = [
    "hit_time_gmt", "date_time", "user_agent", "ip", "event_list", "geo_city",
    "geo_region", "geo_country", "pagename", "page_url", "product_list", "referrer",
]

HIT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in HIT_COLUMNS])

# Hits as stored in the hit table: an arrival-ordered id, then the twelve columns.
HIT_TABLE_SCHEMA = T.StructType(
    [T.StructField("hit_id", T.LongType(), True)] + list(HIT_SCHEMA.fields))

# The six customer columns of the company extract, in message order.
CUSTOMER_COLUMNS = ["country", "id", "industry", "name", "locality", "region"]

COMPANY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("founded", T.IntegerType()),
    T.StructField("size", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("linkedin_url", T.StringType()),
    T.StructField("src_line", T.LongType()),
])

RATING_SCHEMA = T.StructType([
    T.StructField("CustomerId", T.StringType()),
    T.StructField("Rating", T.StringType()),
])

# A message contract: field name -> allowed JSON types, plus the required fields.
# Only "type", "properties" and "required" constrain; undeclared fields pass.
CUSTOMER_CONTRACT = {
    "properties": {
        "country": ["string", "null"],
        "id": ["string", "null"],
        "industry": ["string", "null"],
        "name": ["string", "null"],
        "locality": ["string", "null"],
        "region": ["string", "null"],
        "rewardstatus": ["string", "null"],
    },
    "required": ["id"],
}

RATING_CONTRACT = {
    "properties": {
        "CustomerId": ["string", "null"],
        "Rating": ["number", "null"],
        "Timestamp": ["string", "null"],
    },
    "required": ["CustomerId"],
}

# Fields of the sales message, in order, with their JSON type.  geoip_location is
# not exported and is always null; five fields are numbers, the rest text.
SALES_FIELDS = [
    ("category", "string"), ("category_keyword", "string"), ("currency", "string"),
    ("customer_first_name", "string"), ("customer_first_name_keyword", "string"),
    ("customer_full_name", "string"), ("customer_full_name_keyword", "string"),
    ("customer_gender", "string"), ("customer_id", "number"),
    ("customer_last_name", "string"), ("customer_last_name_keyword", "string"),
    ("customer_phone", "string"), ("day_of_week", "string"), ("day_of_week_i", "number"),
    ("email", "string"), ("event_dataset", "string"), ("geoip_city_name", "string"),
    ("geoip_continent_name", "string"), ("geoip_country_iso_code", "string"),
    ("geoip_location", "object"), ("geoip_region_name", "string"),
    ("manufacturer", "string"), ("manufacturer_keyword", "string"),
    ("order_date", "string"), ("order_id", "number"), ("products_id", "string"),
    ("products_id_keyword", "string"), ("products_base_price", "string"),
    ("products_base_unit_price", "string"), ("products_category", "string"),
    ("products_category_keyword", "string"), ("products_created_on", "string"),
    ("products_discount_amount", "string"), ("products_discount_percentage", "string"),
    ("products_manufacturer", "string"), ("products_manufacturer_keyword", "string"),
    ("products_min_price", "string"), ("products_price", "string"),
    ("products_product_id", "string"), ("products_product_name", "string"),
    ("products_product_name_keyword", "string"), ("products_quantity", "string"),
    ("products_sku", "string"), ("products_tax_amount", "string"),
    ("products_taxful_price", "string"), ("products_taxless_price", "string"),
    ("products_unit_discount_amount", "string"), ("sku", "string"),
    ("taxful_total_price", "string"), ("taxless_total_price", "string"),
    ("total_quantity", "number"), ("total_unique_products", "number"),
    ("type", "string"), ("user", "string"),
]

SALES_CONTRACT = {
    "properties": {name: [kind, "null"] for name, kind in SALES_FIELDS},
    "required": [],
}

# Topic names of the three feeds ("elasticssearch_new" is spelled as deployed).
CUSTOMER_TOPIC = "customer"
RATING_TOPIC = "rating"
SALES_TOPIC = "elasticssearch_new"

# Default registered schema id used in the message frame.
DEFAULT_SCHEMA_ID = 100001
