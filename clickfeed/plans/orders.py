"""Order export jobs: the sales feed, order lines, order checks and order reports."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfeed.functions.clickstream import trim_ws
from clickfeed.operators.itemsets import frequent_itemsets
from clickfeed.operators.messages import (
    UUID4_PATTERN, assert_schema_valid, delivery_audit, encode_json, frame, publish,
    random_key, store_delivery, to_topic_records, with_contract_violations,
)
from clickfeed.operators.shaping import flatten_names, null_column
from clickfeed.operators.upsert import insert_new_keys
from clickfeed.schemas import DEFAULT_SCHEMA_ID, SALES_CONTRACT, SALES_FIELDS, SALES_TOPIC
from clickfeed.session import run_dir, table

# Separator of the per-product values packed into one export cell.
PACKED_SEP = ", "

# Packed product columns of an order line, with the output name of each.
LINE_FIELDS = [
    ("products_product_id", "product_id"),
    ("products_product_name", "product_name"),
    ("products_category", "category"),
    ("products_manufacturer", "manufacturer"),
    ("products_sku", "sku"),
    ("products_quantity", "quantity"),
    ("products_base_price", "base_price"),
    ("products_price", "price"),
    ("products_taxful_price", "taxful_price"),
]
_PRICES = {"base_price", "price", "taxful_price"}


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order export table of ``data_dir``."""
    return table(spark, data_dir, "order_exports")


def price(text) -> Column:
    """A price: trimmed digits with an optional '.' and digits, as decimal(38,2)."""
    t = trim_ws(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t.try_cast("decimal(38,2)"))


def stored_amount(amount, digits: int) -> Column:
    """An amount with ``digits`` digits, two of them decimals; one that does not fit is an error."""
    c = F.col(amount) if isinstance(amount, str) else amount
    text = F.concat(F.lit("amount out of range: "), c.cast("string"))
    return F.when(c.isNotNull(), F.coalesce(c.try_cast(f"decimal({digits},2)"), F.raise_error(text)))


def unique_orders(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per order_id (copies are identical), narrowed to ``cols`` first."""
    return df.select("order_id", *[c for c in cols if c != "order_id"]).dropDuplicates(["order_id"])


def flat_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with flat underscore column names."""
    return flatten_names(exports(spark, data_dir))


def sales_messages(df: DataFrame, check_payloads: bool = False) -> DataFrame:
    """Sales messages: topic, a fresh random key, the 54 fields and the JSON value.

    Number fields stay integral; geoip_location is null.  The contract is checked
    against the message schema; with ``check_payloads`` every JSON value is also
    parsed and checked, adding a ``violations`` column.
    """
    flat = null_column(flatten_names(df), "geoip_location", after="geoip_country_iso_code")
    fields = []
    for name, kind in SALES_FIELDS:
        c = F.col(f"`{name}`")
        fields.append((c.cast("bigint") if kind == "number" else c).alias(name))
    msgs = flat.select(F.lit(SALES_TOPIC).alias("topic"), random_key().alias("key"), *fields)
    names = [n for n, _ in SALES_FIELDS]
    assert_schema_valid(msgs, names, SALES_CONTRACT)
    msgs = msgs.withColumn("value", encode_json(names))
    if check_payloads:
        msgs = with_contract_violations(msgs, "value", SALES_CONTRACT)
    return msgs


SALES_COLUMNS = ["topic", "key"] + [n for n, _ in SALES_FIELDS]


def run_sales_feed(spark: SparkSession, export: DataFrame, out_dir: str,
                   sink_format: str = "parquet", sink_options: dict | None = None,
                   schema_id: int = DEFAULT_SCHEMA_ID) -> DataFrame:
    """The sales feed job: build, store, frame and publish one message per export row.

    Messages are stored once under ``out_dir``/messages, so their random keys are
    fixed before anything publishes or audits them; framed records then go to the
    sales topic (with the default parquet sink, a topic log under ``out_dir``/topic).
    Returns the stored messages.
    """
    messages = sales_messages(export).withColumn("framed", frame(F.col("value"), schema_id))
    stored = f"{out_dir}/messages"
    messages.write.parquet(stored)
    sent = spark.read.parquet(stored)
    publish(to_topic_records(sent, SALES_TOPIC), sink_format, sink_options,
            path=f"{out_dir}/topic")
    if sink_format == "parquet":  # other topics are read back first, see audit_sales_feed
        store_delivery(audit_sales_feed(spark, out_dir), out_dir)
    return sent.select(*SALES_COLUMNS)


def audit_sales_feed(spark: SparkSession, out_dir: str,
                     topic_log: DataFrame | None = None) -> DataFrame:
    """Delivery of every message of a sales feed run (see ``delivery_audit``).

    Messages are numbered by their stored order; ``topic_log`` defaults to the
    parquet topic log the run wrote.
    """
    sent = (spark.read.parquet(f"{out_dir}/messages")
            .select(F.monotonically_increasing_id().alias("position"),
                    F.lit(SALES_TOPIC).alias("topic"), F.encode("key", "UTF-8").alias("key"),
                    F.col("framed").alias("value")))
    if topic_log is None:
        topic_log = (spark.read.parquet(f"{out_dir}/topic")
                     .withColumn("partition", F.lit(0))
                     .withColumn("offset", F.monotonically_increasing_id()))
    return delivery_audit(sent, topic_log)


def sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported order as a flat 54-field message under a random key, published."""
    return run_sales_feed(spark, exports(spark, data_dir), run_dir(spark, "sales_feed"))


def uuid_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key check of the sales feed: messages, distinct keys and well-formed v4 keys."""
    keys = exports(spark, data_dir).select(random_key().alias("key"))
    return keys.agg(F.count(F.lit(1)).alias("messages"),
                    F.countDistinct("key").alias("distinct_keys"),
                    F.count(F.when(F.col("key").rlike(UUID4_PATTERN), 1)).alias("well_formed"))


def repeated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders exported more than once: order id and number of export rows."""
    return (exports(spark, data_dir).groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def order_lines_of(df: DataFrame) -> DataFrame:
    """One row per order and product line from the packed product columns.

    A packed column whose item count differs from that of products_product_id
    gives null for all of its lines.
    """
    orders = unique_orders(df, [c for c, _ in LINE_FIELDS])
    k = F.size(F.split("products_product_id", PACKED_SEP))
    lists = []
    for col, name in LINE_FIELDS:
        parts = F.split(col, PACKED_SEP)
        lists.append(F.when(F.size(parts) == k, parts)
                     .otherwise(F.array().cast("array<string>")).alias(name))
    zipped = orders.where(F.col("products_product_id").isNotNull()).select(
        "order_id", F.arrays_zip(*lists).alias("_lines"))
    lines = zipped.select("order_id", F.posexplode("_lines").alias("_pos", "_l"))
    out = [F.col("order_id"), (F.col("_pos") + 1).cast("int").alias("line_no")]
    for _, name in LINE_FIELDS:
        v = F.col("_l").getField(name)
        if name == "quantity":
            v = trim_ws(v).try_cast("int")
        elif name in _PRICES:
            v = price(v)
        out.append(v.alias(name))
    return lines.select(*out)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order's packed product lists exploded into product lines."""
    lines = order_lines_of(exports(spark, data_dir))
    return lines.withColumns({c: stored_amount(c, 12) for c in _PRICES})


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stated total is missing or differs from the sum of their lines."""
    orders = unique_orders(exports(spark, data_dir),
                           ["taxful_total_price", "products_taxful_price"])
    items = F.transform(F.split("products_taxful_price", PACKED_SEP), lambda x: price(x))
    line_total = F.when(~F.exists(items, lambda x: x.isNull()),
                        F.aggregate(items, F.lit(0).cast("decimal(38,2)"),
                                    lambda acc, x: (acc + x).cast("decimal(38,2)"))
                        .try_cast("decimal(38,2)"))
    checked = orders.select("order_id", price("taxful_total_price").alias("stated_total"),
                            line_total.alias("line_total"))
    issue = (F.when(F.col("stated_total").isNull(), "missing_total")
             .when(~F.col("stated_total").eqNullSafe(F.col("line_total")), "mismatch"))
    return checked.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "order_id", stored_amount("stated_total", 12).alias("stated_total"),
        stored_amount("line_total", 12).alias("line_total"), "issue")


def upsert_orders(spark: SparkSession, table_path: str, df: DataFrame) -> int:
    """Insert orders not yet in the keyed order table; re-exports insert nothing."""
    return insert_new_keys(spark, table_path, df, "order_id")


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed order table after merging the whole export."""
    path = run_dir(spark, "order_table")
    upsert_orders(spark, path, exports(spark, data_dir))
    return spark.read.parquet(path)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue per product category over all order lines."""
    lines = order_lines_of(exports(spark, data_dir))
    return (lines.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                 stored_amount(F.sum("taxful_price"), 20).alias("revenue")))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and average order value per exported weekday number."""
    orders = unique_orders(exports(spark, data_dir), ["day_of_week_i", "taxful_total_price"])
    total = price("taxful_total_price")
    return (orders.groupBy("day_of_week_i")
            .agg(F.count(F.lit(1)).alias("orders"),
                 stored_amount(F.sum(total), 20).alias("revenue"),
                 (F.sum(total) / F.count(total)).cast("double").alias("avg_order")))


def order_time(text) -> Column:
    """Order time from 'yyyy-MM-ddTHH:mm:ss+00:00' text as an instant; null if invalid."""
    return F.try_to_timestamp(F.col(text), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, first and last order time and revenue per customer id (null included)."""
    orders = unique_orders(exports(spark, data_dir),
                           ["customer_id", "order_date", "taxful_total_price"])
    return (orders.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min(order_time("order_date")).alias("first_order"),
                 F.max(order_time("order_date")).alias("last_order"),
                 stored_amount(F.sum(price("taxful_total_price")), 20).alias("revenue")))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly cohort of new customers, how many ordered in each later week.

    A customer's cohort is the week (from Monday, UTC) of the first order by order date.
    """
    orders = exports(spark, data_dir).select(
        "customer_id", F.trunc(order_time("order_date"), "week").alias("week")).dropna().distinct()
    first = orders.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    weeks = (orders.join(first, "customer_id").groupBy("cohort_week", "week")
             .agg(F.count(F.lit(1)).alias("customers")))
    # Everyone in a cohort orders in its first week, so that week's count is the cohort's size.
    cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("customers"))).over(cohort)
    return weeks.select(
        "cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        size.alias("cohort_size"), "customers", (F.col("customers") / size).alias("retention"))


def manufacturer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of manufacturers by revenue within each product category.

    The rank window runs over the (category, manufacturer) totals, one row each.
    """
    lines = order_lines_of(exports(spark, data_dir)).where(
        F.col("category").isNotNull() & F.col("manufacturer").isNotNull())
    totals = (lines.groupBy("category", "manufacturer")
              .agg(stored_amount(F.coalesce(F.sum("taxful_price"), F.lit(0)), 20).alias("revenue")))
    return totals.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("category").orderBy(F.desc("revenue"))).cast("int"))


def frequent_product_sets(spark: SparkSession, data_dir: str,
                          min_support: float = 0.002) -> DataFrame:
    """Product sets of 1 to 3 ids bought together in at least ``min_support`` of orders."""
    orders = unique_orders(exports(spark, data_dir), ["products_product_id"])
    items = F.array_distinct(F.filter(
        F.transform(F.split("products_product_id", PACKED_SEP), lambda x: trim_ws(x)),
        lambda x: x.isNotNull() & (x != "")))
    baskets = orders.select("order_id", F.coalesce(items, F.array().cast("array<string>"))
                            .alias("items"))
    return frequent_itemsets(baskets, "order_id", "items", min_support, 3)


def order_value_quantiles_approx(spark: SparkSession, data_dir: str,
                                 qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of order value (Greenwald-Khanna, 0.01% rank error)."""
    orders = unique_orders(exports(spark, data_dir), ["taxful_total_price"])
    t = trim_ws("taxful_total_price")
    values = orders.select(F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))
                           .alias("v")).where(F.col("v").isNotNull())
    approx = values.agg(F.percentile_approx("v", list(qs), 10000).alias("vals"))
    return approx.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                               F.col("vals").cast("array<double>").alias("value"))))


def customer_spend_clusters(spark: SparkSession, data_dir: str, k: int = 4,
                            seed: int = 7) -> DataFrame:
    """Four spend segments of customers by log order count and log spend (k-means).

    Spark ML's distributed k-means runs to convergence; centres are then recomputed
    as the exact means of the final assignment.
    """
    orders = unique_orders(exports(spark, data_dir), ["customer_id", "taxful_total_price"]) \
        .where(F.col("customer_id").isNotNull())
    per = (orders.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n"),
                F.coalesce(F.sum(price("taxful_total_price")), F.lit(0)).cast("double").alias("s"))
           .select("customer_id", F.log1p("n").alias("x1"), F.log1p("s").alias("x2")))
    per = per.cache()
    if per.limit(k).count() < k:
        raise ValueError(f"k-means needs at least {k} customers")
    vec = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(per)
    model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).select("customer_id", "x1", "x2",
                                           F.col("cluster").cast("int"))
    centres = assigned.groupBy("cluster").agg(F.avg("x1").alias("cx1"), F.avg("x2").alias("cx2"))
    return assigned.join(F.broadcast(centres), "cluster").select(
        "customer_id", "cluster", "cx1", "cx2")
