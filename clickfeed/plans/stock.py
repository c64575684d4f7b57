"""Retail ledger jobs over stock lines: counts, net quantities, invoices and RFM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.operators.shaping import group_count as count_groups
from clickfeed.session import table


def stock_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock line table of ``data_dir``."""
    return table(spark, data_dir, "stock_lines")


def cancelled(invoice="InvoiceNo") -> Column:
    """True for cancellation invoices (number starting with 'C')."""
    return F.col(invoice).startswith("C")


# Ledger invoice time: month/day/year hour:minute, local time without a zone.
INVOICE_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def invoice_time(text: str = "InvoiceDate") -> Column:
    """Local wall-clock time from 'M/d/yyyy H:mm' text as timestamp_ntz; null if invalid."""
    c = F.col(text)
    g = [F.regexp_extract(c, INVOICE_DATE_PATTERN, i).try_cast("int") for i in range(1, 6)]
    return F.when(c.rlike(INVOICE_DATE_PATTERN),
                  F.try_make_timestamp_ntz(g[2], g[0], g[1], g[3], g[4], F.lit(0)))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock lines per (StockCode, Description), null keys dropped."""
    return count_groups(stock_lines(spark, data_dir), ["StockCode", "Description"])


def stock_net_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, returned and net per stock code."""
    q = F.col("Quantity")
    return (stock_lines(spark, data_dir).groupBy("StockCode")
            .agg(F.coalesce(F.sum(F.when((q > 0) & ~cancelled(), q)), F.lit(0)).cast("bigint")
                 .alias("sold"),
                 F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("returned"),
                 F.sum(q).cast("bigint").alias("net")))


def stock_returns_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, cancelled invoices and cancellation rate per buyer country."""
    invoices = (stock_lines(spark, data_dir).groupBy("InvoiceNo")
                .agg(F.min("Country").alias("Country")))
    return (invoices.groupBy("Country")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count(F.when(cancelled(), 1)).alias("cancelled"))
            .withColumn("cancel_rate", (F.col("cancelled") / F.col("invoices")).cast("double")))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, value, time, customer and country per invoice."""
    return (stock_lines(spark, data_dir).groupBy("InvoiceNo")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").cast("bigint").alias("units"),
                 F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("double").alias("total"),
                 F.min(invoice_time()).alias("invoice_time"),
                 F.min("CustomerID").alias("CustomerID"), F.min("Country").alias("Country")))


def customer_rfm(spark: SparkSession, data_dir: str, as_of: str = "2026-05-01") -> DataFrame:
    """Recency (days to ``as_of``), frequency and monetary value per known customer."""
    day = dt.date.fromisoformat(as_of)
    lines = stock_lines(spark, data_dir).where(F.col("CustomerID").isNotNull() & ~cancelled())
    return (lines.groupBy("CustomerID")
            .agg(F.max(invoice_time()).alias("last_purchase"),
                 F.countDistinct("InvoiceNo").alias("frequency"),
                 F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("double").alias("monetary"))
            .withColumn("recency_days",
                        F.datediff(F.lit(day), F.to_date("last_purchase")).cast("int"))
            .select("CustomerID", "last_purchase", "recency_days", "frequency", "monetary"))


def stock_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes carrying more than one description (exact text), with how many
    remain after trimming and upper-casing, to separate real conflicts from padding
    and case variants."""
    lines = stock_lines(spark, data_dir).select("StockCode", "Description")
    return (lines.groupBy("StockCode")
            .agg(F.countDistinct("Description").alias("descriptions"),
                 F.countDistinct(F.upper(F.trim("Description"))).alias("normalized_descriptions"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.col("descriptions") > 1))
