"""Built-in analytics queries over a folder of extracts.

Each query cleans its input tables within the same query plan and persists nothing. To analyse
tables already written by a quality run, pass them to the underlying functions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftmill.analytics import business, customers, engagement, sales
from siftmill.shop import AS_OF, CUSTOMERS, EVENTS, ORDER_LINES, ORDERS, PRODUCTS
from siftmill.snapshot import Snapshot


def top_customers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the ten clean customers with the highest net spend."""
    tables = Snapshot(spark, data_dir, now).clean_tables(CUSTOMERS, ORDERS)
    return business.top_customers(*tables)


def sales_by_country(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the clean order count and net revenue per shipping country."""
    return business.sales_by_country(Snapshot(spark, data_dir, now).clean(ORDERS))


def top_products(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the ten product names with the most units sold."""
    tables = Snapshot(spark, data_dir, now).clean_tables(PRODUCTS, ORDER_LINES)
    return business.top_products(*tables)


def event_type_counts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count clean web and app events per type."""
    return business.event_type_counts(Snapshot(spark, data_dir, now).clean(EVENTS))


def low_stock(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return clean products with fewer than ten units in stock, including unknown stock."""
    return business.low_stock(Snapshot(spark, data_dir, now).clean(PRODUCTS))


def sales_by_payment_method(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the clean order count and net amount per payment method."""
    return business.sales_by_payment_method(
        Snapshot(spark, data_dir, now).clean(ORDERS)
    )


def avg_ticket_by_channel(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the mean net value of clean orders per sales channel."""
    return business.avg_ticket_by_channel(Snapshot(spark, data_dir, now).clean(ORDERS))


def activation_rate(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return distinct buyers as a percentage of all clean customers."""
    tables = Snapshot(spark, data_dir, now).clean_tables(CUSTOMERS, ORDERS)
    return business.activation_rate(*tables)


def avg_discount_by_category(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the mean order-level discount per product category, weighted by order line."""
    tables = Snapshot(spark, data_dir, now).clean_tables(PRODUCTS, ORDERS, ORDER_LINES)
    return business.avg_discount_by_category(*tables)


def avg_duration_by_device(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the mean duration of clean events per device, in seconds."""
    return business.avg_duration_by_device(Snapshot(spark, data_dir, now).clean(EVENTS))


def avg_ticket(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return the mean net value of all clean orders, the shop's primary KPI."""
    return business.avg_ticket(Snapshot(spark, data_dir, now).clean(ORDERS))


def sales_cube(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Aggregate orders, buyers and revenue by month, country and channel, with all subtotals."""
    return sales.sales_cube(Snapshot(spark, data_dir, now).clean(ORDERS))


def reconcile_order_totals(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find discrepancies between orders and order lines after cleaning."""
    tables = Snapshot(spark, data_dir, now).clean_tables(ORDERS, ORDER_LINES)
    return sales.reconcile_order_totals(*tables)


def category_margin(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the margin after discounts per month and product category."""
    tables = Snapshot(spark, data_dir, now).clean_tables(PRODUCTS, ORDERS, ORDER_LINES)
    return sales.category_margin(*tables)


def stock_cover(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Compute days of stock cover per product from the sales rate over the last 90 days."""
    tables = Snapshot(spark, data_dir, now).clean_tables(PRODUCTS, ORDERS, ORDER_LINES)
    return sales.stock_cover(*tables, today=now.date())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in three or more orders, with their lift."""
    return sales.products_bought_together(Snapshot(spark, data_dir).clean(ORDER_LINES))


def customer_value_scores(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend (RFM)."""
    orders = Snapshot(spark, data_dir, now).clean(ORDERS)
    return customers.compute_rfm_scores(
        customers.build_rfm_profiles(orders, now.date())
    )


def activation_cohorts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute monthly buyer counts and cumulative activation rate per signup-month cohort."""
    tables = Snapshot(spark, data_dir, now).clean_tables(CUSTOMERS, ORDERS)
    return customers.activation_cohorts(*tables)


def identify_anonymous_events(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Attribute anonymous events to the customer who logged in during the same session."""
    return engagement.identify_anonymous_events(
        Snapshot(spark, data_dir, now).clean(EVENTS)
    )


def session_funnel(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the session conversion funnel from browsing to purchase, per device."""
    return engagement.session_funnel(Snapshot(spark, data_dir, now).clean(EVENTS))


def attribute_orders_to_visits(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Attribute each clean order to its customer's latest event within a seven-day lookback."""
    tables = Snapshot(spark, data_dir, now).clean_tables(ORDERS, EVENTS)
    return engagement.attribute_orders(*tables)


def approx_active_customers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for each day."""
    return engagement.estimate_active_customers(
        Snapshot(spark, data_dir, now).clean(EVENTS)
    )
