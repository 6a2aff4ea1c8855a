"""Common query patterns in text-to-SQL corpora, each as plain SQL and as a Spark plan for large, skewed tables.

The ``*_SQL`` constants are DuckDB reference queries. Tests compare each plan's result with its reference query.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlassay.operators.ordering import (
    top_rows,
    with_dense_rank,
    with_global_row_number,
    with_range_running_total,
)
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.tables import read_table

SEGMENT = "BUILDING"
RECENT_START_DATE = datetime.date(1998, 1, 1)
QUARTER_DATE_RANGE = (datetime.date(1998, 1, 1), datetime.date(1998, 4, 1))
HIGH_VALUE_THRESHOLD = 10_000
LARGE_LINE_THRESHOLD = 1000

SEGMENT_CUSTOMERS_BY_NAME_SQL = """
SELECT c_custkey, c_name, c_acctbal, row_number() OVER (ORDER BY c_name NULLS FIRST, c_custkey) AS position
FROM customer
WHERE c_mktsegment = 'BUILDING' AND c_acctbal > 0
"""


def segment_customers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and sort: return the segment's customers with a positive balance, numbered in name order."""
    customers = read_table(spark, data_dir, "customer")
    filtered = customers.filter(
        (F.col("c_mktsegment") == SEGMENT) & (F.col("c_acctbal") > 0)
    )
    return with_global_row_number(
        filtered.select("c_custkey", "c_name", "c_acctbal"), "c_name", "c_custkey"
    )[0]


CUSTOMERS_PER_NATION_SQL = """
SELECT c_nationkey, count(*) AS customer_count,
       row_number() OVER (ORDER BY count(*) DESC, c_nationkey NULLS FIRST) AS position
FROM customer
GROUP BY c_nationkey
"""


def customers_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped count: count customers per nation and number the nations by descending count."""
    counts = (
        read_table(spark, data_dir, "customer")
        .groupBy("c_nationkey")
        .agg(F.count("*").alias("customer_count"))
    )
    return with_global_row_number(counts, F.desc("customer_count"), "c_nationkey")[0]


TOP_ORDERS_BY_PRICE_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice,
       (row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey))::INTEGER AS position
FROM orders
QUALIFY position <= 5
"""


def top_orders_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-k: return the five orders with the highest total price."""
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_totalprice"
    )
    top_orders = top_rows(orders, 5, F.desc("o_totalprice"), "o_orderkey")
    return top_orders.withColumn("position", F.col("position").cast("int"))


BALANCE_RANK_IN_NATION_SQL = """
SELECT c_custkey, c_nationkey, c_acctbal,
       rank() OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC NULLS LAST) AS balance_rank
FROM customer
"""


def balance_rank_in_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitioned rank: rank customers by descending balance within each nation, with gaps after ties."""
    customers = read_table(spark, data_dir, "customer").select(
        "c_custkey", "c_nationkey", "c_acctbal"
    )
    ranked = with_range_running_total(
        customers, F.count("*"), "c_acctbal", F.desc, ["c_nationkey"]
    )
    return ranked.select(
        *customers.columns,
        (F.col("running_total") - F.col("tie_total") + 1).alias("balance_rank"),
    )


BALANCE_DENSE_RANK_SQL = """
SELECT c_custkey, c_name, c_acctbal, dense_rank() OVER (ORDER BY c_acctbal DESC NULLS LAST) AS balance_rank
FROM customer
"""


def balance_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global dense rank: rank all customers by descending balance, without gaps after ties."""
    customers = read_table(spark, data_dir, "customer").select(
        "c_custkey", "c_name", "c_acctbal"
    )
    return with_dense_rank(customers, "c_acctbal", F.desc, "balance_rank")


RUNNING_ORDER_TOTAL_SQL = """
SELECT o_orderkey, o_orderdate, o_totalprice,
       sum(o_totalprice) OVER (ORDER BY o_orderdate NULLS FIRST) AS running_total
FROM orders
"""


def running_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global running total: sum the value of all orders up to and including each order's timestamp."""
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_orderdate", "o_totalprice"
    )
    return with_range_running_total(orders, F.sum("o_totalprice"), "o_orderdate").drop(
        "tie_total"
    )


ORDER_VALUE_BUCKETS_SQL = """
SELECT o_orderkey, CASE WHEN o_totalprice >= 10000 THEN 'high_value' ELSE 'low_value' END AS value_bucket FROM orders
"""


def order_value_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """CASE expression: label each order as high or low value."""
    bucket = F.when(
        F.col("o_totalprice") >= HIGH_VALUE_THRESHOLD, "high_value"
    ).otherwise("low_value")
    return read_table(spark, data_dir, "orders").select(
        "o_orderkey", bucket.alias("value_bucket")
    )


MONTHLY_ORDER_TOTALS_SQL = """
SELECT date_trunc('month', o_orderdate)::DATE AS month_start, sum(o_totalprice) AS total_amount
FROM orders
GROUP BY month_start
ORDER BY month_start NULLS FIRST
"""


def monthly_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date truncation: sum order value per month."""
    month = F.trunc(F.col("o_orderdate").cast("date"), "month").alias("month_start")
    totals = (
        read_table(spark, data_dir, "orders")
        .groupBy(month)
        .agg(F.sum("o_totalprice").alias("total_amount"))
    )
    return totals.orderBy("month_start")


DAILY_EVENT_VALUE_SQL = """
SELECT ts::DATE AS event_day, sum(value) AS daily_value FROM events GROUP BY event_day ORDER BY event_day NULLS FIRST
"""


def daily_event_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily aggregation: sum event value per day."""
    day = F.col("ts").cast("date").alias("event_day")
    totals = (
        read_table(spark, data_dir, "events")
        .groupBy(day)
        .agg(F.sum("value").alias("daily_value"))
    )
    return totals.orderBy("event_day")


LARGE_LINE_REVENUE_BY_FLAG_SQL = """
SELECT l_returnflag, count(*) AS line_count, sum(l_extendedprice) AS total_revenue,
       row_number() OVER (ORDER BY sum(l_extendedprice) DESC, l_returnflag NULLS FIRST) AS position
FROM lineitem
WHERE l_extendedprice > 1000
GROUP BY l_returnflag
"""


def large_line_revenue_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and aggregate: sum the revenue of large line items per return flag, numbered by descending revenue."""
    large_items = read_table(spark, data_dir, "lineitem").filter(
        F.col("l_extendedprice") > LARGE_LINE_THRESHOLD
    )
    revenue = large_items.groupBy("l_returnflag").agg(
        F.count("*").alias("line_count"),
        F.sum("l_extendedprice").alias("total_revenue"),
    )
    return with_global_row_number(revenue, F.desc("total_revenue"), "l_returnflag")[0]


REPEATED_LINE_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS duplicates FROM lineitem GROUP BY ALL HAVING count(*) > 1
"""


def repeated_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """HAVING clause: find duplicate line numbers within each order."""
    grouped = read_table(spark, data_dir, "lineitem").groupBy(
        "l_orderkey", "l_linenumber"
    )
    return grouped.agg(F.count("*").alias("duplicates")).filter(F.col("duplicates") > 1)


QUESTIONS_WITHOUT_EVIDENCE_SQL = """
SELECT question_id, db_id, question FROM bench_questions WHERE evidence IS NULL OR evidence = ''
"""


def questions_without_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value filter: return the benchmark questions whose evidence is null or empty."""
    questions = read_table(spark, data_dir, "bench_questions")
    return questions.filter(F.isnull("evidence") | (F.col("evidence") == "")).select(
        "question_id", "db_id", "question"
    )


ORDERS_OF_SEGMENT_SQL = """
SELECT * FROM orders
WHERE o_orderdate >= TIMESTAMP '1998-01-01'
  AND o_custkey IN (SELECT c_custkey FROM customer WHERE c_mktsegment = 'BUILDING')
"""


def orders_of_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN subquery: return recent orders placed by the segment's customers."""
    orders = recent_orders(spark, data_dir)
    segment_orders = salted_lookup_join(
        orders, segment_customer_keys(spark, data_dir), ["o_custkey"], "left_semi"
    )
    return segment_orders.select(*orders.columns)


QUARTER_ORDERS_WITH_NAMES_SQL = """
SELECT o_orderkey, o_orderdate, c_name
FROM orders JOIN customer ON c_custkey = o_custkey
WHERE o_orderdate >= TIMESTAMP '1998-01-01' AND o_orderdate < TIMESTAMP '1998-04-01'
"""


def quarter_orders_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-open date range and inner join: return one quarter's orders with customer names."""
    start, end = map(_start_of_day, QUARTER_DATE_RANGE)
    orders = read_table(spark, data_dir, "orders").filter(
        (F.col("o_orderdate") >= start) & (F.col("o_orderdate") < end)
    )
    names = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("o_custkey"), "c_name"
    )
    joined = salted_lookup_join(
        orders.select("o_orderkey", "o_orderdate", "o_custkey"),
        names,
        ["o_custkey"],
        "inner",
    )
    return joined.drop("o_custkey")


ORDERS_LAST_30_DAYS_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate
FROM orders
WHERE o_orderdate >= (SELECT max(o_orderdate)::DATE - INTERVAL 30 DAY FROM orders)
"""


def orders_last_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative date filter: return orders within 30 days of the latest order date.

    The cutoff is collected first so that the predicate can be pushed down to the scan.
    """
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"
    )
    (cutoff_date,) = orders.agg(
        F.date_sub(F.max("o_orderdate").cast("date"), 30)
    ).first()
    return orders.filter(F.col("o_orderdate") >= _start_of_day(cutoff_date))


NATIONS_ABOVE_MEAN_BALANCE_SQL = """
WITH means AS (SELECT c_nationkey, avg(c_acctbal) AS mean_balance FROM customer GROUP BY c_nationkey)
SELECT * FROM means WHERE mean_balance > (SELECT avg(mean_balance) FROM means)
"""


def nations_above_mean_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalar subquery on an aggregate: return nations whose mean balance exceeds the mean of the per-nation means."""
    means = _mean_balance_by_nation(read_table(spark, data_dir, "customer"))
    return means.filter(
        F.col("mean_balance") > means.agg(F.avg("mean_balance")).scalar()
    )


CUSTOMERS_ABOVE_NATION_MEAN_SQL = """
SELECT c_custkey, c_name, c_nationkey, c_acctbal
FROM customer c
WHERE c_acctbal > (SELECT avg(c_acctbal) FROM customer peer WHERE peer.c_nationkey = c.c_nationkey)
"""


def customers_above_nation_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlated subquery: return customers whose balance exceeds their nation's mean."""
    customers = read_table(spark, data_dir, "customer").drop("c_mktsegment")
    joined = salted_lookup_join(
        customers, _mean_balance_by_nation(customers), ["c_nationkey"], "inner"
    )
    return joined.filter(F.col("c_acctbal") > F.col("mean_balance")).select(
        *customers.columns
    )


SPEND_PER_CUSTOMER_NAME_SQL = """
SELECT c_name, sum(o_totalprice) AS total_sales
FROM customer JOIN orders ON o_custkey = c_custkey
GROUP BY c_name
ORDER BY total_sales DESC NULLS LAST
"""


def spend_per_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join and aggregate: sum order value per customer name, highest first."""
    spend = _join_customer_spend(
        spark, data_dir, read_table(spark, data_dir, "orders"), "inner"
    )
    return (
        spend.groupBy("c_name")
        .agg(F.sum("spend").alias("total_sales"))
        .orderBy(F.desc("total_sales"))
    )


RECENT_SPEND_PER_CUSTOMER_SQL = """
WITH recent AS (
    SELECT o_custkey, sum(o_totalprice) AS recent_total
    FROM orders
    WHERE o_orderdate >= TIMESTAMP '1998-01-01'
    GROUP BY o_custkey
)
SELECT c_custkey, c_name, recent_total
FROM customer JOIN recent ON o_custkey = c_custkey
ORDER BY recent_total DESC NULLS LAST
"""


def recent_spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered aggregate joined to a dimension table: return each customer's recent spend, highest first."""
    spend = _join_customer_spend(
        spark, data_dir, recent_orders(spark, data_dir), "inner"
    )
    return spend.withColumnRenamed("spend", "recent_total").orderBy(
        F.desc("recent_total")
    )


TOTALS_FOR_ALL_CUSTOMERS_SQL = """
SELECT c_custkey, c_name, sum(o_totalprice) AS total_or_null, coalesce(sum(o_totalprice), 0) AS total_or_zero
FROM customer LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey, c_name
"""


def totals_for_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join and aggregate: return every customer's order total, both nullable and coalesced to zero."""
    spend = _join_customer_spend(
        spark, data_dir, read_table(spark, data_dir, "orders"), "left"
    )
    totals = spend.withColumnRenamed("spend", "total_or_null")
    return totals.withColumn("total_or_zero", F.coalesce("total_or_null", F.lit(0.0)))


SEGMENT_ORDER_STATUS_COUNTS_SQL = """
SELECT o_orderstatus, count(*) AS order_count
FROM orders JOIN customer ON c_custkey = o_custkey
WHERE c_mktsegment = 'BUILDING'
GROUP BY o_orderstatus
"""


def segment_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join with a dimension filter: count the segment's orders by status, pre-aggregating before the join."""
    counts = (
        read_table(spark, data_dir, "orders")
        .groupBy("o_custkey", "o_orderstatus")
        .count()
    )
    segment_counts = counts.join(segment_customer_keys(spark, data_dir), "o_custkey")
    return segment_counts.groupBy("o_orderstatus").agg(
        F.sum("count").alias("order_count")
    )


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders").filter(
        F.col("o_orderdate") >= _start_of_day(RECENT_START_DATE)
    )


def segment_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment's customer keys, aliased as ``o_custkey`` to match the join key in orders."""
    customers = read_table(spark, data_dir, "customer").filter(
        F.col("c_mktsegment") == SEGMENT
    )
    return customers.select(F.col("c_custkey").alias("o_custkey"))


def _start_of_day(day: datetime.date | None) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def _mean_balance_by_nation(customers: DataFrame) -> DataFrame:
    return customers.groupBy("c_nationkey").agg(
        F.avg("c_acctbal").alias("mean_balance")
    )


def _join_customer_spend(
    spark: SparkSession, data_dir: str, orders: DataFrame, how: str
) -> DataFrame:
    """Join customers to their total spend. Orders are pre-aggregated so that a hot key cannot skew the join."""
    spend = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.sum("o_totalprice").alias("spend")
    )
    return (
        read_table(spark, data_dir, "customer")
        .select("c_custkey", "c_name")
        .join(spend, "c_custkey", how)
    )
