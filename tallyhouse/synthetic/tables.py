"""Generate the four raw tables. Values are derived from the seed and row id on the executors."""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    explode,
    get,
    least,
    lit,
    sequence,
)

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.functions.literals import array_literal
from tallyhouse.functions.money import CENT, line_total
from tallyhouse.labels import (
    CATEGORIES,
    PAYMENT_METHODS,
    STATUSES,
    SUB_CATEGORIES,
    TIERS,
)
from tallyhouse.measures.orders import MAX_DISCOUNT, with_delivery_dates
from tallyhouse.operators.ranking import Ranking
from tallyhouse.operators.sampling import RowSampler
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    FRACTION,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SCHEMAS,
)
from tallyhouse.synthetic import invented

# Percentage of rows with each label, in the order of TIERS, STATUSES and PAYMENT_METHODS.
TIER_WEIGHTS = (10, 20, 30, 40)
STATUS_WEIGHTS = (60, 20, 10, 5, 5)
PAYMENT_WEIGHTS = (30, 25, 20, 15, 10)

# Probability that each flag is true, and inclusive bounds for uniformly distributed values.
ACTIVE_SHARE = 0.8
GIFT_SHARE = 0.05
PRICE_RANGE = (5, 5000)
COST_SHARE_RANGE = (0.4, 0.8)
STOCK_RANGE = (0, 999)
RATING_RANGE = (1, 5)
REVIEWS_RANGE = (0, 499)
LINES_RANGE = (1, 5)
QUANTITY_RANGE = (1, 3)

# Lookback periods for signup, product and order dates, and the starting order id.
SIGNUP_YEARS = 3
CATALOGUE_YEARS = 2
ORDER_HISTORY_DAYS = 365
FIRST_ORDER_ID = 100000

ROWS_PER_TASK = 2_000_000


def generate_customers(
    spark: SparkSession, count: int, seed: int, as_of: date
) -> DataFrame:
    """Generate ``count`` customers with ids starting at 1."""
    rng = DeterministicRandom(seed, "customers", "customer_id")
    columns = {
        "first_name": invented.first_name(rng),
        "last_name": invented.last_name(rng),
        "phone": invented.phone(rng),
        "city": invented.city(rng),
        "state": invented.state(rng),
        "zip_code": invented.zip_code(rng),
        "signup_date": rng.day(
            "signup_date", _years_before(as_of, SIGNUP_YEARS), as_of
        ),
        "customer_segment": rng.weighted("tier", TIERS, TIER_WEIGHTS),
        "is_active": rng.chance("is_active", ACTIVE_SHARE),
    }
    return (
        _ids(spark, "customer_id", 1, count)
        .withColumns(columns)
        .withColumn("email", invented.email(rng, "first_name", "last_name"))
        .to(SCHEMAS[CUSTOMERS])
    )


def generate_products(
    spark: SparkSession, count: int, seed: int, as_of: date
) -> DataFrame:
    """Generate ``count`` products with ids starting at 1."""
    rng = DeterministicRandom(seed, "products", "product_id")
    price = rng.integer("price", *(100 * bound for bound in PRICE_RANGE)) * CENT
    columns = {
        "product_name": invented.product_name(rng),
        "category": rng.choice("category", CATEGORIES),
        "sub_category": rng.choice("sub_category", SUB_CATEGORIES),
        "price": price,
        "cost": F.round(price * rng.uniform("cost", *COST_SHARE_RANGE), 2),
        "stock_quantity": rng.integer("stock", *STOCK_RANGE),
        "supplier": invented.company(rng),
        "rating": F.round(rng.uniform("rating", *RATING_RANGE), 1),
        "review_count": rng.integer("reviews", *REVIEWS_RANGE),
        "created_at": rng.day(
            "created_at", _years_before(as_of, CATALOGUE_YEARS), as_of
        ),
    }
    return (
        _ids(spark, "product_id", 1, count).withColumns(columns).to(SCHEMAS[PRODUCTS])
    )


def generate_orders(
    customers: DataFrame, count: int, seed: int, as_of: date
) -> DataFrame:
    """Generate ``count`` orders, sampling from ``customers`` with replacement."""
    rng = DeterministicRandom(seed, "orders", "order_id")
    customer_sampler = RowSampler(customers.select("customer_id"), "customer_id")
    if count and not customer_sampler.size:
        raise ValueError("orders need at least one customer")
    columns = {
        "order_date": rng.day(
            "order_date", date_sub(lit(as_of), ORDER_HISTORY_DAYS), as_of
        ),
        "status": rng.weighted("status", STATUSES, STATUS_WEIGHTS),
        "shipping_address": invented.address(rng),
        "payment_method": rng.weighted("payment", PAYMENT_METHODS, PAYMENT_WEIGHTS),
        "delivery_date": lit(None),
        "is_gift": rng.chance("is_gift", GIFT_SHARE),
    }
    ids = _ids(customers.sparkSession, "order_id", FIRST_ORDER_ID, count)
    orders = customer_sampler.draw_one(ids, rng).withColumns(columns)
    return with_delivery_dates(orders).to(SCHEMAS[ORDERS])


def generate_order_items(
    orders: DataFrame | int, products: DataFrame, seed: int
) -> DataFrame:
    """Generate lines for each order by sampling distinct products that have a price.

    Line ids are consecutive from 1, ordered by order id. For generated orders, pass the order
    count instead of a DataFrame to avoid sorting the ids.
    """
    order_rng = DeterministicRandom(seed, "baskets", "order_id")
    line_rng = DeterministicRandom(seed, "lines", "order_item_id")
    product_sampler = RowSampler(
        products.selectExpr("product_id", "price AS unit_price").dropna(), "product_id"
    )
    line_count = least(
        order_rng.integer("lines", *LINES_RANGE), lit(product_sampler.size)
    )
    if isinstance(orders, int):
        baskets = _numbered_in_blocks(products.sparkSession, orders, line_count)
    else:
        order_sizes = (
            orders.select("order_id").distinct().withColumn("lines", line_count)
        )
        baskets = Ranking(order_sizes, "order_id", weight="lines").with_running_total(
            "last_line_id"
        )
    columns = {
        "quantity": line_rng.integer("quantity", *QUANTITY_RANGE).cast("int"),
        "discount_percent": line_rng.uniform("discount", 0, float(MAX_DISCOUNT)).cast(
            FRACTION
        ),
    }
    return (
        product_sampler.draw_distinct(
            baskets, order_rng, "lines", at_most=LINES_RANGE[1]
        )
        .withColumn("order_item_id", col("last_line_id") - col("pick"))
        .withColumns(columns)
        .withColumn(
            "total_amount", line_total("quantity", "unit_price", "discount_percent")
        )
        .to(SCHEMAS[ORDER_ITEMS])
    )


def _ids(spark: SparkSession, name: str, first: int, count: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(first, first + count, numPartitions=num_partitions).toDF(name)


def _numbered_in_blocks(spark: SparkSession, count: int, size: Column) -> DataFrame:
    """Generate order ids with ``lines`` and ``last_line_id``, using one block of ids per task."""
    block_size = min(count // spark.sparkContext.defaultParallelism + 1, ROWS_PER_TASK)
    num_blocks = count // block_size + 1
    block_start = col("block") * block_size + FIRST_ORDER_ID
    order_sizes = (
        spark.range(num_blocks, numPartitions=num_blocks)
        .toDF("block")
        .withColumn(
            "order_id", explode(sequence(block_start, block_start + block_size - 1))
        )
        .filter(col("order_id") < FIRST_ORDER_ID + count)
        .withColumn("lines", size)
    )
    block_totals = (
        lines
        for _, lines in sorted(order_sizes.groupBy("block").sum("lines").collect())
    )
    block_offset = get(
        array_literal(accumulate(block_totals, initial=0), "bigint"),
        col("block").cast("int"),
    )
    running_total = F.sum("lines").over(Window.partitionBy("block").orderBy("order_id"))
    return order_sizes.withColumn("last_line_id", block_offset + running_total)


def _years_before(day: date, years: int) -> Column:
    return add_months(lit(day), -12 * years)
