"""What customers buy: products bought together, and the value that products bring."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.functions.dates import iso_date_prefix
from clvforge.functions.parts import in_even_parts
from clvforge.session import checkpoint_root

LEAST_ORDERS = 10


def distinct_items(items: DataFrame) -> DataFrame:
    """Order lines without their repeats; lines equal in order and line number are identical."""
    return items.dropDuplicates(["order_id", "line_number"])


def products_bought_together(items: DataFrame, least_orders: int = LEAST_ORDERS) -> DataFrame:
    """Sets of two or more products found together in ``least_orders`` orders or more.

    ``support`` is their share of all orders with a product; ``lift`` compares it with what chance
    would give if the products were bought independently. Frequent sets are mined in parallel by
    product, so a popular product does not bring all its orders into one task, and the baskets lie
    in parts of even size, so that the trees built for each part stay small.
    """
    spark = items.sparkSession
    checkpoint_root(spark)
    lines = in_even_parts(items.select("order_id", "product_id"), "order_id").where("product_id IS NOT NULL")
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items")).select("items").checkpoint()
    total = baskets.count()
    # Half an order less, so that rounding never asks for one order more.
    share = min((least_orders - 0.5) / max(total, 1), 1.0)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = FPGrowth(minSupport=share, numPartitions=partitions).fit(baskets).freqItemsets.where(F.col("freq") >= least_orders).checkpoint()
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product_id"), (F.col("freq") / total).alias("alone"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("products"), F.col("freq").alias("orders"))
    by_chance = (
        sets.select("products", "orders", F.explode("products").alias("product_id"))
        .join(single, "product_id")
        .groupBy("products", "orders")
        .agg(F.product("alone").alias("by_chance"))
    )
    support = F.col("orders") / total
    return by_chance.select("products", "orders", support.alias("support"), (support / F.col("by_chance")).alias("lift"))


def product_lifetime_value(dimension: DataFrame, fact: DataFrame, items: DataFrame) -> DataFrame:
    """Lifetime value of all known customers, split over the products they bought.

    An order's value goes to its lines in proportion to their amounts; without a line of a finite
    amount above zero it goes to the NULL product, as do lines without a product.
    """
    amount = F.col("line_amount")
    lines = distinct_items(items).where((amount > 0) & (amount < float("inf"))).groupBy("order_id", "product_id").agg(F.sum(amount).alias("amount"))
    whole = lines.groupBy("order_id").agg(F.sum("amount").alias("whole"))
    shares = lines.join(whole, "order_id").select("order_id", "product_id", (F.col("amount") / F.col("whole")).alias("share"))
    bought = fact.select("order_id", "customer_id", "usd_amount").join(dimension.select("customer_id"), "customer_id", "left_semi")
    # One row per order, buyer and product before distinct buyers and orders are counted.
    value = F.sum(F.col("usd_amount") * F.coalesce("share", F.lit(1.0)))
    split = bought.join(shares, "order_id", "left").groupBy("product_id", "order_id", "customer_id").agg(value.alias("usd"))
    return (
        split.groupBy("product_id")
        .agg(F.count_distinct("customer_id").alias("buyers"), F.count_distinct("order_id").alias("orders"), F.sum("usd").alias("usd_total"))
        .withColumn("usd_per_buyer", F.col("usd_total") / F.col("buyers"))
    )


def value_by_first_product(dimension: DataFrame, fact: DataFrame, items: DataFrame) -> DataFrame:
    """Per product, the customers who bought it on their first order day, and what all their orders brought.

    Orders are summed up per customer before known customers are looked up, and meet their
    customer's first day by customer and day, so all orders of a busy account never come together.
    """
    bought = fact.select("order_id", "customer_id", "usd_amount", iso_date_prefix("order_date").alias("day"))
    summed = bought.groupBy("customer_id").agg(F.min("day").alias("day"), F.max("day").alias("last_day"), F.sum("usd_amount").alias("usd"))
    customers = summed.join(dimension.select("customer_id").hint("shuffle_hash"), "customer_id", "left_semi")
    first_orders = bought.select("customer_id", "day", "order_id").join(customers.hint("shuffle_hash"), ["customer_id", "day"])
    products = items.where("product_id IS NOT NULL").select("order_id", "product_id")
    # Repeated orders and lines count once.
    began = products.join(first_orders.hint("shuffle_hash"), "order_id").select("product_id", "customer_id", "usd", (F.col("last_day") > F.col("day")).alias("returned")).distinct()
    return (
        began.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("returned"), F.sum("usd").alias("usd_total"))
        .withColumn("usd_per_customer", F.col("usd_total") / F.col("customers"))
    )


def audit_order_items(orders: DataFrame, items: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders without lines, lines without an order, and orders whose lines don't add up.

    Of an order's records the one landed last counts. Amounts may differ by ``tolerance`` for each
    line; missing amounts count as 0.
    """
    amount = F.nanvl(F.coalesce("total_amount", F.lit(0.0)), F.lit(0.0))
    line = F.nanvl(F.coalesce("line_amount", F.lit(0.0)), F.lit(0.0))
    placed = orders.groupBy("order_id").agg(F.max_by(amount, "ingested_at").alias("order_amount"))
    listed = distinct_items(items).groupBy("order_id").agg(F.sum(line).alias("items_amount"), F.count(F.lit(1)).alias("items"))
    apart = F.abs(F.col("order_amount") - F.col("items_amount")) > tolerance * F.col("items")
    problem = F.when(F.col("items").isNull(), "no_items").when(F.col("order_amount").isNull(), "no_order").when(apart, "amounts_differ")
    return (
        placed.join(listed, "order_id", "full")
        .select("order_id", problem.alias("problem"), "order_amount", "items_amount", F.coalesce("items", F.lit(0)).alias("items"))
        .where("problem IS NOT NULL")
    )
