"""Products whose presence in an order makes another one likely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ids import id_tokens


def _after(products: str, place: str) -> Column:
    """The products behind ``place`` in a sorted basket."""
    return F.slice(products, F.col(place) + 2, F.size(products))


def basket_rules(actions: DataFrame, least: int = 2) -> DataFrame:
    """Rules ``product_a, product_b -> product_c`` of products that at least ``least`` orders hold together.

    Equal rows are copies of one order.  Orders of the same products are counted first, so a common basket is taken
    apart once, and each set of three is counted once for its three rules.
    """
    orders = actions.where("order_product_ids is not null").distinct()
    baskets = orders.groupBy(F.array_sort(F.array_distinct(id_tokens(F.col("order_product_ids")))).alias("products")).agg(
        F.count(F.lit(1)).alias("orders")).persist()
    every = baskets.agg(F.sum("orders")).first()[0] or 0
    ones = baskets.select("orders", "products", F.posexplode("products").alias("i", "a"))
    twos = ones.select("orders", "a", _after("products", "i").alias("rest")).select("orders", "a", "rest", F.posexplode("rest").alias("j", "b"))
    threes = twos.select("orders", "a", "b", F.explode(_after("rest", "j")).alias("c"))
    single = ones.groupBy(F.col("a").alias("product_c")).agg(F.sum("orders").alias("with_c"))
    pairs = twos.groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b")).agg(F.sum("orders").alias("with_pair"))
    together = threes.groupBy("a", "b", "c").agg(F.sum("orders").alias("orders")).where(F.col("orders") >= least)
    sides = [("a", "b", "c"), ("a", "c", "b"), ("b", "c", "a")]
    rules = together.select("orders", F.inline(F.array(*(
        F.struct(F.col(a).alias("product_a"), F.col(b).alias("product_b"), F.col(c).alias("product_c")) for a, b, c in sides))))
    confidence = F.col("orders") / F.col("with_pair")
    return rules.join(pairs, ["product_a", "product_b"]).join(single, "product_c").select(
        "product_a", "product_b", "product_c", "orders", confidence.alias("confidence"),
        (confidence / (F.col("with_c") / F.lit(every))).alias("lift"))
