"""Which products are bought on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCTS_PER_BLOCK = 500
"""An invoice's products are paired in blocks of about this many, each pair of blocks on its own."""


def product_pairs(held: DataFrame, per_block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """Every pair of products of an invoice once, as ``product_a`` before ``product_b``; ``held`` has distinct rows.

    An invoice with ``m`` products has ``m * m / 2`` pairs.  Its products are dealt into blocks, and every two blocks meet
    under a key of their own, so a very large invoice is spread over many tasks.
    """
    blocks = held.groupBy("invoice").agg(F.ceil(F.count(F.lit(1)) / per_block).cast("int").alias("blocks"))
    rows = held.join(blocks, "invoice").withColumn("block", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
    one = rows.select("invoice", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"),
                      F.col("product").alias("p"))
    other = rows.select("invoice", F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"),
                        F.col("product").alias("q"))
    met = one.join(other, ["invoice", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("p") < F.col("q")))
    return met.select("invoice", F.least("p", "q").alias("product_a"), F.greatest("p", "q").alias("product_b"))


def products_bought_together(state: DataFrame, per_block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """Per pair of products with a common invoice: invoices with both, with each, and how much more often than by chance.

    ``lift`` is the number of common invoices against what it would be if both products were spread independently over
    all invoices that hold any product.  Repeated lines count once; lines without product or invoice don't count.
    """
    held = state.select(F.col("invoice_id").alias("invoice"), F.col("gd_barcode").alias("product")).dropna().distinct()
    single = held.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = product_pairs(held, per_block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices"))
    total = held.agg(F.count_distinct("invoice")).first()[0]
    both = (pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("invoices_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("invoices_b")), "product_b"))
    lift = F.col("invoices") * F.lit(float(total)) / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return both.select("product_a", "product_b", "invoices", "invoices_a", "invoices_b", lift.alias("lift"))
