"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.hashing import packed
from vaultframe.plans.build import VaultBuild
from vaultframe.sources.tables import work_table


def products_bought_together(build: VaultBuild) -> DataFrame:
    """Pairs of products that share at least one order, with how much more often than chance they do (lift).

    An order's basket is the set of products ever linked to it. Pairs are formed within a basket only, so
    their number follows the order lines; a popular product's pairs are summed before they are shuffled.
    """
    parts = build.table("hub_product").select(packed("h_product_pk").alias("h_product_pk"), F.col("bk_part_id").alias("part"))
    links = build.table("lnk_order_lineitem").select(*[packed(k).alias(k) for k in ("h_order_pk", "h_product_pk")]).distinct()
    # stored, since it is read four times, and so that the joins below can split popular products
    baskets = work_table(links.join(parts, "h_product_pk").select("h_order_pk", "part"), "baskets")
    sizes = work_table(baskets.groupBy("part").agg(F.count("*").alias("baskets")), "basket-counts")
    n_baskets = baskets.agg(F.count_distinct("h_order_pk")).first()[0]

    a, b = (baskets.withColumnRenamed("part", name) for name in ("part_a", "part_b"))
    pairs = a.join(b, "h_order_pk").where("part_a < part_b").groupBy("part_a", "part_b").agg(F.count("*").alias("baskets_both"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.toDF(f"part_{side}", f"baskets_{side}"), f"part_{side}")
    lift = F.col("baskets_both").cast("double") * n_baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("part_a", "part_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))
