"""Market basket analysis: cross-sell suggestions from product co-occurrence counts.

Products get integer IDs in stock code order. Each regular basket is emitted once per product as an
array of IDs. These partner lists are shuffled by product before they are exploded into pairs,
counted and reduced to the top k. The partition count scales with the number of pairs, so task size
stays constant as the data grows.

Hot products (at most a few hundred of the most ordered) would attract many lists, so none are
emitted for them. Pairs of two hot products are few enough to aggregate map-side. A pair of a hot
product and any other product is counted from the latter's lists and reused in both directions.

A huge basket would produce a quadratic number of pairs, so it is encoded as one bit in a
per-product bitmask instead. The number of bits two masks share is the number of huge baskets that
contain both products. Products with equal masks tie on that count, so only the first few per mask
can be suggested through huge baskets alone. All counts are exact.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_skewed_lookup, broadcast_if_small
from tillroll.operators.ordering import rank_all, top_k
from tillroll.workspace import pin

HUGE_BASKET_PRODUCTS = 1000
PAIRS_PER_TASK = 3_000_000

_MASK_BITS = 63
_SPLITS_PER_CORE = 8
# A shuffled row with a pair and its count takes 36 bytes, and a list entry takes 4.
_ENTRIES_PER_ROW = 9
# The aggregation state for hot products stays small, so one task can process several partitions.
_TASKS_PER_HOT_PRODUCT_TASK = 4


def cross_sell_suggestions(valid_sales: DataFrame, k: int = 10) -> DataFrame:
    """Return each product's top ``k`` partners with confidence and lift, breaking ties by code."""
    lines, sizes = _get_lines_and_basket_sizes(valid_sales)
    huge_baskets = sizes.filter(F.col("count") > HUGE_BASKET_PRODUCTS)
    huge_baskets = top_k(huge_baskets, [F.desc("count"), "invoice"], _MASK_BITS)
    basket_bits = pin(
        huge_baskets.select("invoice", F.expr("shiftleft(1L, place - 1)").alias("bit"))
    )
    lines, sizes = (
        df.join(F.broadcast(basket_bits), "invoice", "left") for df in (lines, sizes)
    )
    products = lines.groupBy("stock_code").agg(
        F.zeroifnull(F.bit_or("bit")).alias("mask")
    )
    products = pin(
        rank_all(products, ["stock_code"]).withColumnRenamed("place", "product")
    )

    is_regular = F.col("bit").isNull()
    num_pairs_expr = F.zeroifnull(F.sum(F.when(is_regular, F.expr("count * count"))))
    basket_count, huge_count, num_pairs = sizes.agg(
        F.count("*"), F.count("bit"), num_pairs_expr
    ).first()
    num_cores = valid_sales.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(num_pairs / PAIRS_PER_TASK))

    baskets = _build_regular_baskets(
        lines.filter(is_regular).drop("bit"), products, num_partitions
    )
    products = pin(_with_product_counts(products, baskets))
    item_count = products.agg(F.sum("product_count")).first()[0] or 1
    num_hot_partitions = max(num_cores, num_partitions // _TASKS_PER_HOT_PRODUCT_TASK)
    hot_ids = _staples(products, num_pairs / item_count, num_hot_partitions)

    partner_lists = _regular_partner_lists(baskets, hot_ids)
    partner_lists = partner_lists.unionByName(
        _hot_product_partner_lists(baskets.coalesce(num_hot_partitions), hot_ids)
    )
    if huge_count:
        partner_lists = partner_lists.unionByName(
            _orient_hot_product_pairs(_huge_basket_partner_lists(products, k), hot_ids)
        )
    partner_lists = _salt_skewed_products(
        partner_lists,
        products,
        item_count,
        min(num_partitions, _SPLITS_PER_CORE * num_cores),
    )
    pairs = _add_reverse_pairs(_count_pairs(partner_lists, num_partitions), hot_ids)
    if huge_count:
        pairs = _add_huge_basket_counts(pairs, products)

    confidence = F.col("pair_count") / F.col("product_count")
    return _with_codes_and_counts(
        pin(_first_partners(pairs, "product", k)), products
    ).select(
        "stock_code",
        "partner_code",
        "place",
        "pair_count",
        "product_count",
        "partner_count",
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("partner_count")).alias("lift"),
    )


def _get_lines_and_basket_sizes(valid_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (``invoice``, ``stock_code``) rows and their ``count`` per invoice.

    Only invoices large enough to be mistaken for a huge basket or to fill a task are deduplicated
    here. The rest are deduplicated when they are grouped into baskets, which saves a shuffle.
    """
    lines = pin(valid_sales.select("invoice", "stock_code").dropna())
    sizes = pin(lines.groupBy("invoice").count())
    is_large = F.col("count") > HUGE_BASKET_PRODUCTS
    if sizes.filter(is_large).isEmpty():
        return lines, sizes
    large_invoices = broadcast_if_small(pin(sizes.filter(is_large).select("invoice")))
    deduped_lines = pin(lines.join(large_invoices, "invoice", "left_semi").distinct())
    return (
        lines.join(large_invoices, "invoice", "left_anti").unionByName(deduped_lines),
        sizes.filter(~is_large).unionByName(deduped_lines.groupBy("invoice").count()),
    )


def _build_regular_baskets(
    lines: DataFrame, products: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one row per invoice, with its distinct product IDs as ``partners``."""
    product_ids = products.select("stock_code", "product")
    lines = join_skewed_lookup(lines, product_ids, "stock_code", spread_by="invoice")
    baskets = (
        lines.select("invoice", "product")
        .repartition(num_partitions, "invoice")
        .groupBy("invoice")
    )
    baskets = baskets.agg(F.sort_array(F.collect_set("product")).alias("partners"))
    return pin(baskets.select("partners"))


def _with_product_counts(products: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``product_count``, the number of regular and huge baskets that contain the product."""
    regular_counts = (
        baskets.select(F.explode("partners").alias("product"))
        .groupBy("product")
        .count()
    )
    total = (F.zeroifnull("count") + F.bit_count("mask")).alias("product_count")
    return products.join(regular_counts, "product", "left").select(
        *products.columns, total
    )


def _staples(
    products: DataFrame, avg_list_length: float, num_partitions: int
) -> list[int]:
    """Return the IDs of hot products, whose lists would take more bytes than their partial counts.

    Each hot product adds at most one row per partition for every higher-ranked hot product. Their
    number is capped so that a task's partial counts stay far below ``PAIRS_PER_TASK`` rows,
    regardless of the number of baskets.
    """
    max_hot_products = math.isqrt(PAIRS_PER_TASK // _ENTRIES_PER_ROW)
    candidates = (
        products.orderBy(F.desc("product_count"), "product")
        .limit(max_hot_products)
        .collect()
    )
    return [
        row.product
        for rank, row in enumerate(candidates)
        if row.product_count * avg_list_length
        > rank * num_partitions * _ENTRIES_PER_ROW
    ]


def _regular_partner_lists(baskets: DataFrame, hot_ids: list[int]) -> DataFrame:
    """Emit each basket as the ``partners`` of its non-hot products, with a ``count`` of 1."""
    partner_lists = baskets.filter(F.size("partners") > 1).select(
        F.explode("partners").alias("product"), "partners", F.lit(1).alias("count")
    )
    return partner_lists.filter(~F.col("product").isin(hot_ids))


def _hot_product_partner_lists(baskets: DataFrame, hot_ids: list[int]) -> DataFrame:
    """Count the baskets for each pair of hot products, with the lower ID as ``product``."""
    hot_items = baskets.select(
        F.filter("partners", lambda product: product.isin(hot_ids)).alias("held")
    )
    pairs = hot_items.withColumn("product", F.explode("held")).withColumn(
        "partner", F.explode("held")
    )
    counts = pairs.filter("product < partner").groupBy("product", "partner").count()
    return counts.select("product", F.array("partner").alias("partners"), "count")


def _huge_basket_partner_lists(products: DataFrame, k: int) -> DataFrame:
    """Return each product's top ``partners`` from huge baskets alone, with a ``count`` of 0."""
    masks = products.filter("mask != 0").select("product", "mask")
    # Keep k + 1 because a product may appear among its own candidates.
    candidates = masks.toDF("partner", "partner_mask").withColumn(
        "pair_count", F.lit(0)
    )
    top_candidates = _first_partners(candidates, "partner_mask", k + 1)
    single_bits = F.lit([2**bit for bit in range(_MASK_BITS)])

    def explode_mask(df: DataFrame, mask_col: str) -> DataFrame:
        set_bits = F.filter(
            single_bits, lambda bit: bit.bitwiseAND(F.col(mask_col)) != 0
        )
        return df.withColumn("bit", F.explode(set_bits))

    matches = explode_mask(masks.select("mask").distinct(), "mask").join(
        explode_mask(top_candidates, "partner_mask"), "bit"
    )
    pair_counts = matches.groupBy("mask", "partner").agg(
        F.count("*").alias("pair_count")
    )
    partner_lists = _first_partners(pair_counts, "mask", k + 1).groupBy("mask")
    partner_lists = partner_lists.agg(F.collect_list("partner").alias("partners"))
    return join_skewed_lookup(masks, partner_lists, "mask", spread_by="product").select(
        "product", "partners", F.lit(0).alias("count")
    )


def _orient_hot_product_pairs(
    partner_lists: DataFrame, hot_ids: list[int]
) -> DataFrame:
    """Orient pairs to match those from regular baskets, so both land in the same partition."""
    product = F.col("product")
    partner = F.col("partner")
    should_swap = product.isin(hot_ids) & (~partner.isin(hot_ids) | (partner < product))
    return partner_lists.withColumn("partner", F.explode("partners")).select(
        F.when(should_swap, partner).otherwise(product).alias("product"),
        F.array(F.when(should_swap, product).otherwise(partner)).alias("partners"),
        "count",
    )


def _salt_skewed_products(
    partner_lists: DataFrame, products: DataFrame, item_count: int, num_splits: int
) -> DataFrame:
    """Split each product's lists into salt buckets (``part``) in proportion to its share of items.

    The salt is a hash of the partner, so a pair always lands in the same bucket. Fewer than
    ``num_splits`` products get more than one bucket.
    """
    num_buckets = F.ceil(F.col("product_count") * num_splits / item_count).alias(
        "parts"
    )
    skewed_products = F.broadcast(
        products.select("product", num_buckets).filter("parts > 1")
    )

    def compute_salt(partner: Column) -> Column:
        return F.pmod(F.xxhash64(partner), F.col("parts"))

    is_unsalted = F.col("parts").isNull()
    salts = F.array_distinct(F.transform("partners", compute_salt))
    bucket_partners = F.filter(
        "partners", lambda partner: compute_salt(partner) == F.col("part")
    )
    return (
        partner_lists.join(skewed_products, "product", "left")
        .withColumn("part", F.explode(F.when(is_unsalted, F.lit([0])).otherwise(salts)))
        .withColumn(
            "partners",
            F.when(is_unsalted, F.col("partners")).otherwise(bucket_partners),
        )
    )


def _count_pairs(partner_lists: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the lists by product and salt, then sum ``pair_count`` within each partition."""
    pairs = partner_lists.repartition(num_partitions, "product", "part").select(
        "product", "part", F.explode("partners").alias("partner"), "count"
    )
    pairs = pairs.filter("product != partner").groupBy("product", "part", "partner")
    return pairs.agg(F.sum("count").alias("pair_count")).drop("part")


def _add_reverse_pairs(pairs: DataFrame, hot_ids: list[int]) -> DataFrame:
    """Add the reverse of each pair whose partner is a hot product."""
    product = F.col("product")
    partner = F.col("partner")
    should_swap = F.col("turned")
    swap_flags = F.when(partner.isin(hot_ids), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return pairs.withColumn("turned", F.explode(swap_flags)).select(
        F.when(should_swap, partner).otherwise(product).alias("product"),
        F.when(should_swap, product).otherwise(partner).alias("partner"),
        "pair_count",
    )


def _add_huge_basket_counts(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Increment each ``pair_count`` by the number of huge baskets that contain both products."""
    masks = products.filter("mask != 0").select("product", "mask")
    partner_masks = masks.toDF("partner", "partner_mask")
    pairs = join_skewed_lookup(pairs, masks, "product", spread_by="partner")
    pairs = join_skewed_lookup(pairs, partner_masks, "partner", spread_by="product")
    overlap = F.expr("zeroifnull(bit_count(mask & partner_mask))")
    return pairs.select(
        "product", "partner", (F.col("pair_count") + overlap).alias("pair_count")
    )


def _first_partners(pairs: DataFrame, owner: str, k: int) -> DataFrame:
    """Return the top ``k`` partners by ``pair_count`` for each value of the ``owner`` column.

    Spark applies the per-group limit within each partition before the shuffle.
    """
    window = Window.partitionBy(owner).orderBy(F.desc("pair_count"), "partner")
    return pairs.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def _with_codes_and_counts(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Add the stock code and basket count for both products in each pair."""
    products = products.select("product", "stock_code", "product_count")
    partners = products.toDF("partner", "partner_code", "partner_count")
    pairs = join_skewed_lookup(pairs, products, "product", spread_by="partner")
    return join_skewed_lookup(pairs, partners, "partner", spread_by="product")
