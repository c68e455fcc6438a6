"""New products for each buyer, from what goes into a basket with the things they own.

A product's score for a buyer is its share of all purchases, plus the pull of the buyer's own
products towards it. Every product has a score, and the best are found exactly: one without any
pull can only be among them if it is among the most popular that the buyer doesn't own.

A best seller has both many owners and many partners, so the two are not paired in full. As in the
threshold algorithm (Fagin, Lotem and Naor, 2003), partners are read from the strongest down, and
a buyer is done once those that are left could no longer change their best products.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.money import safe_divide
from tallyhouse.measures.orders import distinct_orders
from tallyhouse.operators.graphs import symmetrise_edges
from tallyhouse.operators.itemsets import Baskets
from tallyhouse.operators.ranking import Ranking, rank_within, top_within
from tallyhouse.operators.sequences import repeat_rows
from tallyhouse.operators.skew import is_small, lookup_join, tiled_join
from tallyhouse.sources.scratch import release, materialise

MIN_SUPPORT = 3
MIN_LIFT = 2
# How much a buyer's own taste weighs against popularity, once it rests on more than a few items.
AFFINITY_WEIGHT = 0.6
PRIOR_PURCHASES = 2
# Pulls are whole parts of this, so that they add up to the same score in any order.
_AFFINITY_SCALE = 10**9
# More than rounding can move a score. Bounds are widened by it.
_ROUNDING_TOLERANCE = 1e-12

# Lists of products travel in pages. A buyer reads one of each, and several times as many in each
# further pass. No result depends on these numbers.
PAGE_ROWS = 16
PAGE_GROWTH = 8
CANDIDATES_PER_TASK = 1_000_000
OFFERS_PER_SLICE = 50_000


def recommend(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    limit: int,
    min_support: int = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """The ``limit`` best products that each buyer had not bought by the cutoff, but others had.

    A product pulls towards every partner that shares ``min_support`` orders with it and is more
    than ``min_lift`` times as common in its company as in general.
    """
    purchases = materialise(
        _purchases(customers, orders, items, products, cutoff), "purchases"
    )
    baskets = Baskets(purchases, "order_id", "product_id")
    charts = _rank_by_popularity(baskets)
    owned = materialise(
        purchases.select("customer_id", "product_id").distinct(), "owned"
    )
    buyers = owned.groupBy("customer_id").agg(F.count("*").alias("owns"))

    associations = _associations(baskets, charts, min_support, min_lift)
    owners = materialise(
        lookup_join(owned.toDF("customer_id", "node"), buyers, "customer_id"), "owners"
    )
    partner_pages = _paginate(associations, "node")
    chart_pages = _paginate(charts.withColumn("pull", lit(0).cast("long")))
    release(purchases, owned)
    cores = owners.sparkSession.sparkContext.defaultParallelism
    tasks = max(owners.count() * PAGE_ROWS // CANDIDATES_PER_TASK, cores)

    settled, pages = [], 1
    while not settled or not owners.isEmpty():
        depth = pages * PAGE_ROWS
        read = partner_pages.filter(col("page") <= pages)
        unread = materialise(
            associations.filter(col("place") > depth), "unread-partners"
        )
        strongest = unread.filter(col("place") == depth + 1).select("node", "pull")
        unfinished = materialise(
            lookup_join(owners, strongest, "node").drop("owns"), "unfinished-lists"
        )
        offers = _generate_candidates(owners, read, chart_pages, limit + depth)
        shortlist = _shortlist(
            _sum_affinities(offers, depth, tasks), unfinished, limit, limit + depth
        )
        best = materialise(
            _rescore(shortlist, unfinished, unread, limit, tasks), "best-offers"
        )
        settled.append(best.filter("is_sure"))
        unsure = materialise(
            best.filter("NOT is_sure AND position = 1").select("customer_id"), "unsure"
        )
        remaining = materialise(
            lookup_join(owners, unsure, "customer_id", "left_semi"), "owners"
        )
        release(unread, unfinished, shortlist, unsure, owners)
        owners, pages = remaining, pages * PAGE_GROWTH
    release(owners, associations, partner_pages, chart_pages)
    return reduce(DataFrame.union, settled).select(
        "customer_id", "position", "product_id", "score"
    )


def _purchases(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
) -> DataFrame:
    past = orders.filter(col("order_date") <= cutoff).select("order_id", "customer_id")
    attributed = distinct_orders(
        lookup_join(past, customers, "customer_id", "left_semi")
    )
    listed = lookup_join(
        items.select("order_id", "product_id"), products, "product_id", "left_semi"
    )
    return lookup_join(listed, attributed, "order_id", keys_from=items)


def _rank_by_popularity(baskets: Baskets) -> DataFrame:
    """Each product's ``place`` by ``popularity``, its share of all products in all baskets."""
    ranking = Ranking(baskets.item_counts(), desc("baskets"), "item", weight="baskets")
    return ranking.select(
        col("item").alias("product_id"),
        ranking.position.alias("place"),
        safe_divide("baskets", lit(ranking.total)).alias("popularity"),
    )


def _associations(
    baskets: Baskets, charts: DataFrame, min_support: int, min_lift: float
) -> DataFrame:
    """Each product, as ``node``, with each partner and its ``pull``: its share of the company.

    ``place`` numbers the partners of a product from the strongest down.
    """
    links = materialise(symmetrise_edges(baskets.pair_counts(min_support)), "links")
    totals = links.groupBy("node").agg(F.sum("baskets").alias("all_baskets"))
    rated = lookup_join(
        lookup_join(links, totals, "node"),
        charts.withColumnRenamed("product_id", "neighbour"),
        "neighbour",
        keys_from=links,
    )
    share = safe_divide("baskets", "all_baskets")
    real = rated.filter(share > col("popularity") * min_lift)
    pull = F.round(share * _AFFINITY_SCALE).cast("long").alias("pull")
    partner = col("neighbour").alias("product_id")
    partners = materialise(real.select("node", partner, "popularity", pull), "partners")
    ranked = rank_within(partners, ["node"], [desc("pull"), "product_id"])
    placed = ranked.select(*partners.columns, col("position").alias("place"))
    release(links, partners)
    return materialise(placed, "associations")


def _paginate(listed: DataFrame, *owner: str) -> DataFrame:
    """Products by their ``place``, as an array of ``offers`` for each ``page`` from 1."""
    page = ceil(col("place") / PAGE_ROWS).alias("page")
    offers = collect_list(struct("product_id", "pull", "popularity")).alias("offers")
    return materialise(listed.groupBy(*owner, page).agg(offers), "pages")


def _generate_candidates(
    owners: DataFrame, partner_pages: DataFrame, chart_pages: DataFrame, wanted: int
) -> DataFrame:
    """Each buyer's pages of ``offers``. A product that they own is an offer without popularity."""
    buyers = owners.select("customer_id", "owns").distinct()
    own = expr(
        "array(struct(node AS product_id, 0L AS pull, double(NULL) AS popularity))"
    )
    sources = (
        tiled_join(owners, partner_pages, ["node"]),
        _popular_candidates(buyers, chart_pages, wanted),
        owners.withColumn("offers", own),
    )
    return reduce(
        DataFrame.union, (rows.select(*buyers.columns, "offers") for rows in sources)
    )


def _popular_candidates(
    buyers: DataFrame, chart_pages: DataFrame, wanted: int
) -> DataFrame:
    """For each buyer, enough of the top of the charts to hold ``wanted`` that they don't own."""
    depths = buyers.withColumn("pages", ceil((col("owns") + wanted) / PAGE_ROWS))
    # The size estimate of counted-out rows is too low, so they must not be the broadcast side.
    method = "broadcast" if is_small(chart_pages) else "shuffle_hash"
    return lookup_join(
        repeat_rows(depths, "pages", "page"), chart_pages.hint(method), "page"
    )


def _sum_affinities(offers: DataFrame, depth: int, tasks: int) -> DataFrame:
    """Each buyer's summed ``pull`` towards each offered product that they don't own.

    Pages are unpacked after the shuffle. Only those of a buyer with very many are unpacked before
    it, and dealt over several tasks in slices of products.
    """
    slices = ceil(col("owns") * depth / OFFERS_PER_SLICE)
    singly = transform("offers", lambda offer: array(offer))
    parcels = when(slices > 1, singly).otherwise(array("offers"))
    return (
        offers.withColumn("offers", explode(parcels))
        .withColumn("slice", pmod(xxhash64(col("offers")[0]["product_id"]), slices))
        .repartition(tasks, "customer_id", "slice")
        .select("customer_id", "slice", "owns", inline("offers"))
        .groupBy("customer_id", "slice", "owns", "product_id")
        .agg(
            F.sum("pull").alias("pull"),
            F.max("popularity").alias("popularity"),
            bool_or(isnull("popularity")).alias("is_owned"),
        )
        .filter("NOT is_owned")
        .drop("slice", "is_owned")
    )


def _affinity_score(pull: str) -> Column:
    return (
        safe_divide(col(pull) / _AFFINITY_SCALE, col("owns") + PRIOR_PURCHASES)
        * AFFINITY_WEIGHT
    )


def _per_buyer(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("customer_id"))


def _top_candidates(pulled: DataFrame, count: int) -> DataFrame:
    scored = pulled.withColumn("score", col("popularity") + _affinity_score("pull"))
    return top_within(scored, ["customer_id"], [desc("score"), "product_id"], count)


def _shortlist(
    pulled: DataFrame, unfinished: DataFrame, limit: int, length: int
) -> DataFrame:
    """Of each buyer's ``length`` best products so far, those that can end among the first ones.

    No product beyond those can score more than the ``ceiling``, which is null if there is no such
    product or if nothing is unread. ``unfinished`` has the strongest unread pull of each list.
    """
    doubts = unfinished.groupBy("customer_id").agg(F.sum("pull").alias("unread_pull"))
    doubt = _affinity_score("unread_pull") + _ROUNDING_TOLERANCE

    def score_at(position: int) -> Column:
        return _per_buyer(F.max(when(col("position") == position, col("score"))))

    contenders = (
        _top_candidates(pulled, length)
        .join(doubts, "customer_id", "left")
        .withColumns({"bar": score_at(limit), "ceiling": score_at(length) + doubt})
        .filter((col("position") <= limit) | (col("score") + doubt >= col("bar")))
    )
    return materialise(contenders.select(*pulled.columns, "ceiling"), "shortlist")


def _rescore(
    shortlist: DataFrame,
    unfinished: DataFrame,
    unread: DataFrame,
    limit: int,
    tasks: int,
) -> DataFrame:
    """The best of the shortlist by their whole scores; ``is_sure`` if no other can beat them."""
    pair = ["customer_id", "product_id"]
    asked = tiled_join(shortlist.select(pair), unfinished.drop("pull"), ["customer_id"])
    found = lookup_join(
        asked, unread.select("node", "product_id", "pull"), ["node", "product_id"]
    )
    pull = F.sum("pull").alias("pull")
    pulled = (
        shortlist.unionByName(found.groupBy(pair).agg(pull), allowMissingColumns=True)
        .repartition(tasks, "customer_id")
        .groupBy(pair)
        .agg(
            pull,
            *(F.max(name).alias(name) for name in ("owns", "popularity", "ceiling")),
        )
    )
    is_sure = isnull("ceiling") | (_per_buyer(F.min("score")) > col("ceiling"))
    return _top_candidates(pulled, limit).select(
        *pair, "position", "score", is_sure.alias("is_sure")
    )
