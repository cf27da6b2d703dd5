"""Recommend products that are often bought together with a customer's past purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tidewheel.jobs.orders.events import filter_new_orders
from tidewheel.operators.cooccurrence import top_cooccurring_items
from tidewheel.operators.joins import join_lookup
from tidewheel.operators.latest import top_n
from tidewheel.replay import load
from tidewheel.session import materialize


def recommend_offers(
    orders: DataFrame, max_offers: int = 3, max_neighbours: int = 20
) -> DataFrame:
    """Return each customer's top `max_offers` unpurchased products, ranked by co-occurrence.

    A product's neighbours are the products with which it shares the most buyers. A candidate's
    score is that buyer count, summed over the customer's purchases that have it as a neighbour.
    """
    purchases = materialize(
        filter_new_orders(orders)
        .filter("quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL")
        .selectExpr("customer_id AS basket", "product_id AS item")
        .distinct()
    )
    candidates = (
        join_lookup(
            purchases, top_cooccurring_items(purchases, max_neighbours), ["item"]
        )
        .groupBy("basket", col("companion").alias("item"))
        .agg(F.sum("together").alias("score"))
        .join(purchases, ["basket", "item"], "left_anti")
    )
    top_offers = top_n(
        candidates, ["basket"], [desc("score"), "item"], max_offers, "offer_rank"
    )
    return top_offers.selectExpr(
        "basket AS customer_id", "offer_rank", "item AS product_id", "score"
    )


def next_best_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three offers for every customer in a dataset."""
    return recommend_offers(load(spark, data_dir, "raw_orders"))
