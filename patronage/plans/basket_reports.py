"""Jobs on what is bought together, recommendations, and customer ids that were mistyped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import baskets as B
from patronage.plans.storage import write_table
from patronage.session import job_dir, run_dir
from patronage.sources import loaders
from patronage.sources.online_orders import purchases_of_both_channels
from patronage.sources.tables import Dataset

log = logging.getLogger(__name__)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share a basket, in the restaurant and online."""
    d = Dataset(spark, data_dir)
    pairs = B.basket_pairs(purchases_of_both_channels(d.purchases, d.online_orders), d.menu)
    return B.products_bought_together(write_table(pairs, run_dir(spark, "basket_pairs", data_dir)))


def _recommended_and_hits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    d = Dataset(spark, data_dir)
    past, later = B.split_by_day(d.purchases, d.menu)
    past = write_table(past, run_dir(spark, "recommendation_past", data_dir))
    recommended = write_table(B.recommend_products(past, d.menu), run_dir(spark, "recommendations", data_dir))
    quality = write_table(B.recommendation_hits(recommended, past, later, d.menu), run_dir(spark, "recommendation_hits", data_dir))
    found = quality.first()
    log.info("%d of %d recommendations were bought later; %.1f expected from random picks", found.hits, found.recommendations, found.random_hits)
    return recommended, quality


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products to each customer, and write how many they then bought beside the table."""
    return _recommended_and_hits(spark, data_dir)[0]


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What recommendations were worth: hits on later purchases, beside those of random picks."""
    return _recommended_and_hits(spark, data_dir)[1]


def unify_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase table with repaired customer ids, and a list of the ids that were changed."""
    raw = Dataset(spark, data_dir).purchases
    write_table(loaders.changed_customer_ids(raw), job_dir(spark, "changed_customer_ids", data_dir))
    return write_table(loaders.with_unified_ids(raw), job_dir(spark, "purchases_unified", data_dir))
