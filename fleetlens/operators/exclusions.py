"""Deployments left out of compliance counts.

An update deployment (type 1 or 5) can be left out for a time or state
reason: it starts after the evaluation instant (2), its deadline lies after
it (4), it has no deadline (8) or it is disabled (16). Independently, any
deployment that contains an update of an excluded product is left out
(reason 1, with the offending update): one such update excludes the whole
deployment. These tables are as small as the deployment list.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import in_names
from fleetlens.policy import (
    ANTIMALWARE_PRODUCTS,
    NOTHING_EXCLUDED,
    REASON_DISABLED,
    REASON_FUTURE_DEADLINE,
    REASON_FUTURE_START,
    REASON_NO_DEADLINE,
    REASON_PRODUCT,
    UPDATE_DEPLOYMENT_TYPES,
    Policy,
)


def update_deployments(deployments: DataFrame) -> DataFrame:
    """Deployments that deliver software updates (single update or group)."""
    return deployments.where(F.col("deployment_type").isin(*UPDATE_DEPLOYMENT_TYPES))


def exclusion_reasons(deployments: DataFrame, as_of: datetime) -> DataFrame:
    """One row per (update deployment, reason that holds at ``as_of``)."""
    t = F.lit(as_of).cast("timestamp_ntz")
    reasons = F.array(
        F.when(F.col("start_time") > t, F.lit(REASON_FUTURE_START)),
        F.when(F.col("deadline") > t, F.lit(REASON_FUTURE_DEADLINE)),
        F.when(F.col("deadline").isNull(), F.lit(REASON_NO_DEADLINE)),
        F.when(~F.coalesce(F.col("is_enabled"), F.lit(False)), F.lit(REASON_DISABLED)),
    )
    return update_deployments(deployments).select(
        "deployment_id", F.explode(F.array_compact(reasons)).alias("reason")
    )


def excluded_product_updates(update_categories: DataFrame, products: Iterable[str]) -> DataFrame:
    """Distinct ``update_id`` of updates with a category naming an excluded product."""
    return (
        update_categories.where(in_names(F.col("category_name"), products))
        .select("update_id")
        .distinct()
    )


def product_exclusions(
    deployment_updates: DataFrame, update_categories: DataFrame, products: Iterable[str]
) -> DataFrame:
    """Distinct (deployment, update) where the update is of an excluded product.

    Any deployment type; the category type does not matter.
    """
    return (
        deployment_updates.join(
            excluded_product_updates(update_categories, products), "update_id", "left_semi"
        )
        .select("deployment_id", "update_id")
        .distinct()
    )


def excluded_deployments(
    deployments: DataFrame,
    deployment_updates: DataFrame,
    update_categories: DataFrame,
    policy: Policy,
) -> DataFrame:
    """(deployment, reason, update) for every deployment left out of counts.

    Reason rows use only the policy's selected reasons and carry a NULL
    update; product rows carry reason 1 and the offending update.
    """
    by_reason = (
        exclusion_reasons(deployments, policy.as_of)
        .where(F.col("reason").isin(*sorted(policy.exclude_reasons)))
        .select("deployment_id", "reason", F.lit(None).cast("bigint").alias("update_id"))
    )
    by_product = product_exclusions(
        deployment_updates, update_categories, policy.exclude_products
    ).select("deployment_id", F.lit(REASON_PRODUCT).alias("reason"), "update_id")
    return by_reason.unionByName(by_product).distinct()


def excluded_deployment_ids(
    deployments: DataFrame,
    deployment_updates: DataFrame,
    update_categories: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Distinct ``deployment_id`` left out of compliance counts."""
    return (
        excluded_deployments(deployments, deployment_updates, update_categories, policy)
        .select("deployment_id")
        .distinct()
    )


def product_choices(update_categories: DataFrame) -> DataFrame:
    """Product names offered for exclusion, plus the no-exclusion sentinel."""
    spark = update_categories.sparkSession
    products = (
        update_categories.where(F.col("category_type") == "Product")
        .select(F.col("category_name").alias("product"))
        .distinct()
    )
    sentinel = spark.createDataFrame([(NOTHING_EXCLUDED,)], "product string")
    return products.unionByName(sentinel).distinct()


def default_excluded_products(
    update_categories: DataFrame, candidates: Sequence[str] = ANTIMALWARE_PRODUCTS
) -> DataFrame:
    """The candidate products present in the catalog, else the sentinel.

    Names are returned as stored. The sentinel comes from a one-row count of
    the hits, so it appears exactly when nothing matched.
    """
    hits = (
        update_categories.where(
            (F.col("category_type") == "Product") & in_names(F.col("category_name"), candidates)
        )
        .select(F.col("category_name").alias("product"))
        .distinct()
    )
    fallback = (
        hits.agg(F.count("*").alias("n"))
        .where(F.col("n") == 0)
        .select(F.lit(NOTHING_EXCLUDED).alias("product"))
    )
    return hits.unionByName(fallback)
