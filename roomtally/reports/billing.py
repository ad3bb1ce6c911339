"""Billing reports on partner charges, whose amounts are often null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.arithmetic import safe_add, safe_divide, safe_subtract
from roomtally.functions.times import to_utc_date
from roomtally.operators.lookups import columns_as_arrays
from roomtally.operators.reshape import unpivot
from roomtally.plans.staging import stg_ad_impressions
from roomtally.sources.inputs import read_table


def safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each charge's gross amount, net media cost and cost per billed impression."""
    gross = safe_add("media_cost_usd", "service_fee_usd", "tax_usd")
    net = safe_subtract("media_cost_usd", "credit_usd")
    return read_table(spark, data_dir, "partner_charges").select(
        "charge_id",
        gross.cast("decimal(14,2)").alias("gross_usd"),
        net.cast("decimal(14,2)").alias("net_media_usd"),
        safe_divide("media_cost_usd", "billed_impressions").alias(
            "cost_per_impression"
        ),
    )


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed net media cost against impression bids per partner and month.

    A side with no rows has a null total. Charges with a null partner or date form their own groups.
    """
    bids = stg_ad_impressions(spark, data_dir).select(
        "partner_id", to_utc_date("event_timestamp").alias("day"), "bid_amount_usd"
    )
    charges = read_table(spark, data_dir, "partner_charges").select(
        "partner_id",
        F.col("charge_date").alias("day"),
        safe_subtract("media_cost_usd", "credit_usd").alias("net_media_usd"),
    )
    monthly = (
        bids.unionByName(charges, allowMissingColumns=True)
        .groupBy("partner_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.expr("sum(bid_amount_usd) AS spend"),
            F.expr("CAST(sum(net_media_usd) AS DECIMAL(20, 2)) AS billed"),
        )
    )
    difference = safe_subtract("billed", "spend").cast("decimal(22,4)")
    return monthly.withColumns(
        {"difference": difference, "ratio": safe_divide("billed", "spend")}
    )


def unpivot_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each charge's measures into rows of name and string value, including nulls."""
    charges = read_table(spark, data_dir, "partner_charges")
    return unpivot(charges, keep=["charge_id", "partner_id"], remove=["charge_date"])


def results_as_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner IDs, charge counts and tax totals as one row of parallel arrays for charts."""
    partner_totals = (
        read_table(spark, data_dir, "partner_charges")
        .groupBy(F.col("partner_id").alias("partner_ids"))
        .agg(
            F.expr("count(*) AS charge_counts"),
            F.expr("CAST(sum(tax_usd) AS DECIMAL(20, 2)) AS tax_totals"),
        )
    )
    return columns_as_arrays(
        partner_totals, order=[F.isnull("partner_ids"), "partner_ids"]
    )
