"""Transaction profiling jobs: column statistics, histograms and density curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtrail.operators import calendar, density, histogram, profile, sketches
from cardtrail.plans.settings import AMOUNT, FEATURES, SEED, read_transactions

# Amounts are long-tailed, so values above this cap go into the last bin.
AMOUNT_CAP = 500


def describe_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and exact statistics for every string, boolean and numeric column."""
    return profile.describe(read_transactions(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for the numeric columns without reading the long string columns."""
    return profile.profile_numeric(read_transactions(spark, data_dir))


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for the string and boolean columns in a single scan."""
    return profile.profile_categorical(read_transactions(spark, data_dir))


def approx_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns in a single scan, with approximate quartiles and distinct counts."""
    exact_cols = (
        "column_name",
        "value_count",
        "missing_count",
        "mean",
        "min_value",
        "max_value",
    )
    return sketches.sketch_numeric(read_transactions(spark, data_dir)).select(
        *exact_cols, "distinct_count", "q25", "q50", "q75"
    )


def approx_profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string and boolean columns in a single scan, with approximate distinct counts and modes."""
    columns = (
        "column_name",
        "value_count",
        "missing_count",
        "distinct_count",
        "top_value",
        "top_count",
    )
    return sketches.sketch_categorical(read_transactions(spark, data_dir)).select(
        *columns
    )


def preview_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return a random sample of ten transactions along with the first ten."""
    return profile.preview(read_transactions(spark, data_dir), seed=seed)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions in 30 equal-width amount bins."""
    return histogram.histogram(read_transactions(spark, data_dir), AMOUNT).drop(
        "total_amount", "overflow"
    )


def capped_histogram_totals(
    spark: SparkSession, data_dir: str, cap: float = AMOUNT_CAP
) -> DataFrame:
    """Compute the count and uncapped total amount per bin, assigning amounts above ``cap`` to the last bin."""
    return histogram.histogram(read_transactions(spark, data_dir), AMOUNT, cap=cap)


def histograms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's histogram for fraudulent and legitimate transactions, using shared bins."""
    return histogram.histograms_by_label(read_transactions(spark, data_dir), FEATURES)


def density_curve(
    spark: SparkSession, data_dir: str, cap: float = AMOUNT_CAP
) -> DataFrame:
    """Compute the kernel density estimate (KDE) that accompanies the histogram of capped amounts."""
    return density.density_curve(
        read_transactions(spark, data_dir), AMOUNT, cap
    ).withColumnRenamed("x", "amount")


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned density estimates of the long-tailed features for fraudulent and legitimate transactions."""
    return density.density_curves_by_label(
        read_transactions(spark, data_dir), [AMOUNT, "current_balance", "distance_km"]
    )


def fraud_rate_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction volume and fraud rate by year, month, day of month and weekday."""
    return calendar.calendar_trends(read_transactions(spark, data_dir))
