"""Summary statistics of a numeric table, for the figures that accompany a text analysis. NaN is treated as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.numeric import nan_to_null
from lexiloom.operators.ranking import with_row_number
from lexiloom.operators.statistics import group_means, mean_and_sd
from lexiloom.sources.inputs import read_input


def mean_by_gear(
    spark: SparkSession, data_dir: str, *, measures: Sequence[str] = ("hp", "disp")
) -> DataFrame:
    """Average horsepower and displacement per gear count, ranked by the first measure, highest first."""
    cars = read_input(spark, data_dir, "car_specs", "gear", *measures).withColumn(
        "gear", nan_to_null("gear")
    )
    means = group_means(cars, "gear", measures).withColumnRenamed("n", "cars")
    ranked = with_row_number(
        means,
        "rank",
        [F.desc_nulls_last(f"avg_{measures[0]}"), F.asc_nulls_last("gear")],
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def mean_sd(spark: SparkSession, data_dir: str, *, measure: str = "hp") -> DataFrame:
    """Compute the mean and sample standard deviation of a numeric column."""
    return mean_and_sd(read_input(spark, data_dir, "car_specs", measure), measure)
