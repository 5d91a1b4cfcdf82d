"""Multivariate anomaly detection for station readings, using Mahalanobis distance."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, greatest, lit, sqrt

from windrow.models.training import TRAINING_END
from windrow.operators.readings import filter_timestamped, distinct_readings
from windrow.operators.skew import lookup_join
from windrow.schemas import MEASURES, READING_FIELDS
from windrow.sources.tables import read_table

MIN_TRAINING_READINGS = 30

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

# Added to every variance so that a constant measure does not make the covariance singular.
_RIDGE = 1.0
_AXES = range(len(MEASURES))


def fit_profiles(readings: DataFrame) -> DataFrame:
    """Compute each station's measure means and the Cholesky factor of its covariance matrix."""
    lower_triangle = [
        (row, col) for col, row in combinations_with_replacement(_AXES, 2)
    ]
    profiles = (
        readings.groupBy("station_id")
        .agg(
            count("*").alias("readings"),
            *(avg(name).alias(f"mean_{name}") for name in MEASURES),
            *(
                covar_pop(MEASURES[r], MEASURES[c]).alias(_factor_column_name(r, c))
                for r, c in lower_triangle
            ),
        )
        .filter(F.col("readings") >= MIN_TRAINING_READINGS)
    )
    for row, col in lower_triangle:
        dot_product = sum(
            F.col(_factor_column_name(row, k)) * F.col(_factor_column_name(col, k))
            for k in range(col)
        )
        residual = F.col(_factor_column_name(row, col)) - dot_product
        if row == col:
            entry = sqrt(greatest(residual, lit(0.0)) + _RIDGE)
        else:
            entry = residual / F.col(_factor_column_name(col, col))
        profiles = profiles.withColumn(_factor_column_name(row, col), entry)
    return profiles


def score_readings(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the squared Mahalanobis distance of each reading whose station has a profile."""
    whitened = []
    for row, name in enumerate(MEASURES):
        dot_product = sum(
            F.col(_factor_column_name(row, col)) * whitened[col] for col in range(row)
        )
        deviation = F.col(name) - F.col(f"mean_{name}")
        whitened.append(
            (deviation - dot_product) / F.col(_factor_column_name(row, row))
        )
    return (
        lookup_join(readings, profiles, ["station_id"])
        .select(*READING_FIELDS, sum(z * z for z in whitened).alias("score"))
        .withColumn("is_anomaly", F.col("score") > ANOMALY_THRESHOLD)
    )


def _factor_column_name(row: int, col: int) -> str:
    return f"factor_{row}{col}"


def reading_anomaly_scores(
    spark: SparkSession, data_dir: str, training_end: int = TRAINING_END
) -> DataFrame:
    """Fit station profiles on readings before ``training_end``, and score the remaining ones."""
    readings = distinct_readings(
        filter_timestamped(read_table(spark, data_dir, "archive_readings"))
    )
    is_training = F.col("status_timestamp") < training_end
    return score_readings(
        readings.filter(~is_training), fit_profiles(readings.filter(is_training))
    )
