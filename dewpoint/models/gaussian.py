"""Models that need only the first two moments of each type's temperature and humidity."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from dewpoint.operators.enrich import with_type_name
from dewpoint.operators.lookup import lookup
from dewpoint.schemas import MEASURES
from dewpoint.sources.scratch import checkpoint_and_count

# The 99.9th percentile of the squared Mahalanobis distance under a bivariate normal.
ANOMALY_THRESHOLD = 13.8

MODELS_PER_PAGE = 1024
_MIN_DETERMINANT = 1e-9


def compute_moments(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the count, means, population variances and covariance for each group."""
    return readings.groupBy(*keys).agg(
        count("*").alias("readings"),
        *(avg(name).alias(f"mean_{name}") for name in MEASURES),
        # Force zero variance for constant values, regardless of floating-point error.
        *(
            when(F.min(name) < F.max(name), var_pop(name))
            .otherwise(0.0)
            .alias(f"var_{name}")
            for name in MEASURES
        ),
        covar_pop(*MEASURES).alias("covariance"),
    )


def fit_humidity_regressions(named_readings: DataFrame) -> DataFrame:
    """Fit a least squares line of humidity on temperature per type name; null where undefined."""
    covariance = when(col("var_humidity") > 0, col("covariance")).otherwise(0.0)
    slope = try_divide(covariance, "var_temperature")
    return compute_moments(named_readings, "type_name").select(
        "type_name",
        "readings",
        slope.alias("slope"),
        (col("mean_humidity") - slope * col("mean_temperature")).alias("intercept"),
        (slope * try_divide(covariance, "var_humidity")).alias("r_squared"),
    )


def fit_gaussian_models(named_readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Return the moments of each name with enough readings and an invertible covariance matrix."""
    return compute_moments(named_readings, "type_name").filter(
        (col("readings") >= min_readings)
        & (_covariance_determinant() > _MIN_DETERMINANT)
    )


def anomalies(
    named_readings: DataFrame, models: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return batch or streaming readings whose squared Mahalanobis distance exceeds `threshold`."""
    temperature_delta, humidity_delta = (
        col(name) - col(f"mean_{name}") for name in MEASURES
    )
    score = (
        col("var_humidity") * temperature_delta * temperature_delta
        - 2 * col("covariance") * temperature_delta * humidity_delta
        + col("var_temperature") * humidity_delta * humidity_delta
    ) / _covariance_determinant()
    scored = lookup(named_readings, models, ["type_name"]).withColumn("score", score)
    return scored.filter(col("score") > threshold).select(
        "reading_id", "type_name", "score"
    )


def suggest_names(
    readings: DataFrame, device_types: DataFrame, min_readings: int = 20
) -> DataFrame:
    """Suggest the maximum-likelihood name for each unmatched type, assuming independent normals.

    The mean log density of a type's readings follows from their moments, so one scan covers both
    fitting and scoring. The fitted models are packed into pages of bounded size, and a type is
    scored against a whole page within a single row.
    """
    is_unmatched = col("type_name").isNull()
    is_valid_model = ~is_unmatched & (least("var_temperature", "var_humidity") > 0)
    moments = compute_moments(
        with_type_name(readings, device_types),
        "type_name",
        when(is_unmatched, col("type_id")).alias("type_id"),
    )
    moments, model_count = checkpoint_and_count(
        moments.filter(col("readings") >= min_readings), is_valid_model
    )

    page_count = max(1, math.ceil(model_count / MODELS_PER_PAGE))
    parameters = [f"{moment}_{name}" for moment in ("mean", "var") for name in MEASURES]
    pages = (
        moments.filter(is_valid_model)
        .groupBy(pmod(F.hash("type_name"), lit(page_count)).alias("page"))
        .agg(collect_list(struct("type_name", *parameters)).alias("models"))
    )
    unmatched_types = moments.filter(is_unmatched).withColumn(
        "page", explode(sequence(lit(0), lit(page_count - 1)))
    )
    losses = transform(
        "models",
        lambda model: struct(
            _mean_negative_log_likelihood(model).alias("misfit"),
            model["type_name"].alias("name"),
        ),
    )
    return (
        lookup(unmatched_types, pages, ["page"], "left", table_rows=model_count)
        .groupBy("type_id", "readings")
        .agg(F.min(array_min(losses)).alias("best"))
        .select(
            "type_id",
            "readings",
            col("best.name").alias("suggested_name"),
            (-col("best.misfit")).alias("score"),
        )
    )


def _mean_negative_log_likelihood(model: Column) -> Column:
    """Compute a group's mean negative log-likelihood under `model` from the row's moments."""

    def compute_term(name: str) -> Column:
        mean_delta = col(f"mean_{name}") - model[f"mean_{name}"]
        variance = model[f"var_{name}"]
        return (
            log(2 * math.pi * variance)
            + (col(f"var_{name}") + mean_delta * mean_delta) / variance
        )

    return sum(map(compute_term, MEASURES)) / 2


def _covariance_determinant() -> Column:
    return col("var_temperature") * col("var_humidity") - col("covariance") ** 2
