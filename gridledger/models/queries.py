"""Entry points that run the models on a data folder and log their evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gridledger.domain import REPORT_YEAR
from gridledger.models import authority, forecast, gross, seasonal
from gridledger.scratch import materialize
from gridledger.sources.folder import DataFolder

log = logging.getLogger(__name__)


def impute_balancing_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a balancing authority for every generator."""
    imputed_df = materialize(authority.impute_authorities(DataFolder(spark, data_dir)))
    log.info(
        "Held-out authorities: %s",
        authority.evaluate_holdout_accuracy(imputed_df).first().asDict(),
    )
    return imputed_df


def estimate_gross_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gross generation for every measured fact."""
    estimates = materialize(gross.estimate_gross(DataFolder(spark, data_dir)))
    log.info(
        "Held-out gross generation: %s",
        gross.evaluate_holdout_error(estimates).first().asDict(),
    )
    return estimates


def forecast_state_generation(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR + 1
) -> DataFrame:
    """Return one year of forecasts and actuals per state and subcategory."""
    forecasts = materialize(
        forecast.forecast_generation(DataFolder(spark, data_dir), year)
    )
    log.info(
        "Forecast against actuals: %s",
        forecast.evaluate_forecast_error(forecasts).first().asDict(),
    )
    return forecasts


def cluster_seasonal_profiles(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Cluster plants by their seasonal generation profile."""
    return seasonal.cluster_profiles(DataFolder(spark, data_dir), year)
