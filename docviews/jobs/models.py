"""Model-based imputation of missing genres and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docviews.catalog import models
from docviews.catalog.folder import DataFolder


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from the title and description of each unlabeled or held-out film."""
    return models.predict_genres(DataFolder(spark, data_dir).tables)


def estimate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating from the type, genres and directors of each unrated or held-out film."""
    return models.predict_ratings(DataFolder(spark, data_dir).tables)
