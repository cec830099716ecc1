"""Report jobs over the stored history: analyses, training runs and labelled points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.operators import model, reports
from inundata.sources.tables import read_table

POINT_FEATURES = ["elevation", "distance_to_river", "slope", "curvature", "lon", "lat"]


def labelled_points(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed points, each point_id once (repeats are exact copies)."""
    df = read_table(spark, root, "labelled_points",
                    ["point_id", *POINT_FEATURES, "is_flooded"])
    return df.dropDuplicates(["point_id"])


def risk_by_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Stored POI analyses counted by rain category and high risk."""
    return reports.risk_by_rainfall(read_table(spark, root, "risk_assessments", ["rain", "status"]))


def poi_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean probability and alert count per POI name and position."""
    cols = ["name", "lon", "lat", "probability", "status"]
    return reports.poi_risk_summary(read_table(spark, root, "risk_assessments", cols))


def latest_run_confusion(spark: SparkSession, root: str) -> DataFrame:
    """The newest usable training run's confusion matrix, four rows."""
    runs = read_table(spark, root, "model_runs", ["run_id", "trained_at", "metrics_json"])
    return reports.latest_run_confusion(runs)


def latest_model_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest training run that saved a model."""
    runs = read_table(spark, root, "model_runs", ["run_id", "trained_at", "model_path", "threshold"])
    return reports.latest_model_version(runs)


def features_long(spark: SparkSession, root: str) -> DataFrame:
    """Elevation and river distance of labelled points in long form."""
    pts = labelled_points(spark, root).select("point_id", "is_flooded", "elevation", "distance_to_river")
    return reports.features_long(pts)


def feature_density(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of elevation and river distance per flood class."""
    pts = labelled_points(spark, root).select("point_id", "is_flooded", "elevation", "distance_to_river")
    return reports.feature_density(reports.features_long(pts))


def compare_model_runs(spark: SparkSession, root: str) -> DataFrame:
    """Which model run ranks the surveyed points best, and with which threshold it would have done best."""
    scores = read_table(spark, root, "point_scores").dropDuplicates(["run_id", "point_id"])
    scores = scores.filter(F.col("probability").isNotNull() & ~F.isnan("probability"))
    labels = labelled_points(spark, root).select("point_id", "is_flooded")
    return model.compare_runs(scores.join(labels, "point_id"), read_table(spark, root, "model_runs", ["run_id", "threshold"]))
