"""Flood-risk analytics on Spark.

The package turns station telemetry, broker messages, terrain rasters and map
layers into flood-risk decisions, exposure estimates, model runs and reports.
Every operator takes and returns Spark DataFrames; the ``plans`` modules wire
them to stored tables.
"""

from inundata.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
