"""Model jobs: coverage, split, scaling, training, scoring, run records and
the stored feature tables they maintain."""

from __future__ import annotations

import datetime
import os
import uuid
import zlib

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from inundata.operators import model, raster, reports, spatial, upsert
from inundata.plans import reporting, terrain
from inundata.session import store_dir, work_dir
from inundata.sources import sinks
from inundata.sources.tables import read_table

RUNS_TABLE = "training_runs"
TRAINING_TABLE = "training_data"
POI_FEATURES_TABLE = "poi_features"
POI_VERSIONS_TABLE = "poi_feature_versions"
GEOGRAPHIC_EPSG, METRIC_EPSG = 4326, 31982


def new_run_prefix() -> str:
    return "run-" + uuid.uuid4().hex[:16]


def now_utc() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0)


def points(spark: SparkSession, root: str) -> DataFrame:
    return reporting.labelled_points(spark, root)


def coverage(df: DataFrame, key: str = "point_id") -> DataFrame:
    """Rows, distinct points, usable values per feature, and rows kept and dropped."""
    rows = df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
    pts = df.dropDuplicates([key])
    complete = F.lit(True)
    for c in model.FEATURES:
        complete = complete & model.usable(c)
    complete = complete & F.col(model.LABEL).isNotNull()
    agg = pts.groupBy().agg(
        F.count(F.lit(1)).alias("points"),
        *[F.count_if(model.usable(c)).alias(c) for c in model.FEATURES],
        F.count_if(complete).alias("kept"),
        F.count_if(complete & (F.col(model.LABEL) == 1)).alias("positives"))
    return rows.crossJoin(agg).select(
        "rows", "points", *model.FEATURES, "kept", (F.col("points") - F.col("kept")).alias("dropped"),
        "positives")


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Usable values per training feature, and points kept and dropped."""
    raw = read_table(spark, root, "labelled_points", ["point_id", *model.FEATURES, model.LABEL])
    return coverage(raw)


def split_points(spark: SparkSession, root: str) -> DataFrame:
    return model.stratified_split(model.usable_points(points(spark, root)))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Train or test for each usable point, class shares kept."""
    return split_points(spark, root).select("point_id", F.col(model.LABEL).cast("int"), "split")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class counts, shares and the positive-class training weight."""
    return model.class_balance(split_points(spark, root))


def standard_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Features centred and scaled with training-split statistics."""
    s = split_points(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    stats = model.scaling_stats(s.filter(F.col("split") == "train"))
    return model.standard_scale(s, stats).select("point_id", "split", *model.FEATURES)


def train(spark: SparkSession, root: str, params: dict | None = None,
          store: str | None = None) -> tuple[PipelineModel, DataFrame, str]:
    """Train on the labelled points; see :func:`train_on`. Rejects a table that lacks a column or holds no rows."""
    raw = read_table(spark, root, "labelled_points", ["point_id", *model.FEATURES, model.LABEL],
                     require_rows=True)
    return train_on(raw, params, store)


def train_on(points: DataFrame, params: dict | None = None,
             store: str | None = None) -> tuple[PipelineModel, DataFrame, str]:
    """Fit on the training split, score the hold-out, save the model, append a run record.

    Returns the model, the one-row evaluation and the model's path, which names
    the input and settings it was trained with.
    """
    spark = points.sparkSession
    split = split_files(points)
    train_rows = split.filter(F.col("split") == "train")
    weight = train_rows.groupBy().agg(model.positive_weight().alias("positive_class_weight"))
    # Without any negative the weight would be 0, and no row would count.
    fitted = model.fit(train_rows, weight.first()["positive_class_weight"] or 1.0, params)
    store = store or store_dir(spark)
    path = os.path.join(store, "models", f"flood-gbt-{_input_mark(points, params)}-{uuid.uuid4().hex[:12]}")
    fitted.save(path)
    test = model.score(fitted, split.filter(F.col("split") == "test"))
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    conf = model.confusion(test, [model.THRESHOLD])
    rep = model.report(conf)
    record = model.run_records(conf, rep, model.params_for_record(params), weight, path,
                               new_run_prefix(), now_utc())
    sinks.append_history(record, os.path.join(store, RUNS_TABLE), "trained_at")
    classes = test.select(model.LABEL).distinct().count()
    area = model.auc(test.filter(F.col("probability").isNotNull())) if classes == 2 else None
    counts = test.groupBy().agg(F.count(F.lit(1)).alias("test_rows"),
                                F.count_if(F.col(model.LABEL) == 1).alias("test_positives"))
    result = counts.crossJoin(conf).select(
        F.col("test_rows").cast("long"), F.col("test_positives").cast("long"),
        "tn", "fp", "fn", "tp", "accuracy", F.lit(area).cast("double").alias("auc"))
    return fitted, result, path


def split_files(points: DataFrame) -> DataFrame:
    """The usable points with their split, read from files.

    Boosting runs several jobs a round over these rows. From files they come in as many tasks as their size asks
    for, and no task has to carry the plan that split them.
    """
    spark = points.sparkSession
    path = work_dir(spark, "split")
    model.stratified_split(model.usable_points(points)).write.parquet(path)
    return spark.read.parquet(path)


def _input_mark(points: DataFrame, params: dict | None) -> str:
    """Stands for the training rows, whatever their order, and the settings."""
    rows, mark = points.distinct().agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*points.columns))).first()
    settings = zlib.crc32(repr(sorted(model.params_for_record(params).items())).encode())
    return f"{rows}-{(mark or 0) & (1 << 64) - 1:016x}-{settings:08x}"


def train_flood_model(spark: SparkSession, root: str) -> DataFrame:
    """Train, evaluate on the hold-out, save the model and record the run."""
    return train(spark, root)[1]


def trained_run(spark: SparkSession, root: str, params: dict | None = None, store: str | None = None) -> Row:
    """The newest stored run of these labelled points and settings; trains a model if there is none."""
    store = store or store_dir(spark)
    runs = os.path.join(store, RUNS_TABLE)
    mark = _input_mark(read_table(spark, root, "labelled_points", ["point_id", *model.FEATURES, model.LABEL]), params)

    def newest() -> Row | None:
        if sinks.table_exists(spark, runs):
            same = spark.read.parquet(runs).filter(F.col("model_path").contains(f"flood-gbt-{mark}-"))
            return reports.latest_model_version(same).first()
        return None

    found = newest()
    if found is None:
        train(spark, root, params, store)
        found = newest()
    return found


def score_with_run(spark: SparkSession, root: str, run: Row) -> DataFrame:
    """Probability and terrain-high flag that a run's model gives every POI, with its run_id."""
    pois = read_table(spark, root, "poi_sites", ["poi_id", "station_id", "name", *model.FEATURES])
    return model.score(PipelineModel.load(run.model_path), pois).select(
        "poi_id", "station_id", "name", "probability", "geo_high", F.lit(run.run_id).alias("run_id"))


def score_pois(spark: SparkSession, root: str, params: dict | None = None, store: str | None = None) -> DataFrame:
    """Model probability and terrain-high flag for every POI."""
    return score_with_run(spark, root, trained_run(spark, root, params, store)).drop("run_id")


EVALUATION = ("rows long, positives long, test_rows long, test_positives long, "
              "tn long, fp long, fn long, tp long, accuracy double, auc double")


def train_on_terrain_table(spark: SparkSession, root: str, params: dict | None = None, store: str | None = None) -> DataFrame:
    """Build the training table from rasters and rivers, then train and evaluate the flood model on it.

    One row; none, and no model, if no grid point has all its features.
    """
    table = build_training_table(spark, root, store)
    counts = table.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(model.LABEL) == 1).alias("positives"))
    if table.isEmpty():
        return spark.createDataFrame([], EVALUATION)
    points = table.select(F.struct("raster_id", "point_index").alias("point_id"), *model.FEATURES, model.LABEL)
    return counts.crossJoin(train_on(points, params, store)[1])


def evaluate_scores(scored: DataFrame, thresholds: list[float]) -> tuple[DataFrame, DataFrame]:
    """(confusion per threshold, classification report per threshold)."""
    conf = model.confusion(scored, thresholds).persist(StorageLevel.MEMORY_AND_DISK)
    return conf, model.report(conf)


def record_runs(spark: SparkSession, root: str, scored: DataFrame, thresholds: list[float],
                model_path: str | None = None, store: str | None = None) -> DataFrame:
    """Append one run record per threshold to the run history and return them."""
    conf, rep = evaluate_scores(scored, thresholds)
    split = split_points(spark, root)
    weight = split.filter(F.col("split") == "train").groupBy() \
        .agg(model.positive_weight().alias("positive_class_weight"))
    records = model.run_records(conf, rep, model.params_for_record(), weight, model_path,
                                new_run_prefix(), now_utc())
    store = store or store_dir(spark)
    target = os.path.join(store, RUNS_TABLE)
    sinks.append_history(records, target, "trained_at")
    return records


def build_training_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Grid training rows written as the new training table; returns the stored rows.

    The coverage counts of the features are written beside it.
    """
    store = store or store_dir(spark)
    target = os.path.join(store, TRAINING_TABLE)
    # Staged first: a run without any complete row must leave the stored table as it was.
    rows = sinks.write_version(terrain.grid_training_rows(spark, root), os.path.join(store, TRAINING_TABLE + "_runs"))
    if rows.isEmpty():
        return rows
    table = sinks.write_version(rows, target)
    sinks.write_version(coverage(table.withColumn("point_id", F.struct("raster_id", "point_index"))),
                        os.path.join(store, TRAINING_TABLE + "_coverage"))
    return table


def metric_terrain(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(slope and curvature per cell, grids) of all elevation rasters on metric grids.

    Geographic rasters are warped to square pixels; metric ones keep their own grid.
    """
    g = terrain.grids(spark, root, "elevation")
    metric = g.filter(F.col("epsg") == METRIC_EPSG)
    own_tiles = terrain.tiles(spark, root).join(metric.select("raster_id"), "raster_id", "left_semi")
    warped = raster.warp_to_metric(terrain.cells(spark, root, "elevation"), g)
    columns = ["raster_id", "row", "col", "value"]
    cells = warped.select(*columns).unionByName(raster.grid_cells(own_tiles, metric).select(*columns))
    targets = raster.warp_grids(g.filter(F.col("epsg") == GEOGRAPHIC_EPSG)).select(
        "raster_id", F.col("tx0").alias("x0"), F.col("ty0").alias("y0"), F.col("s").alias("dx"), F.col("s").alias("dy"),
        F.col("twidth").alias("width"), F.col("theight").alias("height"))
    grids = targets.unionByName(metric.select(*targets.columns))
    return raster.terrain(cells, grids, "dx", "dy"), grids


def compute_poi_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Slope and curvature at each POI on the metric elevation grids, merged by name into the stored table.

    A POI without position, or outside every raster, gets NULLs. Names that earlier runs stored stay.
    Returns the stored table.
    """
    pois = read_table(spark, root, "poi_sites", ["poi_id", "name", "lon", "lat", "slope", "curvature",
                                                 "updated_at"])
    cells, grids = metric_terrain(spark, root)
    located = raster.first_raster(raster.locate(spatial.project_points(pois).select("poi_id", "x", "y"), grids, "x", "y",
                                                "bround", terrain.COARSE_METRES), "poi_id")
    found = located.join(cells, ["raster_id", "row", "col"]).select("poi_id", "slope", "curvature")
    updates = pois.select("poi_id", "name", "lon", "lat").join(found, "poi_id", "left").select(
        F.lit(int(uuid.uuid4().int % (1 << 62))).alias("batch_id"), F.col("poi_id").alias("update_seq"),
        F.lit(now_utc()).alias("batch_ts"), "name", "lon", "lat", "slope", "curvature")
    target = os.path.join(store or store_dir(spark), POI_FEATURES_TABLE)
    return sinks.write_version(upsert.upsert_by_name(stored_poi_features(spark, root, target), updates), target)


def stored_poi_features(spark: SparkSession, root: str, target: str) -> DataFrame:
    """The newest version of the POI feature table, which starts with the values of ``poi_sites``."""
    stored = sinks.newest_version(spark, target)
    if stored is not None:
        return stored
    return read_table(spark, root, "poi_sites", ["name", "lon", "lat", "slope", "curvature", "updated_at"])


def poi_features_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored features of all POIs after a run of :func:`compute_poi_features`, without its batch number."""
    names = read_table(spark, root, "poi_sites", ["name"])
    return compute_poi_features(spark, root, store).drop("batch_id").join(names, "name", "left_semi")


def feature_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poi_feature_updates",
                      ["batch_id", "update_seq", "batch_ts", "name", "lon", "lat", "slope", "curvature"])


def upsert_poi_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the update batches by name into the stored POI feature table; returns its new version.

    ``store`` is the folder of the table that other jobs use too. By default a new table is begun from ``poi_sites``.
    """
    target = os.path.join(store or work_dir(spark, "poi-features"), POI_FEATURES_TABLE)
    return sinks.write_version(upsert.upsert_by_name(stored_poi_features(spark, root, target), feature_updates(spark, root)), target)


def poi_feature_versions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every version of each POI's features with the time for which it was valid.

    The update batches are merged into the stored history in ``store``. By default a new history is begun from
    ``poi_sites``; of POIs that share a name, the one with the greatest id counts.
    """
    target = os.path.join(store or work_dir(spark, "poi-versions"), POI_VERSIONS_TABLE)
    history = sinks.newest_version(spark, target)
    if history is None:
        sites = read_table(spark, root, "poi_sites", ["poi_id", "name", "lon", "lat", "slope", "curvature"])
        first = sites.groupBy("name").agg(F.max_by(F.struct("lon", "lat", "slope", "curvature"), "poi_id").alias("r"))
        history = first.select("name", F.lit(None).cast("long").alias("batch_id"), "r.*", F.lit(None).cast("timestamp").alias("valid_from"))
    return sinks.write_version(upsert.add_versions(history, feature_updates(spark, root)), target)
