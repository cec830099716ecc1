"""Flood model: usable points, stratified split, scaling, weighted boosted trees,
scoring and evaluation.

The split is exact and repeatable without ranking whole classes in one
task: points are ordered by a seeded hash, counted per (class, hash bucket),
and only the one bucket per class that straddles the class quota is ranked
row by row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["elevation", "distance_to_river", "slope", "curvature", "lon", "lat"]
LABEL = "is_flooded"
TEST_SHARE = 0.3
SEED = 42
THRESHOLD = 0.028
# Boosted-tree settings: rounds, learning rate, depth, row and feature sampling.
GBT_PARAMS = {"maxIter": 200, "stepSize": 0.1, "maxDepth": 5,
              "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8", "seed": SEED}
HASH_BUCKET_BITS = 16
# Slices of the probability range when runs are compared.
SLICES = 1000


def usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def usable_points(points: DataFrame, features: list[str] = FEATURES, key: str = "point_id") -> DataFrame:
    """Each point once, with every feature present and not NaN."""
    cond = F.lit(True)
    for c in features:
        cond = cond & usable(c)
    return points.dropDuplicates([key]).filter(cond & F.col(LABEL).isNotNull())


def test_quotas(points: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Test rows per class: share * n of the class, rounded by largest remainder to ceil(share * all).

    Output: ``is_flooded, n, quota``. Runs on the per-class counts only.
    """
    counts = points.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    df = counts.withColumn("_total", F.sum("n").over(total))
    test_total = F.ceil(F.lit(test_share) * F.col("_total"))
    exact = F.lit(test_share) * F.col("n")
    df = (df.withColumn("_t", test_total).withColumn("_floor", F.floor(exact))
          .withColumn("_rem", exact - F.floor(exact)))
    df = df.withColumn("_left", F.col("_t") - F.sum("_floor").over(total))
    rank = F.row_number().over(Window.partitionBy().orderBy(F.desc("_rem"), F.asc(LABEL)))
    df = df.withColumn("_rank", rank)
    quota = F.col("_floor") + F.when(F.col("_rank") <= F.col("_left"), 1).otherwise(0)
    return df.select(LABEL, "n", quota.cast("long").alias("quota"))


def stratified_split(points: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED,
                     key: str = "point_id", bits: int = HASH_BUCKET_BITS) -> DataFrame:
    """Add ``split`` (train or test), keeping class shares in the test set.

    The choice depends only on the seed and the key, not on partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    df = points.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    counts = df.groupBy(LABEL, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(LABEL).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
              .join(test_quotas(points, test_share).select(LABEL, "quota"), LABEL))
    counts = counts.select(LABEL, "_b", (F.col("quota") - F.col("_before")).alias("_need"), "_c")
    df = df.join(counts, [LABEL, "_b"])
    whole = df.filter((F.col("_need") <= 0) | (F.col("_need") >= F.col("_c")))
    whole = whole.withColumn("split", F.when(F.col("_need") > 0, "test").otherwise("train"))
    edge = df.filter((F.col("_need") > 0) & (F.col("_need") < F.col("_c")))
    w = Window.partitionBy(LABEL, "_b").orderBy("_h", key)
    edge = edge.withColumn("split", F.when(F.row_number().over(w) <= F.col("_need"), "test")
                           .otherwise("train"))
    return whole.unionByName(edge).drop("_h", "_b", "_need", "_c")


def scaling_stats(train: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row: mean and population sd (1 when constant) of each feature."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    stats = train.groupBy().agg(*aggs)
    return stats.select(*[x for c in features for x in (
        F.col(f"{c}__mean"),
        F.when((F.col(f"{c}__sd") == 0) | F.col(f"{c}__sd").isNull(), F.lit(1.0))
        .otherwise(F.col(f"{c}__sd")).alias(f"{c}__sd"))])


def standard_scale(df: DataFrame, stats: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Replace each feature by (value - mean) / sd using one-row ``stats``."""
    joined = df.crossJoin(F.broadcast(stats))
    out = joined
    for c in features:
        out = out.withColumn(c, (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__sd"))
    return out.drop(*stats.columns)


def scaler_stage(stats_row: dict[str, float], features: list[str] = FEATURES) -> SQLTransformer:
    """The scaling as a pipeline stage, with the training statistics written in."""
    exprs = ", ".join(
        f"(`{c}` - {stats_row[c + '__mean']!r}D) / {stats_row[c + '__sd']!r}D AS `{c}__scaled`"
        for c in features)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def positive_weight() -> Column:
    """Aggregate over training rows: negatives / positives, or 1 with no positives."""
    neg = F.count_if(F.col(LABEL) == 0)
    pos = F.count_if(F.col(LABEL) == 1)
    return F.when(pos > 0, neg / pos).otherwise(F.lit(1.0))


def class_balance(split: DataFrame) -> DataFrame:
    """Class counts, shares and training weights."""
    total = Window.partitionBy()
    counts = split.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    w = split.filter(F.col("split") == "train").groupBy().agg(positive_weight().alias("_w"))
    out = counts.withColumn("share", F.col("n") / F.sum("n").over(total)).crossJoin(w)
    return out.select(F.col(LABEL).cast("int"), F.col("n").cast("long"), "share",
                      F.when(F.col(LABEL) == 1, F.col("_w")).otherwise(F.lit(1.0)).alias("weight"))


def fit(train: DataFrame, weight: float, params: dict | None = None,
        features: list[str] = FEATURES) -> PipelineModel:
    """Scale, assemble and fit weighted boosted trees; one pipeline artefact."""
    p = {**GBT_PARAMS, **(params or {})}
    stats = scaling_stats(train, features).first().asDict()
    weighted = train.withColumn("_weight", F.when(F.col(LABEL) == 1, F.lit(float(weight)))
                                .otherwise(F.lit(1.0)))
    pipeline = Pipeline(stages=[
        scaler_stage(stats, features),
        VectorAssembler(inputCols=[f"{c}__scaled" for c in features], outputCol="features"),
        GBTClassifier(labelCol=LABEL, featuresCol="features", weightCol="_weight",
                      lossType="logistic", **p),
    ])
    return pipeline.fit(weighted.withColumn(LABEL, F.col(LABEL).cast("double")))


def score(model: PipelineModel, df: DataFrame, threshold: float = THRESHOLD,
          features: list[str] = FEATURES) -> DataFrame:
    """Add ``probability`` (positive class) and ``geo_high``; rows lacking a feature get NULL."""
    ok = F.lit(True)
    for c in features:
        ok = ok & usable(c)
    marked = df.withColumn("_ok", ok)
    scored = model.transform(marked.filter("_ok"))
    scored = scored.withColumn("_p", vector_to_array("probability")[1])
    keep = [c for c in df.columns]
    scored = scored.select(*keep, F.col("_p").alias("probability"))
    rest = marked.filter(~F.col("_ok")).select(*keep, F.lit(None).cast("double").alias("probability"))
    out = scored.unionByName(rest)
    return out.withColumn("geo_high", F.when(F.col("probability").isNotNull(),
                                             F.col("probability") >= F.lit(threshold)))


def auc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=LABEL,
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn(LABEL, F.col(LABEL).cast("double")))


def confusion(scored: DataFrame, thresholds: list[float]) -> DataFrame:
    """tn, fp, fn, tp and accuracy per threshold, in one pass over the scores."""
    aggs = [F.count(F.lit(1)).alias("points")]
    actual = F.col(LABEL)
    for i, t in enumerate(thresholds):
        pred = F.col("probability") >= F.lit(t)
        aggs += [F.count_if((actual == 0) & ~pred).alias(f"tn{i}"),
                 F.count_if((actual == 0) & pred).alias(f"fp{i}"),
                 F.count_if((actual == 1) & ~pred).alias(f"fn{i}"),
                 F.count_if((actual == 1) & pred).alias(f"tp{i}")]
    row = scored.groupBy().agg(*aggs)
    per = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tn{i}").alias("tn"),
                             F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"),
                             F.col(f"tp{i}").alias("tp")) for i, t in enumerate(thresholds)])
    out = row.select("points", F.inline(per))
    return out.select("threshold", *[F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp")],
                      F.try_divide(F.col("tn") + F.col("tp"), F.col("points")).cast("double").alias("accuracy"))


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def report(conf: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))

    def cls(correct, predicted, actual):
        p, r = _ratio(correct, predicted), _ratio(correct, actual)
        return p, r, _ratio(2 * p * r, p + r), actual

    p0, r0, f0, s0 = cls(tn, tn + fn, tn + fp)
    p1, r1, f1, s1 = cls(tp, tp + fp, tp + fn)
    total = s0 + s1

    def mix(a, b):
        return (a + b) / 2, _ratio(a * s0 + b * s1, total)

    (mp, wp), (mr, wr), (mf, wf) = mix(p0, p1), mix(r0, r1), mix(f0, f1)
    rows = F.array(
        F.struct(F.lit("0").alias("row"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("row"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("macro avg").alias("row"), mp.alias("precision"), mr.alias("recall"), mf.alias("f1"), total.alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), wp.alias("precision"), wr.alias("recall"), wf.alias("f1"), total.alias("support")))
    out = conf.select("threshold", F.inline(rows))
    return out.select("threshold", "row", "precision", "recall", "f1", F.col("support").cast("long"))


def run_records(conf: DataFrame, rep: DataFrame, params: dict, weight: DataFrame,
                model_path: str | None, run_prefix: str, trained_at) -> DataFrame:
    """One training-run record per threshold, with nested metrics as JSON.

    ``weight`` is a one-row frame with ``positive_class_weight``. Run ids are
    ``run_prefix`` plus the threshold and the time is fixed by the caller, so
    recomputing the frame gives the same records.
    """
    nested = (rep.groupBy("threshold")
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  "row", F.struct("precision", "recall", "f1", "support")))).alias("report")))
    base = conf.join(nested, "threshold").crossJoin(F.broadcast(weight))
    metrics = F.to_json(F.struct("accuracy", "report", "tn", "fp", "fn", "tp"))
    params_json = F.to_json(F.struct(*[F.lit(v).alias(k) for k, v in params.items()],
                                     F.col("positive_class_weight")))
    return base.select(
        F.concat(F.lit(run_prefix + "-t"), F.col("threshold").cast("string")).alias("run_id"),
        F.lit(trained_at).cast("timestamp").alias("trained_at"),
        F.lit(model_path).cast("string").alias("model_path"), params_json.alias("params_json"),
        "threshold", "accuracy", "tn", "fp", "fn", "tp", metrics.alias("metrics_json"))


def params_for_record(params: dict | None = None) -> dict:
    p = {**GBT_PARAMS, **(params or {})}
    return {"model": "gbt_classifier", "loss": "logistic", **p, "test_share": TEST_SHARE}


def compare_runs(scores: DataFrame, runs: DataFrame, default_threshold: float = THRESHOLD) -> DataFrame:
    """Ranking quality of each run, its results at its own threshold, and its best threshold.

    ``scores``: ``run_id, probability, is_flooded``, one row per run and point, no
    NULL or NaN. Points count per distinct probability first. The counts at or
    above each probability then come from totals per slice of probabilities and
    a sum within the slice, so a run that scored every point is no single task.
    """
    at = scores.groupBy("run_id", "probability").agg(
        F.sum("is_flooded").alias("p"), F.sum(1 - F.col("is_flooded")).alias("n"))
    at = at.withColumn("slice", F.floor(F.col("probability") * SLICES))
    slices = at.groupBy("run_id", "slice").agg(F.sum("p").alias("sp"), F.sum("n").alias("sn"))
    run = Window.partitionBy("run_id")
    above = run.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("run_id", "slice", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("sp", "sn")],
                           F.sum("sp").over(run).alias("positives"), F.sum("sn").over(run).alias("negatives"))
    inside = Window.partitionBy("run_id", "slice").orderBy(F.desc("probability"))
    df = at.join(slices, ["run_id", "slice"]).join(runs.select("run_id", "threshold"), "run_id", "left")
    df = (df.withColumn("threshold", F.coalesce("threshold", F.lit(default_threshold)))
          .withColumn("tp", F.col("sp_above") + F.sum("p").over(inside))
          .withColumn("fp", F.col("sn_above") + F.sum("n").over(inside)))
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("positives"))
    chosen = F.col("probability") >= F.col("threshold")
    out = df.groupBy("run_id").agg(
        F.max("positives").alias("positives"), F.max("negatives").alias("negatives"), F.max("threshold").alias("threshold"),
        # Each negative is outranked by the positives above it, and ties with those beside it.
        F.sum(F.col("n") * (F.col("tp") - F.col("p") / 2)).alias("wins"),
        *[F.coalesce(F.sum(F.when(chosen, F.col(c))), F.lit(0)).alias(c_at) for c, c_at in (("p", "tp"), ("n", "fp"))],
        F.max(F.struct(f1.alias("f1"), "probability")).alias("best"))
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    tp, fp, positives = F.col("tp"), F.col("fp"), F.col("positives")
    both = (positives > 0) & (F.col("negatives") > 0)
    return out.select(
        "run_id", (positives + F.col("negatives")).cast("long").alias("points"), positives.cast("long").alias("positives"),
        F.when(both, F.col("wins") / (positives * F.col("negatives"))).alias("auc"), "threshold",
        share(tp, tp + fp).alias("precision"), share(tp, positives).alias("recall"), share(2 * tp, tp + fp + positives).alias("f1"),
        F.col("best.probability").alias("best_threshold"), F.col("best.f1").alias("best_f1"))
