"""Jobs that code features, train and apply per-route price models, and cluster trips."""

from __future__ import annotations

import datetime
import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.ml import clusters as C
from farelake.ml import features as FT
from farelake.ml import forests as RF
from farelake.ml.backtest import backtest
from farelake.ml.deep_forests import cross_validate
from farelake.ml.grouped_forests import ForestSettings, fit_forests, predict
from farelake.operators.backfill import scenario_grid
from farelake.plans.common import distinct_trips, trips_table
from farelake.schemas import ROUTE, TRIP_COLUMNS
from farelake.session import ensure_checkpoint_dir, work_dir
from farelake.sources.delimited import read_trip_lines, write_trip_lines
from farelake.sources.run_store import RunStore
from farelake.sources.store import staged
from farelake.sources.tables import table_path

log = logging.getLogger(__name__)

# The busiest route, used where a job studies one route.
DEFAULT_ROUTE = ("Poland", "Spain")

AIRLINE_SLOT_CODES_SQL = """
WITH s AS (
  SELECT 'airline1_back' AS "column", airline1_back AS value FROM fare_trips
  UNION ALL SELECT 'airline2_there', airline2_there FROM fare_trips
  UNION ALL SELECT 'airline2_back', airline2_back FROM fare_trips
  UNION ALL SELECT 'airline1_there', airline1_there FROM fare_trips
),
c AS (SELECT "column", value, count(*) AS n FROM s GROUP BY ALL)
SELECT "column", value, n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS INTEGER) AS code
FROM c
"""


def airline_slot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency codes of the four airline slot columns."""
    return FT.slot_value_codes(trips_table(spark, data_dir)).select("column", "value", "n", "code")


def route_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model features of every trip, coded within its route, and the label."""
    trips = trips_table(spark, data_dir)
    codes = FT.slot_value_codes(trips, by=ROUTE)
    return FT.coded_features(trips, codes).select(
        *ROUTE, "scrape_date", "offer_id", *FT.FEATURES, F.col("full_price").cast("double").alias("label"))


def one_hot_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot codes of the 22 categorical trip columns plus hour, lead days and stay."""
    trips = distinct_trips(spark, data_dir)
    model = FT.one_hot_pipeline().fit(trips)
    return model.transform(trips).select(
        "scrape_date", "scrape_hour", *ROUTE, "offer_id", "features",
        F.col("full_price").cast("double").alias("label"))


def _table_version(spark: SparkSession, path: str) -> str:
    """Names, lengths and modification times of a stored table's files, from the session's file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
    return "\n".join(sorted(found))


def model_store(spark: SparkSession, data_dir: str) -> RunStore:
    """The store of route models trained on one version of a trips table, under the checkpoint folder.

    Its name hashes the table's files, so a changed table never reuses models
    trained on its old version.
    """
    tag = hashlib.md5(_table_version(spark, table_path(data_dir, "fare_trips")).encode()).hexdigest()[:12]
    return RunStore(spark, os.path.join(ensure_checkpoint_dir(spark), "farelake", f"price-models-{tag}"))


def _run_name() -> str:
    """A name for a run started now; later runs sort behind it."""
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")


def train_route_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forest per route on all its distinct trips; models, codes and a manifest are stored."""
    manifest = RF.train_route_models(distinct_trips(spark, data_dir), model_store(spark, data_dir), _run_name())
    return manifest.select("country_from", "country_to", "status", "n_rows", "train_rmse", "message")


def _scored(spark: SparkSession, data_dir: str, grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The grid priced by the latest models of the trips table, which are trained if there are none."""
    store = model_store(spark, data_dir)
    if RF.latest_run(store) is None:
        RF.train_route_models(distinct_trips(spark, data_dir), store, _run_name())
    return RF.predict_routes(grid, store, RF.latest_run(store))


def predict_scenario_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's scenario grid scored by that route's saved model.

    The predictions are stored by route. Routes without a usable model are
    stored beside them, and their number is logged.
    """
    predictions, missing = _scored(spark, data_dir, scenario_grid(trips_table(spark, data_dir)))
    out = work_dir(spark, "predictions")
    predictions.hint("rebalance", *ROUTE).write.partitionBy(*ROUTE).parquet(os.path.join(out, "scored"))
    missing.write.parquet(os.path.join(out, "unscored-routes"))
    count = spark.read.schema(missing.schema).parquet(os.path.join(out, "unscored-routes")).count()
    if count:
        log.warning("%d routes have no price model; they are listed in %s/unscored-routes", count, out)
    return spark.read.schema(predictions.schema).parquet(os.path.join(out, "scored")).select(*predictions.columns)


def prediction_curve(spark: SparkSession, data_dir: str, route: tuple[str, str] = DEFAULT_ROUTE,
                     airline: str = "Corvo Air", scrape_hour: int = 20, stay_days: int = 7) -> DataFrame:
    """Predicted price by ascending lead day for one route, airline, scrape hour and stay."""
    grid = scenario_grid(trips_table(spark, data_dir)).where(
        (F.col("country_from") == route[0]) & (F.col("country_to") == route[1])
        & (F.col("airline") == airline) & (F.col("scrape_hour") == scrape_hour)
        & (F.col("stay_days") == stay_days))
    return _scored(spark, data_dir, grid)[0].select("lead_days", "prediction").orderBy("lead_days")


def evaluate_route_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE per route against the training-mean baseline."""
    return RF.evaluate_route_models(distinct_trips(spark, data_dir))


def heldout_trip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the price that a model of its route expects, to find offers cheaper than expected.

    The models learn from the trips of the set ``train`` and also know the
    scrape date; no price is among their features. Values of a route's feature
    that takes few of them are unordered categories.
    """
    trips = FT.with_row_id(trips_table(spark, data_dir).withColumn("set", RF.random_set()))
    predictors, _, label = FT.split_features_label(trips)
    codes = FT.slot_value_codes(trips.where("set = 'train'"), by=ROUTE)
    features = [*FT.FEATURES, "scrape_day"]
    known = staged(FT.coded_features(trips.select(*predictors), codes).withColumn("scrape_day", F.unix_date("scrape_date"))
                   .select("row_id", "set", *ROUTE, *features), "trip-features")
    learned = known.where("set = 'train'").join(trips.select("row_id", RF.cents(label)), "row_id").dropna()
    settings = ForestSettings(trees=20, depth=5, categories=30)
    model = fit_forests(learned, ROUTE, features, "cents", settings)
    scores = predict(known, model, ROUTE, features, ["row_id"], settings).withColumn("prediction", F.col("prediction") / 100)
    return RF.attach_predictions(trips, scores).select(
        "row_id", "scrape_date", "scrape_hour", *ROUTE, "offer_id", "set", "full_price", "prediction")


def backtest_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well price models that know only earlier scrape dates predict each day's trips."""
    return backtest(distinct_trips(spark, data_dir))


def refresh_route_forecasts(spark: SparkSession, data_dir: str, store: str | None = None,
                            made_on: datetime.date | None = None) -> DataFrame:
    """The model run: from delimited trip files to stored price forecasts, with one status row per route.

    The trips are first exported as text. Malformed lines are stored as rejects;
    models, forecasts and the routes' status are stored under the run and its
    date. Run again with the same ``store``, it adds another run.
    """
    files = work_dir(spark, "trip-files")
    write_trip_lines(distinct_trips(spark, data_dir), files)
    runs = RunStore(spark, store or work_dir(spark, "forecasts"))
    return forecast_run(spark, files, runs, _run_name(), made_on or datetime.date.today())


def forecast_run(spark: SparkSession, files: str, store: RunStore, run: str, made_on: datetime.date) -> DataFrame:
    """Train all routes on a folder of trip lines, store their scenario prices, and report on each route."""
    parsed = staged(read_trip_lines(spark, files), "trip-lines")
    attempt = store.attempt()
    store.append(parsed.where("reject_reason is not null").select("line", "reject_reason", F.lit(run).alias("run")),
                 "rejects", attempt)
    trips = parsed.where("reject_reason is null").select(*TRIP_COLUMNS)
    models = RunStore(spark, os.path.join(store.path, "training"))
    manifest = RF.train_route_models(trips, models, run)
    scored, _ = RF.predict_routes(scenario_grid(trips), models, run)
    store.append(scored.withColumns({"run": F.lit(run), "made_on": F.lit(made_on)}), "forecasts", attempt, tuple(ROUTE))
    store.complete([run], attempt)
    ranges = store.read("forecasts", RF.PREDICTIONS).where(F.col("run") == run).groupBy(*ROUTE).agg(
        F.count("*").alias("n_scenarios"), F.min("prediction").alias("min_prediction"), F.max("prediction").alias("max_prediction"))
    return manifest.join(ranges, ROUTE, "left").select(
        *ROUTE, "status", "message", "n_rows", F.coalesce("n_scenarios", F.lit(0)).alias("n_scenarios"), "train_rmse",
        "min_prediction", "max_prediction")


def tune_price_model(spark: SparkSession, data_dir: str, route: tuple[str, str] | None = None) -> DataFrame:
    """Three-fold cross-validated forest depth (2, 4 or the deepest allowed, 30) with 100 trees.

    All trips are used, or only those of ``route``.
    """
    trips = distinct_trips(spark, data_dir)
    if route:
        trips = trips.where((F.col("country_from") == route[0]) & (F.col("country_to") == route[1]))
    codes = FT.slot_value_codes(trips, by=ROUTE)
    known = FT.coded_features(trips, codes).where("full_price is not null").select(
        *[F.coalesce(c, F.lit(float("nan"))).alias(c) for c in FT.FEATURES], RF.cents())
    errors = cross_validate(FT.with_row_id(known), FT.FEATURES, "cents", [2, 4, 30], trees=100)
    best = min(errors, key=errors.get)
    rows = [(depth, error / 100, depth == best) for depth, error in errors.items()]
    return spark.createDataFrame(rows, "max_depth int, cv_rmse double, chosen boolean")


def _clustered(spark: SparkSession, data_dir: str, route=DEFAULT_ROUTE, k: int = 11):
    return C.cluster_route(trips_table(spark, data_dir), route, k)


def cluster_route_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 11) of the busiest route's trips on stay and full price; centres are saved."""
    assigned, centres = _clustered(spark, data_dir)
    C.centres_frame(spark, centres).write.parquet(os.path.join(work_dir(spark, "centres"), "centres"))
    return assigned


def cluster_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lead days of each cluster of the route clustering."""
    assigned, _ = _clustered(spark, data_dir)
    return C.cluster_lead_days(assigned)


def cluster_price_estimate(spark: SparkSession, data_dir: str, max_lead: int = 312) -> DataFrame:
    """Price per lead day from the highest-numbered cluster holding it."""
    assigned, centres = _clustered(spark, data_dir)
    lead_range = spark.range(0, max_lead + 1).select(F.col("id").cast("int").alias("lead_days"))
    return C.cluster_price_estimate(assigned, C.centres_frame(spark, centres), lead_range)


def join_clusters_on_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels joined to every trip with the same lead days."""
    assigned, _ = _clustered(spark, data_dir)
    return C.join_clusters_on_lead(assigned, trips_table(spark, data_dir))


def cluster_cost_curve(spark: SparkSession, data_dir: str, route=DEFAULT_ROUTE) -> DataFrame:
    """Cost over all route points of k-means fitted on a 10% sample, k = 2..19; centres saved."""
    points = C.route_points(trips_table(spark, data_dir), route).select("x", "y").cache()
    rows, centres = C.cost_curve(points)
    points.unpersist()
    saved = [(k, i, cx, cy) for k, cs in centres.items() for i, (cx, cy) in enumerate(cs)]
    spark.createDataFrame(saved, "k int, cluster int, centre_stay double, centre_price double").write.parquet(
        os.path.join(work_dir(spark, "cost-curve"), "centres"))
    return spark.createDataFrame(rows, "k int, cost double, n_points bigint")


ROUTE_FEATURE_VECTORS_SQL = """
WITH s AS (
  SELECT country_from, country_to, 'airline1_back' AS col, airline1_back AS value FROM fare_trips
  UNION ALL SELECT country_from, country_to, 'airline2_there', airline2_there FROM fare_trips
  UNION ALL SELECT country_from, country_to, 'airline2_back', airline2_back FROM fare_trips
  UNION ALL SELECT country_from, country_to, 'airline1_there', airline1_there FROM fare_trips
),
c AS (SELECT country_from, country_to, col, value, count(*) AS n FROM s GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY country_from, country_to, col ORDER BY n DESC, value) - 1 AS code
      FROM c)
SELECT t.country_from, t.country_to, t.scrape_date, t.offer_id,
  CAST(k1.code AS DOUBLE) AS f1, CAST(k2.code AS DOUBLE) AS f2, CAST(k3.code AS DOUBLE) AS f3,
  CAST(k4.code AS DOUBLE) AS f4, CAST(t.scrape_hour AS DOUBLE) AS f5, CAST(t.lead_days AS DOUBLE) AS f6,
  CAST(t.stay_days AS DOUBLE) AS f7, CAST(t.full_price AS DOUBLE) AS label
FROM fare_trips t
JOIN k k1 ON k1.country_from = t.country_from AND k1.country_to = t.country_to AND k1.col = 'airline1_back'
        AND k1.value IS NOT DISTINCT FROM t.airline1_back
JOIN k k2 ON k2.country_from = t.country_from AND k2.country_to = t.country_to AND k2.col = 'airline2_there'
        AND k2.value IS NOT DISTINCT FROM t.airline2_there
JOIN k k3 ON k3.country_from = t.country_from AND k3.country_to = t.country_to AND k3.col = 'airline2_back'
        AND k3.value IS NOT DISTINCT FROM t.airline2_back
JOIN k k4 ON k4.country_from = t.country_from AND k4.country_to = t.country_to AND k4.col = 'airline1_there'
        AND k4.value IS NOT DISTINCT FROM t.airline1_there
"""
