"""Predictive models on Spark ML: flight disruption and reservation cancellation.

Features are built with DataFrame expressions and aggregations (per-airport,
per-aircraft and per-passenger history are pre-aggregated and joined by key);
the models are Spark ML pipelines, so training and scoring run distributed.
Rows are split into training and held-out sets by a hash of their id, which
does not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import hash_uniform, hours_between
from skyledger.operators.quality import distinct_rows

AS_OF = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
HOLDOUT_SEED = 7


def _pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                        handleInvalid="keep")
    num = VectorAssembler(inputCols=numeric, outputCol="_num", handleInvalid="keep")
    scale = StandardScaler(inputCol="_num", outputCol="_num_scaled")
    feats = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + ["_num_scaled"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, num, scale, feats, lr])


def _split(df: DataFrame, id_col: str, holdout: float = 0.2) -> tuple[DataFrame, DataFrame]:
    u = hash_uniform(HOLDOUT_SEED, id_col)
    return df.where(u >= holdout), df.where(u < holdout)


def held_out_auc(model: PipelineModel, test: DataFrame, label: str) -> float:
    scored = model.transform(test)
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


# ---------------------------------------------------------------- flights

FLIGHT_CATEGORICAL = ["dep_airport", "arr_airport", "model", "dow"]
FLIGHT_NUMERIC = ["dep_hour", "sched_hours", "seat_capacity", "aircraft_age", "days_to_maintenance",
                  "dep_airport_disruption", "aircraft_disruption"]
#: Days before the reference date: flights before the first feed the history, those after the second are held out.
HISTORY_DAYS, HOLDOUT_DAYS = 90, 25
#: Weight, in flights, of the overall disruption rate in the rate of one airport or aircraft.
PRIOR_FLIGHTS = 20


def flight_features(db, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per flight: route, schedule and aircraft features; a label for later flights that left before ``as_of``.

    Disruption rates per departure airport and per aircraft come from an earlier
    window, so no labelled flight is part of its own history.
    """
    f = db.flight
    a = db.aircraft.dropDuplicates(["aircraft_id"]).select(
        "aircraft_id", "model", "seat_capacity", "manufacture_year", "next_maintenance_date")
    status = F.col("flight_status")
    outcome = F.when(status.isin("Delayed", "Cancelled"), 1.0).when(status.isin("Arrived", "Departed"), 0.0)
    history_end = F.lit(as_of - dt.timedelta(days=HISTORY_DAYS))
    past = f.where(outcome.isNotNull() & (F.col("departure_time") < history_end)).withColumn("_hit", outcome)
    overall = past.agg(F.coalesce(F.avg("_hit"), F.lit(0.0))).scalar()
    by_airport = past.groupBy("departure_airport_id").agg(F.sum("_hit").alias("_ap_s"), F.count(F.lit(1)).alias("_ap_n"))
    by_aircraft = past.groupBy("aircraft_id").agg(F.sum("_hit").alias("_ac_s"), F.count(F.lit(1)).alias("_ac_n"))
    rows = (f.join(a, "aircraft_id", "left").join(by_airport, "departure_airport_id", "left")
            .join(by_aircraft, "aircraft_id", "left"))

    def rate(total, count):
        return (F.coalesce(total, F.lit(0.0)) + overall * PRIOR_FLIGHTS) / (F.coalesce(count, F.lit(0)) + PRIOR_FLIGHTS)

    labelled = (F.col("departure_time") >= history_end) & (F.col("departure_time") < F.lit(as_of))
    rows = rows.withColumn("dep_airport_disruption", rate("_ap_s", "_ap_n")).withColumn(
        "aircraft_disruption", rate("_ac_s", "_ac_n"))
    return rows.select(
        "flight_id", "flight_status", "departure_time",
        F.coalesce(F.col("departure_airport_id").cast("string"), F.lit("none")).alias("dep_airport"),
        F.coalesce(F.col("arrival_airport_id").cast("string"), F.lit("none")).alias("arr_airport"),
        F.coalesce("model", F.lit("unknown")).alias("model"),
        F.dayofweek("departure_time").cast("string").alias("dow"),
        F.hour("departure_time").cast("double").alias("dep_hour"),
        hours_between("departure_time", "arrival_time").alias("sched_hours"),
        F.coalesce(F.col("seat_capacity").cast("double"), F.lit(0.0)).alias("seat_capacity"),
        F.coalesce((F.lit(2025) - F.col("manufacture_year")).cast("double"), F.lit(0.0)).alias("aircraft_age"),
        F.coalesce(F.datediff(F.col("next_maintenance_date"), F.to_date("departure_time")).cast("double"),
                   F.lit(0.0)).alias("days_to_maintenance"),
        "dep_airport_disruption",
        "aircraft_disruption",
        F.when(labelled, outcome).alias("label"))


def flight_split(features: DataFrame, as_of: dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Labelled flights to learn from, and the later ones that are held out."""
    feats = features.where(F.col("label").isNotNull())
    later = F.col("departure_time") >= F.lit(as_of - dt.timedelta(days=HOLDOUT_DAYS))
    return feats.where(~later), feats.where(later)


def train_flight_model(db, features: DataFrame | None = None) -> tuple[PipelineModel, float]:
    """Fit on flights that left; ``features`` may be a materialized ``flight_features(db)``."""
    train, test = flight_split(flight_features(db) if features is None else features)
    model = _pipeline(FLIGHT_CATEGORICAL, FLIGHT_NUMERIC, "label").fit(train)
    return model, held_out_auc(model, test, "label")


def score_future_flights(db, model: PipelineModel, as_of: dt.datetime = AS_OF,
                         features: DataFrame | None = None) -> DataFrame:
    """Disruption probability for flights still Scheduled to depart at or after as_of."""
    feats = flight_features(db) if features is None else features
    future = feats.where((F.col("flight_status") == "Scheduled") & (F.col("departure_time") >= F.lit(as_of)))
    scored = model.transform(future)
    return scored.select("flight_id", "departure_time",
                         vector_to_array("probability")[1].alias("disruption_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_disrupted"))


# ---------------------------------------------------------------- reservations

RESERVATION_CATEGORICAL = ["channel_norm", "dow"]
RESERVATION_NUMERIC = ["total_price_d", "book_hour", "book_month", "tickets", "mean_fare", "passenger_bookings",
                       "passenger_other_cancellations"]


def reservation_features(db) -> DataFrame:
    """One row per reservation with booking, price, ticket and passenger-history features.

    Passenger history counts the passenger's other reservations and other
    cancellations (the row's own outcome is subtracted, so the label does not
    leak). Per-passenger counts are aggregated once and joined by key, which
    adaptive execution splits when one passenger holds many bookings.
    """
    res = distinct_rows(db.reservation, ("reservation_id",))
    cancelled = (F.col("reservation_status") == "Cancelled").cast("long")
    per_passenger = (res.where(F.col("passenger_id").isNotNull()).groupBy("passenger_id")
                     .agg(F.count(F.lit(1)).alias("_n"), F.sum(cancelled).alias("_c")))
    per_res = (db.ticket.where(F.col("reservation_id").isNotNull()).groupBy("reservation_id")
               .agg(F.count(F.lit(1)).alias("tickets"), F.avg(F.col("fare").cast("double")).alias("mean_fare")))
    rows = res.join(per_passenger, "passenger_id", "left").join(per_res, "reservation_id", "left")
    own = F.coalesce(cancelled, F.lit(0))
    return rows.select(
        "reservation_id", "reservation_status",
        F.coalesce(F.lower(F.trim("channel")), F.lit("unknown")).alias("channel_norm"),
        F.coalesce(F.dayofweek("reservation_timestamp").cast("string"), F.lit("unknown")).alias("dow"),
        F.coalesce(F.col("total_price").cast("double"), F.lit(0.0)).alias("total_price_d"),
        F.coalesce(F.hour("reservation_timestamp").cast("double"), F.lit(0.0)).alias("book_hour"),
        F.coalesce(F.month("reservation_timestamp").cast("double"), F.lit(0.0)).alias("book_month"),
        F.coalesce(F.col("tickets").cast("double"), F.lit(0.0)).alias("tickets"),
        F.coalesce("mean_fare", F.lit(0.0)).alias("mean_fare"),
        F.coalesce((F.col("_n") - 1).cast("double"), F.lit(0.0)).alias("passenger_bookings"),
        F.coalesce((F.col("_c") - own).cast("double"), F.lit(0.0)).alias("passenger_other_cancellations"),
        F.when(F.col("reservation_status") == "Cancelled", 1.0)
        .when(F.col("reservation_status") == "Confirmed", 0.0).alias("label"))


def train_cancel_model(db, features: DataFrame | None = None) -> tuple[PipelineModel, float]:
    """Fit on closed reservations; ``features`` may be a materialized ``reservation_features(db)``."""
    feats = (reservation_features(db) if features is None else features).where(F.col("label").isNotNull())
    train, test = _split(feats, "reservation_id")
    model = _pipeline(RESERVATION_CATEGORICAL, RESERVATION_NUMERIC, "label").fit(train)
    return model, held_out_auc(model, test, "label")


def score_open_reservations(db, model: PipelineModel, features: DataFrame | None = None) -> DataFrame:
    """Cancellation probability for reservations still Pending."""
    open_res = (reservation_features(db) if features is None else features).where(
        F.col("reservation_status") == "Pending")
    scored = model.transform(open_res)
    return scored.select("reservation_id", vector_to_array("probability")[1].alias("cancel_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_cancelled"))
