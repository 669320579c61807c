"""Jobs that train and save a model on earlier trips, score later trips, and report the holdout error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from tramfolio.functions.times import timestamp_ntz_literal
from tramfolio.operators.joins import join_lookup
from tramfolio.plans.outputs import (
    resolve_output_dir,
    get_output_table,
    publish_summary,
)
from tramfolio.sources.scratch import materialize
from tramfolio.transit import forecasts, stop_profiles
from tramfolio.transit.feed import open_feed
from tramfolio.transit.schema import STOP_EVENTS

HOLD_OUT_FROM = date(2025, 3, 24)


def arrival_delay_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hold_out_from: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Predict a trip's final delay from its first three stop events; the baseline is the last known delay."""
    feed = open_feed(spark, data_dir, STOP_EVENTS)
    out_dir = resolve_output_dir(spark, out_dir)
    dataset_df = forecasts.build_delay_dataset(feed.trips, feed.stop_events)
    train_df, test_df = _train_test_split(dataset_df, "first_scheduled", hold_out_from)
    model_table = get_output_table(spark, out_dir, "arrival_delay_model")
    forecasts.train_delay_model(train_df, model_table)

    predictions_df = forecasts.predict_delays(test_df, model_table)
    predictions_df = predictions_df.select(
        "trip_id", "known_delay", "final_delay", "predicted_delay"
    )
    errors = [
        F.abs(col(pred_col) - col("final_delay"))
        for pred_col in ("predicted_delay", "known_delay")
    ]
    publish_summary(
        _evaluation(predictions_df, "mean_absolute_error", *errors),
        out_dir,
        "arrival_delay_evaluation",
    )
    return predictions_df


def delayed_trip_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hold_out_from: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Predict each trip's delay probability before departure; the baseline is the training set's delay rate."""
    feed = open_feed(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    dataset_df = forecasts.build_risk_dataset(feed.trips, feed.stop_events)
    train_df, test_df = _train_test_split(
        dataset_df, "scheduled_departure", hold_out_from
    )
    model_table = get_output_table(spark, out_dir, "trip_risk_model")
    forecasts.train_risk_model(train_df, model_table)

    predictions_df = forecasts.predict_risks(test_df, model_table).select(
        "trip_id", "line_name", "was_delayed", "risk"
    )
    label = col("was_delayed").cast("double")
    eval_df = predictions_df.withColumn("share", train_df.agg(avg(label)).scalar())
    errors = [(col(pred_col) - label) ** 2 for pred_col in ("risk", "share")]
    publish_summary(
        _evaluation(eval_df, "mean_squared_error", *errors),
        out_dir,
        "trip_risk_evaluation",
    )
    return predictions_df


def ridership_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hold_out_from: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Forecast each line's daily boardings from its history and timetable; the baseline is its daily average."""
    feed = open_feed(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    dataset_df = forecasts.build_ridership_dataset(feed.trips, feed.stop_events)
    train_df, test_df = _train_test_split(
        dataset_df, "scheduled_departure", hold_out_from
    )
    model_table = get_output_table(spark, out_dir, "ridership_model")
    forecasts.train_ridership_model(train_df, model_table)

    daily_df = (
        forecasts.predict_boardings(test_df, model_table)
        .groupBy("line_name", "service_date")
        .agg(
            count("*").alias("trips"),
            *[F.sum(name).alias(name) for name in ("boardings", "predicted_boardings")],
        )
    )
    baseline_df = train_df.groupBy("line_name").agg(
        (F.sum("boardings") / count_distinct("service_date")).alias("mean")
    )
    eval_df = join_lookup(daily_df, baseline_df, ["line_name"], "left").fillna(
        {"mean": 0}
    )
    errors = [
        F.abs(col(pred_col) - col("boardings"))
        for pred_col in ("predicted_boardings", "mean")
    ]
    publish_summary(
        _evaluation(eval_df, "mean_absolute_error", *errors),
        out_dir,
        "ridership_evaluation",
    )
    return daily_df


def stop_usage_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_boardings: int = 50,
    clusters: int = 4,
) -> DataFrame:
    """Cluster stops by their time-of-day boarding profile and write the cluster centroids."""
    profiles_df = stop_profiles.build_boarding_profiles(
        open_feed(spark, data_dir).stop_events, min_boardings
    )
    clustered_df = stop_profiles.cluster_profiles(profiles_df, clusters)
    get_output_table(spark, out_dir, "cluster_centres").replace(
        stop_profiles.cluster_centres(clustered_df)
    )
    return clustered_df.drop("profile")


def _train_test_split(
    df: DataFrame, time_column: str, hold_out_from: date
) -> tuple[DataFrame, DataFrame]:
    df = materialize(df, "cases")
    is_train = col(time_column) < timestamp_ntz_literal(hold_out_from)
    return df.filter(is_train), df.filter(~is_train)


def _evaluation(
    predictions_df: DataFrame,
    metric_name: str,
    model_error: Column,
    baseline_error: Column,
) -> DataFrame:
    return predictions_df.agg(
        lit(metric_name).alias("measure"),
        count("*").alias("held_out"),
        avg(model_error).alias("model"),
        avg(baseline_error).alias("baseline"),
    )
