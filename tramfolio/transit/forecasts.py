"""Delay and ridership forecasting.

Each forecast has one function that builds its dataset from the feed, one that trains and saves a model, and one
that scores rows with the saved model. Per-line and per-vehicle statistics are stored in tables, so only a few
coefficients need to fit on a single machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    hour,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    weekday,
    when,
)

from tramfolio.functions.times import interval_to_seconds
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.ranking import top_per_key
from tramfolio.operators.rates import GroupRate
from tramfolio.sources.scratch import materialize
from tramfolio.sources.tables import Table
from tramfolio.transit.measures import (
    DELAYED_TRIP_MIN_LATE_EVENTS,
    TRIP_EVENT_SORT_COLUMNS,
    event_delay_seconds,
    is_late,
    filter_measured_events,
)

NUM_OBSERVED_EVENTS = 3
MIN_TRAINING_EVENTS = 6

# Breakdowns cause rare, extreme and unpredictable delays, so delays are clipped to this many seconds for training.
_OUTLIER_SECONDS = 400

_DELAY_GAIN_RATES = (
    GroupRate("line_gain", "line_name", "label", "stops_left", prior_exposure=40),
    GroupRate("period_gain", "period", "label", "stops_left", prior_exposure=100),
)
_RISK_RATES = (
    GroupRate("line_share", "line_name", "label", "trips", prior_exposure=5),
    GroupRate(
        "line_delay", "line_name", "third_worst_delay", "trips", prior_exposure=2
    ),
    GroupRate(
        "period_delay", "period", "third_worst_delay", "trips", prior_exposure=20
    ),
    GroupRate(
        "vehicle_delay", "vehicle_id", "third_worst_delay", "trips", prior_exposure=20
    ),
)


def build_running_trip_snapshots(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Return a snapshot of each trip as of its third measured event. Later stops contribute only schedule data."""
    events = filter_measured_events(stop_events).select(
        "trip_id",
        *TRIP_EVENT_SORT_COLUMNS,
        "passengers_on",
        event_delay_seconds().alias("delay"),
    )
    snapshots = (
        top_per_key(
            events,
            ["trip_id"],
            TRIP_EVENT_SORT_COLUMNS,
            NUM_OBSERVED_EVENTS,
            "event_no",
        )
        .groupBy("trip_id")
        .agg(
            F.min("scheduled").alias("first_scheduled"),
            F.max(struct(*TRIP_EVENT_SORT_COLUMNS)).alias("known"),
            count("*").alias("known_events"),
            min_by("delay", "event_no").alias("first_delay"),
            max_by("delay", "event_no").alias("known_delay"),
            max_by("passengers_on", "event_no").alias("boarding_now"),
        )
        .filter(col("known_events") == NUM_OBSERVED_EVENTS)
    )
    stops_left = count_if(struct(*TRIP_EVENT_SORT_COLUMNS) > col("known")).alias(
        "stops_left"
    )
    schedule = join_lookup(
        stop_events.select("trip_id", *TRIP_EVENT_SORT_COLUMNS),
        snapshots.select("trip_id", "known"),
        ["trip_id"],
    )
    return (
        snapshots.join(
            schedule.groupBy("trip_id").agg(
                stops_left, F.max("scheduled").alias("last_scheduled")
            ),
            "trip_id",
        )
        .join(trips.select("trip_id", "line_name"), "trip_id")
        .withColumn("period", _encode_period(col("first_scheduled")))
    )


def build_delay_dataset(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Build the training and evaluation dataset: trips with six or more measured events, and their ``final_delay``."""
    final_delays = (
        filter_measured_events(stop_events)
        .groupBy("trip_id")
        .agg(
            count("*").alias("events"),
            max_by(event_delay_seconds(), struct(*TRIP_EVENT_SORT_COLUMNS)).alias(
                "final_delay"
            ),
        )
    )
    return build_running_trip_snapshots(trips, stop_events).join(
        final_delays.filter(col("events") >= MIN_TRAINING_EVENTS).drop("events"),
        "trip_id",
    )


def train_delay_model(dataset: DataFrame, model_table: Table) -> None:
    """Train a linear regression on the delay that a trip accumulates after its third measured event."""
    training_df = dataset.withColumn(
        "label", _clip(col("final_delay") - col("known_delay"))
    )
    _fit_and_save_model(
        training_df,
        model_table,
        _DELAY_GAIN_RATES,
        _build_delay_features(),
        LinearRegression(regParam=0.1, solver="normal"),
    )


def predict_delays(snapshots: DataFrame, model_table: Table) -> DataFrame:
    """Add ``predicted_delay`` at the last stop. Falls back to the last known delay if no model exists."""
    if not model_table.exists():
        return snapshots.withColumn("predicted_delay", col("known_delay"))
    model = LinearRegressionModel.load(f"{model_table.latest_folder()}/model")
    predictions = model.transform(
        _with_features(
            snapshots, model_table, _DELAY_GAIN_RATES, _build_delay_features()
        )
    )
    return predictions.select(
        *snapshots.columns,
        (col("known_delay") + col("prediction")).alias("predicted_delay"),
    )


def build_risk_dataset(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Return the trips that have a line, a scheduled departure and events, labelled with ``was_delayed``."""
    events = stop_events.select(
        "trip_id", is_late().alias("late"), event_delay_seconds().alias("delay")
    )
    # A trip is delayed if and only if its third-worst event is late. That delay also measures how close it came.
    labels = (
        top_per_key(
            events, ["trip_id"], [desc("delay")], DELAYED_TRIP_MIN_LATE_EVENTS, "rank"
        )
        .groupBy("trip_id")
        .agg(
            (count_if("late") == DELAYED_TRIP_MIN_LATE_EVENTS).alias("was_delayed"),
            _clip(coalesce(F.min("delay"), lit(0))).alias("third_worst_delay"),
        )
    )
    return _filter_scheduled_trips(trips).join(labels, "trip_id")


def train_risk_model(dataset: DataFrame, model_table: Table) -> None:
    """Train a logistic regression that predicts delayed trips from the history of their line, hour and vehicle."""
    training_df = _with_period(dataset).withColumns(
        {"label": col("was_delayed").cast("double"), "trips": lit(1)}
    )
    _fit_and_save_model(
        training_df,
        model_table,
        _RISK_RATES,
        _build_risk_features(),
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4),
    )


def predict_risks(trips: DataFrame, model_table: Table) -> DataFrame:
    """Add each trip's delay probability as ``risk``, using only timetable data. Defaults to 0.5 if no model exists."""
    if not model_table.exists():
        return trips.withColumn("risk", lit(0.5))
    model = LogisticRegressionModel.load(f"{model_table.latest_folder()}/model")
    predictions = model.transform(
        _with_features(
            _with_period(trips), model_table, _RISK_RATES, _build_risk_features()
        )
    )
    return predictions.select(
        *trips.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def build_ridership_dataset(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Return the trips that have a line and a scheduled departure, with their ``service_date`` and ``boardings``."""
    boardings = stop_events.groupBy("trip_id").agg(
        F.sum("passengers_on").alias("boardings")
    )
    dated_trips = _filter_scheduled_trips(trips).withColumn(
        "service_date", col("scheduled_departure").cast("date")
    )
    return dated_trips.join(boardings, "trip_id", "left").fillna({"boardings": 0})


def train_ridership_model(dataset: DataFrame, model_table: Table) -> None:
    """Fit boardings per trip as a per-line baseline multiplied by a factor for the hour and day type.

    Factors are relative to the mean of each trip's own line, so they do not depend on which lines run when.
    """
    training_df = _with_period(dataset).withColumn(
        "riders", greatest("boardings", lit(0))
    )
    global_mean_df = training_df.agg(coalesce(avg("riders"), lit(0.0)).alias("level"))
    prior = global_mean_df.first().level
    line_means = training_df.groupBy("line_name").agg(avg("riders").alias("line_mean"))
    factor = try_divide(
        F.sum("riders") + 10 * prior, F.sum("line_mean") + 10 * prior
    ).alias("factor")
    level = ((F.sum("riders") + 0.2 * prior) / (F.sum("factor") + 0.2)).alias("level")
    with model_table.commit(replace=True) as commit:
        commit.write(global_mean_df, "overall")
        commit.write(
            join_lookup(training_df, line_means, ["line_name"])
            .groupBy("period")
            .agg(factor),
            "periods",
        )
        weighted_df = join_lookup(
            training_df, commit.read("period int, factor double", "periods"), ["period"]
        )
        commit.write(weighted_df.groupBy("line_name").agg(level), "lines")


def predict_boardings(trips: DataFrame, model_table: Table) -> DataFrame:
    """Add each trip's ``predicted_boardings``, using only timetable data. Unseen lines use the global mean."""
    enriched_df = join_lookup(
        _with_period(trips),
        model_table.read("period int, factor double", "periods"),
        ["period"],
        "left",
    )
    enriched_df = join_lookup(
        enriched_df,
        model_table.read("line_name string, level double", "lines"),
        ["line_name"],
        "left",
    )
    level = coalesce(
        "level", model_table.read("level double", "overall").scalar(), lit(0.0)
    )
    return enriched_df.select(
        *trips.columns,
        (level * coalesce("factor", lit(1.0))).alias("predicted_boardings"),
    )


def _build_delay_features() -> list[Column]:
    stops_left = col("stops_left")
    minutes_left = (
        interval_to_seconds(col("last_scheduled") - col("known.scheduled")) / 60
    )
    return [
        stops_left,
        stops_left * col("line_gain"),
        stops_left * col("period_gain"),
        stops_left * col("line_gain") * col("period_gain"),
        stops_left * _clip(col("known_delay") - col("first_delay")),
        _clip(col("known_delay")),
        _clip(minutes_left, 240),
        _clip(col("boarding_now"), 60),
    ]


def _build_risk_features() -> list[Column]:
    line_delay = col("line_delay")
    period_delay = col("period_delay")
    return [
        col("line_share"),
        line_delay,
        period_delay,
        col("vehicle_delay"),
        line_delay * period_delay,
        line_delay * line_delay,
    ]


def _fit_and_save_model(
    training_df: DataFrame,
    model_table: Table,
    rates: Sequence[GroupRate],
    features: Sequence[Column],
    estimator: Estimator,
) -> None:
    """Fit the group rates and the estimator and save them in one commit. Does nothing if ``training_df`` is empty."""
    if training_df.isEmpty():
        return
    with model_table.commit(replace=True) as commit:
        encoded_df = training_df
        for rate in rates:
            rate_df = rate.fit(training_df)
            commit.write(rate_df, rate.name)
            encoded_df = rate.apply(
                encoded_df, commit.read(rate_df.schema, rate.name), are_examples=True
            )
        features_df = materialize(
            encoded_df.select("label", _assemble_feature_vector(features)), "features"
        )
        estimator.fit(features_df).save(f"{commit.folder}/model")


def _with_features(
    df: DataFrame,
    model_table: Table,
    rates: Sequence[GroupRate],
    features: Sequence[Column],
) -> DataFrame:
    for rate in rates:
        df = rate.apply(df, model_table.read(part=rate.name))
    return df.select("*", _assemble_feature_vector(features))


def _assemble_feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(
        array(*[feature.cast("double") for feature in features])
    ).alias("features")


def _filter_scheduled_trips(trips: DataFrame) -> DataFrame:
    return trips.dropna(subset=["line_name", "scheduled_departure"])


def _with_period(trips: DataFrame) -> DataFrame:
    return trips.withColumn("period", _encode_period(col("scheduled_departure")))


def _encode_period(timestamp: Column) -> Column:
    """Encode the hour of day as 0-23 on weekdays and 24-47 on weekends."""
    return hour(timestamp) + when(weekday(timestamp.cast("date")) >= 5, 24).otherwise(0)


def _clip(value: Column, bound: float = _OUTLIER_SECONDS) -> Column:
    return least(greatest(value, lit(-bound)), lit(bound))
