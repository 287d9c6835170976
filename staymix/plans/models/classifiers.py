"""Predict a booking's stay class or cancellation from features available at booking time."""

from collections import defaultdict

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.numbers import literal_map, total, zero_if_null
from staymix.functions.stay_classes import STAY_CLASSES
from staymix.operators.bookings import (
    filter_not_null,
    is_family,
    is_history,
    lead_days,
    parse_bookings,
)
from staymix.operators.joins import lookup_join
from staymix.operators.versions import first_cancellations
from staymix.sources.scratch import spooled
from staymix.sources.tables import Tables


def booking_features() -> dict[str, Column]:
    """Return the integer-encoded categorical features of a parsed booking. None depends on the check-out date."""
    features = {
        "lodging": F.col("srch_destination_type_id"),
        "package": F.col("is_package"),
        "channel": F.col("channel"),
        "mobile": F.col("is_mobile"),
        "family": is_family(),
        "rooms": F.col("srch_rm_cnt") > 1,
        "lead": F.floor(2 * F.log2(lead_days() + 1)),
        "any": F.lit(1),
    }
    return {name: value.cast("int") for name, value in features.items()}


class BookingClassifier:
    """Logistic regression on `booking_features`. Null or unseen feature values do not contribute to the score.

    Bookings with identical features and label are aggregated into one weighted example, so the solver iterates over
    the distinct combinations and the bookings are scanned only once.

    Args:
        bookings: Parsed bookings to train on.
        label: Zero-based class index of each booking.
        max_iterations: Iteration limit for the solver. Reaching it raises a `RuntimeError`.
    """

    def __init__(
        self,
        bookings: DataFrame,
        label: Column,
        classes: int,
        max_iterations: int = 1000,
    ) -> None:
        spark = bookings.sparkSession
        features = booking_features()
        counts = (
            bookings.withColumns(features)
            .groupBy(*features, label.cast("double").alias("label"))
            .count()
        )
        # Add one featureless example per class so every class is represented, even with no training data.
        prior = spark.range(classes).selectExpr(
            "double(id) AS label", "1 AS any", "1L AS count"
        )
        tokens = F.array_compact(
            F.array(
                *(
                    F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
                    for name in features
                )
            )
        )
        examples = counts.unionByName(prior, allowMissingColumns=True).select(
            tokens.alias("tokens"), "label", "count"
        )
        estimator = LogisticRegression(
            family="multinomial", weightCol="count", regParam=1e-4, tol=1e-4
        )
        with spooled(spark, examples.hint("rebalance")) as train_df:
            vocab_size = train_df.select(F.explode("tokens")).distinct().count()
            vectorizer = CountVectorizer(
                inputCol="tokens", outputCol="features", vocabSize=vocab_size
            )
            encoder, model = (
                Pipeline(stages=[vectorizer, estimator.setMaxIter(max_iterations)])
                .fit(train_df)
                .stages
            )
        if model.summary.totalIterations >= max_iterations:
            raise RuntimeError(
                f"the regression did not converge in {max_iterations} iterations"
            )
        self._values = [token.split("=") for token in encoder.vocabulary]
        self._weights = model.coefficientMatrix.toArray().tolist()
        self._intercepts = model.interceptVector.toArray().tolist()

    def _margin(self, weights: list[float], intercept: float) -> Column:
        weights_by_feature: dict[str, dict[int, float]] = defaultdict(dict)
        for (feature, value), weight in zip(self._values, weights):
            weights_by_feature[feature][int(value)] = weight
        terms = (
            zero_if_null(literal_map(lookup)[F.col(feature)])
            for feature, lookup in weights_by_feature.items()
        )
        return total(terms) + intercept

    def score(self, bookings: DataFrame) -> DataFrame:
        """Score parsed bookings, adding an array of per-class `odds` and the most likely class as `prediction`.

        The weights are applied as column expressions, which is many times faster than building a vector per row.
        """
        odds = F.array(
            *(
                F.exp(self._margin(*class_params))
                for class_params in zip(self._weights, self._intercepts)
            )
        )
        scored = bookings.withColumns(booking_features()).select(
            *bookings.columns, odds.alias("odds")
        )
        return scored.withColumn(
            "prediction",
            (F.array_position("odds", F.array_max("odds")) - 1).cast("int"),
        )


def predict_stay_classes(bookings: DataFrame) -> DataFrame:
    """Train on historical bookings with a valid stay length and predict the class of each non-historical booking."""
    labels = [band.label for band in STAY_CLASSES.bands]
    parsed = parse_bookings(bookings)
    train_df = parsed.filter(
        is_history() & (F.col("stay_class") != STAY_CLASSES.fallback)
    )
    model = BookingClassifier(
        train_df, F.array_position(F.lit(labels), F.col("stay_class")) - 1, len(labels)
    )
    return model.score(parsed.filter(~is_history())).select(
        "id",
        F.col("stay_class").alias("actual_class"),
        F.get(F.lit(labels), "prediction").alias("predicted_class"),
    )


def predict_cancellations(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Train on historical bookings and return the predicted `risk` and actual `cancelled` flag for the rest."""
    outcomes = lookup_join(
        parse_bookings(filter_not_null(bookings, "id")),
        first_cancellations(changes),
        "id",
        "left",
    )
    labeled = outcomes.withColumn("cancelled", F.isnotnull("cancelled_at"))
    model = BookingClassifier(
        labeled.filter(is_history()), F.col("cancelled"), classes=2
    )
    scored = model.score(labeled.filter(~is_history()))
    return scored.selectExpr("id", "cancelled", "odds[1] / (odds[0] + odds[1]) AS risk")


def stay_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking outside 2016 with its actual stay class and the one predicted without its check-out date."""
    return predict_stay_classes(Tables(spark, data_dir).bookings)


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each booking outside 2016 with a model trained on 2016 check-ins."""
    tables = Tables(spark, data_dir)
    return predict_cancellations(tables.bookings, tables.booking_changes)
