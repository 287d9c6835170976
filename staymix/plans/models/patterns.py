"""Association rules from combinations of booking features to stay classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.numbers import literal_map
from staymix.functions.stay_classes import STAY_CLASSES
from staymix.operators.counts import booking_counters, sum_columns
from staymix.session import get_shuffle_partitions
from staymix.sources.scratch import store
from staymix.sources.tables import Tables

FEATURE_COLUMNS = [
    "channel",
    "is_mobile",
    "is_package",
    "posa_continent",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_destination_type_id",
]


def _mask_rare_values(profiles: DataFrame, min_bookings: int) -> DataFrame:
    """Set feature values below the minimum support to null, and merge the profiles that become identical."""
    values = profiles.withColumn("bookings", STAY_CLASSES.stays()).unpivot(
        "bookings", FEATURE_COLUMNS, "trait", "value"
    )
    totals = values.groupBy("trait", "value").agg(F.sum("bookings").alias("bookings"))
    # Safe to collect: at 1% minimum support, each feature has at most 100 frequent values.
    frequent = totals.filter(F.col("bookings") >= min_bookings).collect()
    masked_columns = (
        F.when(
            F.col(name).isin([row.value for row in frequent if row.trait == name]),
            F.col(name),
        ).alias(name)
        for name in FEATURE_COLUMNS
    )
    return profiles.groupBy(*masked_columns).agg(
        *sum_columns(STAY_CLASSES.class_counters)
    )


def _expand_feature_subsets(profiles: DataFrame) -> DataFrame:
    """Explode each profile into one row per subset of its features, with the excluded features set to null."""
    subsets = profiles.repartition(
        get_shuffle_partitions(profiles.sparkSession), F.xxhash64(*FEATURE_COLUMNS)
    )
    for name in FEATURE_COLUMNS:
        subsets = subsets.withColumn(
            name, F.explode(F.array_distinct(F.array(name, F.lit(None))))
        )
    return subsets


def mine_association_rules(
    bookings: DataFrame, min_support_percent: int = 1, min_confidence: float = 0.5
) -> DataFrame:
    """Return all rules from a feature set to a stay class that meet `min_support_percent` and `min_confidence`.

    Bookings are first aggregated into profiles, one row per distinct combination of feature values, so only the
    profiles need to be expanded into subsets.
    """
    sums = sum_columns(STAY_CLASSES.class_counters)
    profiles = store(
        booking_counters(bookings).groupBy(FEATURE_COLUMNS).agg(*sums), "profiles"
    )
    class_totals = {
        label: count or 0
        for count, label in profiles.agg(*sums).select(STAY_CLASSES.pairs()).first()[0]
    }
    total_bookings = sum(class_totals.values())
    min_bookings = -(-total_bookings * min_support_percent // 100)

    antecedent = F.concat_ws(
        ",",
        *(
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in FEATURE_COLUMNS
        ),
    )
    class_counts = F.inline(STAY_CLASSES.pairs()).alias("bookings", "stay_class")
    class_total = literal_map(class_totals)[F.col("stay_class")]
    return (
        _expand_feature_subsets(_mask_rare_values(profiles, min_bookings))
        .groupBy(FEATURE_COLUMNS)
        .agg(*sums)
        .select(
            antecedent.alias("traits"),
            STAY_CLASSES.stays().alias("with_traits"),
            class_counts,
        )
        .withColumn("confidence", F.col("bookings") / F.col("with_traits"))
        .filter((F.col("traits") != "") & (F.col("bookings") >= min_bookings))
        .filter(F.col("confidence") >= min_confidence)
        .select("traits", "stay_class", "bookings", "confidence")
        .withColumn("lift", F.col("confidence") / (class_total / total_bookings))
    )


def booking_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent combinations of booking features that predict a stay class."""
    return mine_association_rules(Tables(spark, data_dir).bookings)
