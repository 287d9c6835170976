"""Date-partitioned lookup tables with partition pruning for each micro-batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymix.sources.scratch import new_scratch_path

_NULL_DATE_PARTITION = -(2**31)


def _week_number(day: Column) -> Column:
    return F.coalesce(F.floor(F.unix_date(day) / 7), F.lit(_NULL_DATE_PARTITION)).alias(
        "week"
    )


class WeekPartitionedTable:
    """A scratch table partitioned by the week of a date column. Null dates get their own partition."""

    def __init__(self, df: DataFrame, day: Column, label: str) -> None:
        path = new_scratch_path(df.sparkSession, label)
        with_week_df = df.select("*", _week_number(day))
        with_week_df.hint("rebalance", "week").write.partitionBy("week").parquet(path)
        self._rows = df.sparkSession.read.schema(with_week_df.schema).parquet(path)

    def beside(self, batch_df: DataFrame, day: Column) -> DataFrame:
        """Read the partitions for the weeks present in `batch_df`. Only week numbers are collected to the driver."""
        weeks = [
            week for (week,) in batch_df.select(_week_number(day)).distinct().collect()
        ]
        return self._rows.filter(F.col("week").isin(weeks)).drop("week")
