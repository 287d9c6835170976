"""End-to-end reporting pipeline: the history report followed by the three live feeds."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.stay_classes import MOST_POPULAR
from staymix.operators.counts import sum_columns
from staymix.operators.stays import history_windows
from staymix.plans.history.reports import write_report
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.avro import read_avro, stream_avro
from staymix.sources.filesystem import FileSystem
from staymix.sources.replay import write_landing_files
from staymix.sources.schemas import BOOKING_SCHEMA
from staymix.sources.scratch import new_scratch_path, store
from staymix.sources.search import BulkIndexWriter, ElasticsearchIndex, SearchIndex
from staymix.sources.tables import Tables, read_table
from staymix.streaming.feeds import DEFAULT_INDEX, LiveFeeds, document_schema


@dataclass(frozen=True)
class Locations:
    """Input and output locations for a pipeline run.

    Attributes:
        bookings: The landing directory for Avro booking files.
        weather: The path to the Parquet weather table.
        output: The parent directory of `report`, `snapshot`, `console` and `search`.
        checkpoints: The checkpoint root, with one subdirectory per feed. Reuse it with the same `output` to resume.
        index: The name of the search index.
        search_nodes: Elasticsearch nodes as `host:port`. If unset, documents are written to bulk request files.
    """

    bookings: str
    weather: str
    output: str
    checkpoints: str
    index: str = DEFAULT_INDEX
    search_nodes: str | None = None


def _create_search_index(
    spark: SparkSession, locations: Locations, settings: Settings
) -> SearchIndex:
    if locations.search_nodes:
        return ElasticsearchIndex(spark, locations.search_nodes, locations.index)
    return BulkIndexWriter(
        spark, f"{locations.output}/search", locations.index, document_schema(settings)
    )


def _require_checkpoints(spark: SparkSession, locations: Locations) -> None:
    """Raise if a feed has existing output but no checkpoint, as new batches would be treated as already committed."""
    output_fs = FileSystem(spark, locations.output)
    checkpoint_fs = FileSystem(spark, locations.checkpoints)
    for feed in ("console", "search"):
        if output_fs.find(locations.output, f"{feed}/*") and not checkpoint_fs.find(
            locations.checkpoints, f"{feed}/*"
        ):
            raise ValueError(
                f"{locations.output}/{feed} was written under other checkpoints than {locations.checkpoints}"
            )


def run_all(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the four jobs sequentially and return row counts and counter totals per job and most popular class."""
    _require_checkpoints(spark, locations)
    weather = read_table(spark, locations.weather)
    history = store(
        history_windows(read_avro(spark, locations.bookings), weather, settings),
        "history",
    )
    report = write_report(history, f"{locations.output}/report", settings)

    feeds = LiveFeeds(history, weather, settings)
    bookings = stream_avro(spark, locations.bookings, BOOKING_SCHEMA)
    snapshot = feeds.run_snapshot(
        bookings, f"{locations.checkpoints}/snapshot", f"{locations.output}/snapshot"
    )
    console = feeds.run_console(
        bookings, f"{locations.checkpoints}/console", f"{locations.output}/console"
    )
    search = feeds.run_search(
        bookings,
        f"{locations.checkpoints}/search",
        _create_search_index(spark, locations, settings),
    )

    outputs = {
        "batch_report": report,
        "stream_snapshot": snapshot,
        "stream_console_feed": console,
        "stream_search_feed": search,
    }
    counters = settings.scheme.counters
    labelled = (
        df.select(F.lit(job).alias("job"), MOST_POPULAR, *counters)
        for job, df in outputs.items()
    )
    combined = reduce(DataFrame.unionByName, labelled)
    return combined.groupBy("job", MOST_POPULAR).agg(
        F.count("*").alias("row_count"), *sum_columns(counters)
    )


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history report and the three live feeds sequentially on the same input and return their totals."""
    tables = Tables(spark, data_dir)
    locations = Locations(
        bookings=write_landing_files(tables.bookings),
        weather=tables.path("hotel_weather"),
        output=new_scratch_path(spark, "output"),
        checkpoints=new_scratch_path(spark, "checkpoints"),
    )
    return run_all(spark, locations)
