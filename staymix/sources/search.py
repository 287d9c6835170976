"""Search index sinks. The `doc_id` column is used as the document ID."""

import json
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from staymix.functions.json_lines import (
    is_flat_schema,
    is_plain_record,
    parse_records,
    json_record_parts,
)
from staymix.sources.committed import AppendLog

# Each file is one gzip-encoded request, well below the server's default 100 MB limit.
_BULK_WRITE_OPTIONS = {
    "maxRecordsPerFile": 100_000,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}
_INDEX_ACTION = '{"index":'


class SearchIndex(Protocol):
    def deliver(self, batch_id: int, documents_df: DataFrame) -> None:
        """Index one micro-batch. Must be idempotent: a retry adds no documents."""

    def documents(self) -> DataFrame:
        """Return all documents written so far."""


def _action_line(operation: str, index: str) -> Column:
    metadata = F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id"))
    return F.to_json(F.struct(metadata.alias(operation)))


def _index_entry(documents_df: DataFrame, index: str) -> Column:
    """Build a document's action and source lines as one string, so they are never split across files."""
    schema = StructType(
        [documents_df.schema["doc_id"], *documents_df.drop("doc_id").schema]
    )
    source = F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"})
    entry = F.concat_ws("\n", _action_line("index", index), source)
    if not is_flat_schema(schema) or schema["doc_id"].dataType != StringType():
        return entry
    action_prefix = (
        _INDEX_ACTION
        + '{"_index":'
        + json.dumps(index, ensure_ascii=False)
        + ',"_id":"'
    )
    fast_path_entry = F.concat(
        F.lit(action_prefix), "doc_id", F.lit('"}}\n'), *json_record_parts(schema)
    )
    return F.when(is_plain_record(schema), fast_path_entry).otherwise(entry)


class BulkIndexWriter:
    """Writes Bulk API request files for environments that cannot connect to the index directly."""

    def __init__(self, spark: SparkSession, path: str, index: str, schema: str) -> None:
        self._schema = StructType.fromDDL(schema)
        schema_and_format = (
            ("value string", "text")
            if is_flat_schema(self._schema)
            else (schema, "json")
        )
        self.requests = AppendLog(spark, path, *schema_and_format)
        self._index = index

    def deliver(self, batch_id: int, documents_df: DataFrame) -> None:
        entries_df = documents_df.select(
            _index_entry(documents_df, self._index).alias("value")
        )
        self.requests.append_with(
            batch_id, entries_df.write.format("text").options(**_BULK_WRITE_OPTIONS)
        )

    def documents(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read documents from the given batches (all by default), skipping action lines, which have no `doc_id`."""
        lines_df = self.requests.read(batch_ids)
        if is_flat_schema(self._schema):
            lines_df = parse_records(
                lines_df.filter(~F.col("value").startswith(_INDEX_ACTION)), self._schema
            )
        return lines_df.filter(F.isnotnull("doc_id"))


class BulkChangeWriter:
    """Writes Bulk API request files that upsert and delete documents. The files must be sent in batch order."""

    def __init__(self, spark: SparkSession, path: str, index: str, schema: str) -> None:
        line_schema = (
            f"doc_id string, action string, {schema}, delete struct<_id: string>"
        )
        self._requests = AppendLog(spark, path, line_schema, file_format="json")
        self._index = index

    def deliver(self, batch_id: int, changes_df: DataFrame, delivery_name: str) -> None:
        """Write a batch of changes idempotently. Each row has a `doc_id`, an `action` and the document fields."""
        delete_entry = _action_line("delete", self._index)
        entry = F.when(F.col("action") == "delete", delete_entry).otherwise(
            _index_entry(changes_df, self._index)
        )
        writer = changes_df.select(
            entry.alias("value"), F.lit(delivery_name).alias("delivery")
        ).write.partitionBy("delivery")
        self._requests.append_with(
            batch_id, writer.format("text").options(**_BULK_WRITE_OPTIONS)
        )

    def actions(self) -> DataFrame:
        """Return all actions written so far with their `delivery` name. Deletes have a `doc_id` but no document fields."""
        delivery_col = F.url_decode(
            F.url_decode(
                F.regexp_extract(F.input_file_name(), "delivery=([^/]*)/[^/]*$", 1)
            )
        )
        delete_defaults = {
            "action": F.coalesce("action", F.lit("delete")),
            "doc_id": F.coalesce("doc_id", "delete._id"),
        }
        lines_df = (
            self._requests.read()
            .withColumn("delivery", delivery_col)
            .withColumns(delete_defaults)
        )
        return lines_df.filter(F.isnotnull("doc_id")).drop("delete")


class ElasticsearchIndex:
    """A live index accessed from the executors. Requires the elasticsearch-spark connector on the classpath."""

    CONNECTOR = "org.elasticsearch.spark.sql"

    def __init__(
        self,
        spark: SparkSession,
        nodes: str,
        index: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self.options = {
            "es.nodes": nodes,
            "es.resource": index,
            "es.nodes.wan.only": "true",
            "es.index.auto.create": "true",
            "es.mapping.id": "doc_id",
            "es.mapping.date.rich": "false",
            **(options or {}),
        }

    def deliver(self, batch_id: int, documents_df: DataFrame) -> None:
        documents_df.write.save(format=self.CONNECTOR, mode="append", **self.options)

    def documents(self) -> DataFrame:
        return self._spark.read.load(format=self.CONNECTOR, **self.options)
