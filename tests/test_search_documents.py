"""Test that string-based serialization and parsing of search documents match Spark's JSON functions."""

import gzip
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staymix import Settings
from staymix.functions.stay_classes import Band, StayScheme
from staymix.sources.search import BulkIndexWriter
from staymix.streaming.feeds import LiveFeeds, document_schema
from tests.support import (
    HISTORY_STAY_DATES,
    LandingFolder,
    collect_multiset,
    make_bookings,
    executed_plan,
    make_df,
    make_warm_weather,
)

SCHEMA = "doc_id string, name string, nights int, city string, guests bigint"
# Synthetic strings that need escaping, look like JSON, or end near the parser's lookahead limit.
TEXTS = [
    *(f"a{chr(code)}b" for code in range(130)),
    *("x" * length + "é" for length in range(252, 258)),
    *(
        None,
        "",
        "null",
        "\\",
        '","nights":7,"city":"',
        '{"index":',
        "Café \U0001f3e8 , }",
        "long " * 500,
    ),
]
NUMBERS = [(0, 0), (-(2**31), -(2**63)), (2**31 - 1, 2**63 - 1), (None, 1), (1, None)]
DOCUMENTS = [
    *((f"name {text}", text, 1, "Oslo", 2) for text in TEXTS),
    *((str(number), "Inn", 1, text, 2) for number, text in enumerate(TEXTS)),
    *(("numbers", "Inn", nights, "Oslo", guests) for nights, guests in NUMBERS),
]


def make_index_from_lines(spark, folder, *lines):
    index = BulkIndexWriter(spark, str(folder), "stays", SCHEMA)
    index.requests.append_with(
        0, make_df(spark, "value string", zip(lines)).write.format("text")
    )
    return index


def test_documents_round_trip_without_json_scan(spark, tmp_path):
    index = BulkIndexWriter(spark, str(tmp_path), "stays", SCHEMA)
    index.deliver(
        0, make_df(spark, SCHEMA, [*DOCUMENTS, (None, "No id", 1, "Oslo", 2)])
    )
    assert collect_multiset(index.documents()) == Counter(DOCUMENTS)
    assert "FileScan json" not in executed_plan(index.documents())


def test_documents_with_different_schemas_are_read_by_field_name(spark, tmp_path):
    lines = [
        '{ "guests": 2, "doc_id": "a" }',
        '{"doc_id":"b","name":"Inn","nights":1,"city":"Oslo","guests":2,"pets":3}',
        '{"doc_id":"c","name":"Inn","guests":1,"city":"Oslo","nights":2}',
    ]
    expected = [
        ("a", None, None, None, 2),
        ("b", "Inn", 1, "Oslo", 2),
        ("c", "Inn", 2, "Oslo", 1),
    ]
    assert collect_multiset(
        make_index_from_lines(spark, tmp_path, *lines).documents()
    ) == Counter(expected)


def test_truncated_document_raises_on_read(spark, tmp_path):
    # Intentionally malformed: the closing brace is missing.
    index = make_index_from_lines(
        spark,
        tmp_path,
        '{"doc_id":"a","name":"Inn","nights":1,"city":"Oslo","guests":2',
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        index.documents().collect()


def test_documents_support_double_and_boolean_fields(spark, tmp_path):
    schema = "doc_id string, rating double, open boolean"
    index = BulkIndexWriter(spark, str(tmp_path), "stays", schema)
    index.deliver(0, make_df(spark, schema, [("a", 4.5, True)]))
    assert collect_multiset(index.documents()) == {("a", 4.5, True): 1}


def read_request_lines(folder):
    return Counter(
        line
        for file in folder.glob("*/*.gz")
        for line in gzip.decompress(file.read_bytes()).splitlines()
    )


def test_bulk_requests_match_to_json_byte_for_byte(spark, tmp_path):
    # Add a synthetic row containing invalid UTF-8.
    documents = make_df(spark, SCHEMA, DOCUMENTS).union(
        spark.sql("SELECT 'a', string(X'61FF62'), 1, 'Oslo', 2L")
    )
    BulkIndexWriter(spark, str(tmp_path), 'the "stays"', SCHEMA).deliver(0, documents)
    action = (
        """to_json(struct(struct('the "stays"' AS _index, doc_id AS _id) AS index))"""
    )
    lines = documents.selectExpr(
        f"binary({action})",
        "binary(to_json(struct(*), map('ignoreNullFields', 'false')))",
    )
    assert read_request_lines(tmp_path) == Counter(
        bytes(line) for row in lines.collect() for line in row
    )


def test_documents_needing_no_escaping_bypass_to_json(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "to_json", lambda *_: F.lit("{}"))
    index = BulkIndexWriter(spark, str(tmp_path), "stays", SCHEMA)
    index.deliver(0, make_df(spark, SCHEMA, [("a", "Café, Bar", 1, "Oslo", 2)]))
    assert collect_multiset(index.documents()) == {("a", "Café, Bar", 1, "Oslo", 2): 1}


@pytest.mark.parametrize(
    ("label", "checked"),
    [("Short", {"name"}), ('A "short"', {"name", "most_popular_stay_type"})],
)
def test_search_feed_checks_only_columns_that_may_need_escaping(
    spark, tmp_path, monkeypatch, label, checked
):
    seen_columns = set()
    is_valid_utf8 = F.is_valid_utf8
    monkeypatch.setattr(
        F,
        "is_valid_utf8",
        lambda column: seen_columns.add(column) or is_valid_utf8(column),
    )
    settings = Settings(scheme=StayScheme((Band(label, 1, 7),), "Other"))
    feeds = LiveFeeds.from_bookings(
        make_bookings(spark, HISTORY_STAY_DATES), make_warm_weather(spark), settings
    )
    live = make_bookings(
        spark, {"date_time": "2017-01-01"}, {"date_time": "2017-01-02"}
    )
    index = BulkIndexWriter(
        spark, str(tmp_path / "index"), "stays", document_schema(settings)
    )
    documents = feeds.run_search(
        LandingFolder(spark, tmp_path / "in").receive(live),
        str(tmp_path / "checkpoint"),
        index,
    )
    (document,) = documents.collect()
    assert document.most_popular_stay_type == label
    assert re.fullmatch(r"1(:[0-9A-F]+-[0-9A-F]+){2}", document.doc_id)
    assert seen_columns == checked
