"""Fast JSON Lines serialization and parsing for large numbers of small records.

Spark's JSON functions create a generator or parser for every row. A record of integers and strings that need no
escaping fits a fixed template, so string functions can build and parse it faster.
All other records fall back to Spark's JSON functions, so the result is the same either way.
"""

import json
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

# Java regexes use a lookup table for individually listed characters, which is several times faster than a range.
_NEEDS_ESCAPE_PATTERN = (
    "[" + "".join(rf"\x{code:02x}" for code in [*range(32), *b'"\\']) + "]"
)
_PLAIN_METADATA_KEY = "plain_text"

# Maximum bytes to scan for the end of a value. Records with longer values fall back to Spark's parser.
_TEXT_BYTES, _NUMBER_BYTES = 256, 21


def is_plain(text: str) -> bool:
    """Check that a string needs no JSON escaping."""
    return not re.search(_NEEDS_ESCAPE_PATTERN, text)


def mark_plain_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Mark columns to skip the per-row escape check. The caller guarantees that all values satisfy `is_plain`."""
    return df.select(
        *(
            (
                F.col(c).alias(c, metadata={_PLAIN_METADATA_KEY: True})
                if c in columns
                else c
            )
            for c in df.columns
        )
    )


def is_flat_schema(schema: StructType) -> bool:
    """Check that every field has a string or integral type."""
    return all(
        field.dataType == StringType() or isinstance(field.dataType, IntegralType)
        for field in schema
    )


def _json_template_parts(schema: StructType) -> list[str]:
    """Return the literal JSON prefix of each field value, followed by the record's closing suffix."""
    quotes = ['"' if field.dataType == StringType() else "" for field in schema]
    separators = ["{", *(f"{quote}," for quote in quotes)]
    keys = (json.dumps(name, ensure_ascii=False) for name in schema.names)
    return [
        *(f"{sep}{key}:{quote}" for sep, key, quote in zip(separators, keys, quotes)),
        f"{quotes[-1]}}}",
    ]


def is_plain_record(schema: StructType) -> Column:
    """Check that a row with a flat schema has no nulls and needs no escaping."""
    cols_to_check = (
        field.name
        for field in schema
        if field.dataType == StringType() and _PLAIN_METADATA_KEY not in field.metadata
    )
    plain_checks = (
        F.is_valid_utf8(name) & ~F.col(name).rlike(_NEEDS_ESCAPE_PATTERN)
        for name in cols_to_check
    )
    return reduce(and_, [*map(F.isnotnull, schema.names), *plain_checks])


def json_record_parts(schema: StructType) -> list[Column]:
    """Return string columns that concatenate to a row's JSON object. The row must satisfy `is_plain_record`."""
    *prefixes, suffix = map(F.lit, _json_template_parts(schema))
    values = (F.col(name).cast("string") for name in schema.names)
    return [*(part for pair in zip(prefixes, values) for part in pair), suffix]


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON object in each `value` using a flat schema. A line that is not a complete object fails the job."""
    template_parts = _json_template_parts(schema)
    offset = F.col("end")
    matches_template = F.col("fits")
    values = []
    # Binary values can be sliced directly at an offset, whereas strings are scanned from the first character.
    line = F.coalesce("value", F.lit("")).cast("binary")
    df = lines.select(
        line.alias("line"), F.lit(1).alias("end"), F.lit(True).alias("fits")
    )
    for i, (field, prefix, suffix) in enumerate(
        zip(schema, map(str.encode, template_parts), template_parts[1:])
    ):
        is_string = field.dataType == StringType()
        value = F.col(f"value_{i}")
        lookahead = F.substring(
            "line", offset + len(prefix), _TEXT_BYTES if is_string else _NUMBER_BYTES
        ).cast("string")
        has_prefix = F.substring("line", offset, len(prefix)) == F.lit(prefix)
        is_plain_value = ~value.contains("\\") if is_string else value != "null"
        if suffix == "}":
            # A trailing numeric field is read up to the closing brace, so it would include any extra fields.
            is_plain_value &= ~value.contains(",")
        df = df.withColumn(f"value_{i}", F.substring_index(lookahead, suffix[0], 1))
        df = df.withColumns(
            {
                "end": offset + len(prefix) + F.octet_length(value),
                "fits": matches_template & (has_prefix & is_plain_value),
            }
        )
        values.append(value.cast(field.dataType).alias(field.name))
    has_suffix = F.substring("line", offset, len(template_parts[-1]) + 1) == F.lit(
        template_parts[-1].encode()
    )

    # Use `parse_json` because `from_json` would disable whole-stage code generation.
    fallback = F.parse_json(F.col("line").cast("string")).cast(schema)
    # `inline` blocks predicate pushdown. A pushed-down predicate would double in size with each field's projection.
    return df.select(
        F.inline(
            F.array(
                F.when(matches_template & has_suffix, F.struct(*values)).otherwise(
                    fallback
                )
            )
        )
    )
