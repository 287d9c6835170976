"""Format multimodal conversations as training text.

A turn is rendered as `<s>role`, a newline, its parts in order, and `</s>`. Text parts are inlined, while images, audio
and documents become placeholders such as `<image:1>`, numbered sequentially within the example. Any text that could be
mistaken for a template tag is escaped, so `parse_turns` recovers every turn exactly.
"""

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymix.llm.corpus import get_tokenizer_path
from staymix.llm.token_counts import WordPieceCounter, read_word_pieces
from staymix.sources.scratch import store_and_release
from staymix.sources.shipping import ship_library

PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"
EXAMPLE_SCHEMA = (
    "conv_id long, stretch long, piece int, text string, n_turns long, n_tokens long, "
    "loss_spans array<struct<start long, stop long>>, "
    "attachments array<struct<number int, type string, uri string, start long, n_tokens long>>"
)
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

# Pattern for a template tag after its opening bracket, and the escape sequence for each special character.
_TAG_BODY_PATTERN = r"(?:/?s|(?:image|audio|document):[0-9]+)>"
_ESCAPES = {"<": "&lt;", "&": "&amp;", "\n": "&#10;"}
_UNESCAPES = {code: character for character, code in _ESCAPES.items()}
_ESCAPE_PATTERN = re.compile(f"<(?={_TAG_BODY_PATTERN})|&(?=lt;|amp;|#10;)")
_UNESCAPE_PATTERN = re.compile("|".join(_UNESCAPES))
_TURN_PATTERN = re.compile("<s>([^\n]*)\n(.*?)</s>", re.DOTALL)

_MAX_BATCH_ROWS = 512
_MAX_BATCH_CHARS = 2 << 20


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: _ESCAPES[match[0]], text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted example into one (role, content) pair per turn, keeping placeholders in the content."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


@dataclass(frozen=True)
class MediaTokenCosts:
    """Token costs of encoding attachments, with default sizes for parts that do not specify one."""

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256
    usual_pixels: int = 448
    usual_seconds: float = 30


def _get_size_or_default(part: dict, field: str, default: float) -> float:
    size = part.get(field)
    return size if size is not None and 0 < size < 1 << 31 else default


class _ExampleBuilder:
    """Visits the parts of one example in order, and builds its text, loss spans and attachments."""

    def __init__(self, costs: MediaTokenCosts, trained_roles: frozenset[str]) -> None:
        self.length = 0
        self._costs = costs
        self._trained_roles = trained_roles
        self._written: list[str] = []
        self._pending: list[str] = []
        self._spans: list[tuple[int, int]] = []
        self._attachments: list[tuple] = []
        self._turns = self._expanded = 0
        self._trained = False

    def visit_turn(self, role: str, parts: Iterable[dict]) -> None:
        self._trained = role in self._trained_roles
        self._write("<s>" + escape(role).replace("\n", _ESCAPES["\n"]) + "\n")
        for part in parts:
            self._VISITS.get(part.get("type"), _ExampleBuilder.visit_unknown)(
                self, part
            )
        self._end_text()
        self._write("</s>")
        self._turns += 1

    def visit_text(self, part: dict) -> None:
        self._pending.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        sizes = (
            _get_size_or_default(part, field, self._costs.usual_pixels)
            for field in ("width", "height")
        )
        self._attach(
            "image",
            part,
            math.prod(math.ceil(size / self._costs.patch_pixels) for size in sizes),
        )

    def visit_audio(self, part: dict) -> None:
        seconds = _get_size_or_default(part, "seconds", self._costs.usual_seconds)
        self._attach("audio", part, math.ceil(seconds * self._costs.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document",
            part,
            _get_size_or_default(part, "pages", 1) * self._costs.tokens_per_page,
        )

    def visit_unknown(self, part: dict) -> None:
        (self.visit_text if part.get("uri") is None else self.visit_document)(part)

    _VISITS = {
        "text": visit_text,
        "image": visit_image,
        "audio": visit_audio,
        "document": visit_document,
    }

    def example(self) -> dict:
        """Return the example's column values. `n_tokens` covers tags and attachments; text tokens are added later."""
        return {
            "text": "".join(self._written),
            "n_turns": self._turns,
            "n_tokens": 2 * self._turns + self._expanded,
            "loss_spans": self._spans,
            "attachments": self._attachments,
        }

    def _attach(self, media_type: str, part: dict, n_tokens: int) -> None:
        self._end_text()
        number = len(self._attachments) + 1
        self._attachments.append(
            (number, media_type, part.get("uri"), self.length, n_tokens)
        )
        self._expanded += n_tokens
        self._write(f"<{media_type}:{number}>")

    def _end_text(self) -> None:
        """Flush buffered text parts, escaping them together because a tag could span adjacent parts."""
        text, self._pending = escape("".join(self._pending)), []
        if text and self._trained:
            self._spans.append((self.length, self.length + len(text)))
        self._write(text)

    def _write(self, text: str) -> None:
        self._written.append(text)
        self.length += len(text)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            yield from batch.slice(start, _MAX_BATCH_ROWS).to_pylist()


def _to_record_batches(
    records: Iterator[dict], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for record in records:
        buffer.append(record)
        buffered_chars += len(record.get("text", ""))
        if len(buffer) == _MAX_BATCH_ROWS or buffered_chars >= _MAX_BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add the `parts` column required by `format_chats`, wrapping each turn's `text` in a single text part."""
    return turns.withColumn(
        "parts", F.array(F.struct(F.lit("text").alias("type"), "text"))
    )


def format_chats(
    turns: DataFrame,
    vocabulary: Iterable[str],
    costs: MediaTokenCosts = MediaTokenCosts(),
    trained_roles: Iterable[str] = ("assistant",),
    stretch_turns: int = 1024,
    example_chars: int = 1 << 20,
) -> DataFrame:
    """Format conversation turns as training examples (see `EXAMPLE_SCHEMA`).

    `turns` has the columns `conv_id`, `turn`, `role` and `parts` (with any subset of the `PART_SCHEMA` fields).

    `loss_spans` cover only the text parts of `trained_roles`. Span offsets and each attachment's `start` are in code
    points. `n_tokens` is the sum of the word pieces in roles and text, one token per opening or closing turn tag, and
    the token cost of the attachments.

    A conversation normally produces one example. Very long ones are split at turn boundaries without dropping turns:
    first into ranges of `stretch_turns` turn numbers (`stretch`), which are distributed across tasks, then into chunks
    of about `example_chars` characters (`piece`).

    Null turn numbers sort last, ties are broken by role and content, and duplicate rows are kept as separate turns.
    A null role or text is treated as empty, null parts are skipped, and rows with a null `conv_id` form one
    conversation. A part of unknown type is treated as a document if it has a `uri`, and as text otherwise.
    """
    spark = turns.sparkSession
    ship_library(spark)
    counter_bc = spark.sparkContext.broadcast(WordPieceCounter(vocabulary))
    trained_role_set = frozenset(trained_roles)
    arrow_schema = to_arrow_schema(StructType.fromDDL(EXAMPLE_SCHEMA))

    def build_examples(records: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, range_index), range_turns in groupby(
            records, itemgetter("conv_id", "stretch")
        ):
            key = {"conv_id": conv_id, "stretch": range_index, "piece": 0}
            builder = _ExampleBuilder(costs, trained_role_set)
            for turn in range_turns:
                if builder.length >= example_chars:
                    yield key | builder.example()
                    key["piece"], builder = key["piece"] + 1, _ExampleBuilder(
                        costs, trained_role_set
                    )
                builder.visit_turn(
                    turn["role"] or "", filter(None, turn["parts"] or ())
                )
            yield key | builder.example()

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _to_record_batches(
            build_examples(_iter_records(batches)), arrow_schema
        ):
            text_counts = counter_bc.value.count_texts(
                pc.replace_substring_regex(batch["text"], f"<{_TAG_BODY_PATTERN}", " ")
            )
            n_tokens = pc.add(batch["n_tokens"], text_counts.field("n_tokens"))
            yield batch.set_column(
                arrow_schema.get_field_index("n_tokens"), "n_tokens", n_tokens
            )

    range_index = F.floor(F.coalesce("turn", F.lit(0)) / stretch_turns)
    df = turns.select(F.col("conv_id").cast("long"), "turn", "role", "parts")
    # Assign unnumbered turns to their conversation's last range, which is computed without shuffling any text.
    last_ranges = (
        df.filter("turn IS NOT NULL")
        .groupBy(F.col("conv_id").alias("of"))
        .agg(F.max(range_index).alias("stretch"))
    )
    unnumbered_turns = (
        df.filter("turn IS NULL")
        .join(last_ranges, F.expr("conv_id <=> of"), "left")
        .drop("of")
    )
    return (
        df.filter("turn IS NOT NULL")
        .withColumn("stretch", range_index)
        .unionByName(unnumbered_turns.fillna(0, "stretch"))
        .repartition("conv_id", "stretch")
        .sortWithinPartitions(
            "conv_id",
            "stretch",
            F.asc_nulls_last("turn"),
            F.asc_nulls_last("role"),
            "parts",
        )
        .mapInArrow(format_partition, EXAMPLE_SCHEMA)
    )


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Parse formatted examples and return per-conversation counts and SHA-256 digests to validate against the source.

    `turns_sha256` hashes each turn's role and content, each followed by a newline. `loss_sha256` and `loss_chars` cover
    the unescaped text in the loss spans. Hashing is sequential, so one task streams all of a conversation's examples.
    """
    ship_library(examples.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def compute_digests(records: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_examples in groupby(records, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for example in conv_examples:
                formatted_chars += len(example["text"])
                for role, content in parse_turns(example["text"]):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in example["loss_spans"]:
                    loss_text = unescape(example["text"][span["start"] : span["stop"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield dict(
                zip(
                    arrow_schema.names,
                    (
                        conv_id,
                        n_turns,
                        turns_hash.hexdigest(),
                        loss_chars,
                        loss_hash.hexdigest(),
                        formatted_chars,
                    ),
                )
            )

    sorted_df = examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "piece"
    )
    projected_df = sorted_df.select("conv_id", "text", "loss_spans")
    return projected_df.mapInArrow(
        lambda batches: _to_record_batches(
            compute_digests(_iter_records(batches)), arrow_schema
        ),
        _DIGEST_SCHEMA,
    )


def round_trip_chats(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations with the production vocabulary, store the examples and return their digests."""
    examples = format_chats(
        with_text_parts(conversations),
        read_word_pieces(get_tokenizer_path("piece_bpe_32k.model")),
    )
    return compute_conversation_digests(store_and_release(examples, "chat-examples"))
