"""Count WordPiece tokens in linear time, without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie with a failure link on
every node. The paper stores the tokens emitted when a link is followed (failure pops); here only their count is stored.
"""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from staymix.llm.corpus import read_corpus_table, get_tokenizer_path
from staymix.llm.tasks import apply_text_udf, with_struct_fields
from staymix.llm.words import Words, to_python_list

# The subword continuation prefix, punctuation (each character is a separate word), and non-ASCII whitespace.
CONTINUATION_PREFIX = "##"
_PUNCTUATION = r"([\pP[:punct:]])"
_SPACES = r"[\pZ\x85]+"

_WORD_START, _PIECE_START, _NOWHERE = 0, 1, -1
_COUNTS_SCHEMA = "n_words long, n_tokens long, n_unknown long"


def read_word_pieces(path: str) -> list[str]:
    """Load a vocabulary in WordPiece notation from a tokenizer file or a text file with one token per line.

    A `.json` file must contain a WordPiece model. For a SentencePiece `.model`, pieces with the whitespace marker
    become word-initial tokens and the rest become continuation tokens; single characters can be either.
    """
    if path.endswith(".json"):
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise ValueError(f"{path} does not hold a word-piece vocabulary")
        return list(model["vocab"])
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    initial = [
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    ]
    continuing = [
        CONTINUATION_PREFIX + piece for piece in pieces if not piece.startswith("▁")
    ]
    return [piece for piece in dict.fromkeys(initial + continuing) if piece]


class WordPieceCounter:
    """Counts the tokens in a word under greedy longest-match-first tokenization, in one pass over its characters."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._link = [_NOWHERE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for char, child in self._edges[parent].items():
                failure = (
                    (_PIECE_START, 1)
                    if child in terminal_nodes
                    else self._inherited(parent, char)
                )
                self._link[child], self._popped[child] = failure
                queue.append(child)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _PIECE_START if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _inherited(self, parent: int, char: str) -> tuple[int, int]:
        """Return the failure link and pop count of a non-terminal node.

        Follows the parent's failure links until it reaches a node with an edge for `char`.
        """
        node = self._link[parent]
        pop_count = self._popped[parent]
        while node != _NOWHERE and char not in self._edges[node]:
            node, pop_count = self._link[node], pop_count + self._popped[node]
        return (
            (_NOWHERE, 0) if node == _NOWHERE else (self._edges[node][char], pop_count)
        )

    def count(self, word: str) -> int:
        """Return the number of tokens in the word, or 0 if it cannot be tokenized with this vocabulary."""
        edges = self._edges
        failure_links = self._link
        pop_counts = self._popped
        node, num_tokens = _WORD_START, 0
        for char in word:
            while char not in edges[node]:
                node, num_tokens = failure_links[node], num_tokens + pop_counts[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][char]
        while node > _PIECE_START:
            node, num_tokens = failure_links[node], num_tokens + pop_counts[node]
        return num_tokens if node == _PIECE_START else 0

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        """Return `n_words`, `n_tokens` and `n_unknown` for each text."""
        chunks = Words.between_spaces(texts)
        spaced = pc.replace_substring_regex(chunks.vocabulary, _PUNCTUATION, r" \1 ")
        words = chunks.resplit(pc.split_pattern_regex(spaced, _SPACES))
        token_counts = np.fromiter(
            map(self.count, to_python_list(words.vocabulary)), np.int64
        )
        counts = [
            words.lengths,
            words.totals(np.maximum(token_counts, 1)),
            words.totals(token_counts == 0),
        ]
        return pa.StructArray.from_arrays(counts, ["n_words", "n_tokens", "n_unknown"])


def with_token_counts(documents: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add or replace the `n_words`, `n_tokens` and `n_unknown` columns, without a shuffle.

    Texts are split on whitespace, and each punctuation character is a separate word. A word that cannot be tokenized
    counts as one unknown token. There is no maximum word length, and case is preserved. All three counts are 0 for a
    null or empty text.
    """
    spark = documents.sparkSession
    counter = spark.sparkContext.broadcast(WordPieceCounter(pieces))
    counts = apply_text_udf(
        spark, lambda texts: counter.value.count_texts(texts), _COUNTS_SCHEMA
    )
    return with_struct_fields(documents, counts)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, tokens and unknown words in each document, using a public 32,000-token vocabulary."""
    pieces = read_word_pieces(get_tokenizer_path("piece_bpe_32k.model"))
    return with_token_counts(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), pieces
    ).drop("text")
