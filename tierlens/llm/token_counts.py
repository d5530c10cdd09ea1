"""Count BPE tokens with a finite-state transducer, without materializing the tokens or shuffling.

The vocabulary is compiled into a deterministic transducer whose transitions output token counts. Each task concatenates
its distinct words and splits the result into fixed-size chunks, regardless of word boundaries. Each chunk is converted
independently into a map from entry state to exit state and token count, and a prefix scan composes the maps.
"""

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.arrays import flatten, sum_per_row
from tierlens.llm.corpus import map_batches, slices, encode_utf8
from tierlens.llm.vocabulary import (
    END_OF_WORD_OFFSET,
    NO_TOKEN,
    TEXT_BATCH_BYTES,
    RunCache,
    Vocabulary,
    mark_end_of_word,
    broadcast_vocabulary,
)

T = TypeVar("T")
State = tuple[tuple[str, int, int], ...]

WORD_BOUNDARY_STATE: State = (("", NO_TOKEN, 0),)

# State codes are multiples of the alphabet size, so adding a symbol or a count packs both into a single integer.
ALPHABET_SIZE = 2 * END_OF_WORD_OFFSET
SPECIAL_SYMBOL = ALPHABET_SIZE - 1
START_STATE = 0
CHUNK_SYMBOLS = 512
REMEMBERED_TRANSITIONS = 500_000


def count_tokens(
    documents: DataFrame, tokenizer: str | Path, limit: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per row. Counts match the tokenizers library.

    Null texts are treated as empty. No special tokens are added, and one that appears in the text counts as a single
    token. A task needs memory for several times the size of a text.
    """
    vocab_broadcast = broadcast_vocabulary(documents.sparkSession, tokenizer)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        cache = RunCache(Transducer(Vocabulary(**vocab_broadcast.value)).count)
        for batch in slices(batches, size=TEXT_BATCH_BYTES):
            counts, runs = cache.apply(batch["text"])
            totals = sum_per_row(np.array(counts, np.int64)[runs.values], runs.offsets)
            yield [batch["doc_id"], np.diff(flatten(batch["text"]).offsets), totals]

    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    counts_df = map_batches(
        texts, count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


class StateMap(NamedTuple):
    """A chunk's mapping from any entry state to an exit state and token count.

    A word boundary resets the transducer, so only ``head`` (the symbols through the first boundary) depends on the entry
    state. The rest emits a fixed ``count`` and ends in a fixed ``exit`` state, which is None if there is no boundary.
    """

    head: list[int]
    count: int
    exit: State | None


class Transducer(dict):
    """Lazily compiled transition table from (state + symbol) to (next state + emitted token count).

    A state lists the candidate partial tokens, each as its prefix, the previous token, and the number of preceding
    tokens not yet emitted. A token is emitted once every candidate has counted it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self._vocabulary = vocabulary
        self._forget()

    def count(self, runs: list[bytes]) -> list[int]:
        """Return the number of tokens in each run of text."""
        words_per_run = (self._vocabulary.split(run) for run in runs)
        encoded_runs = [
            "".join(
                [
                    mark_end_of_word(word) if type(word) is str else chr(SPECIAL_SYMBOL)
                    for word in words
                ]
            )
            for words in words_per_run
        ]
        symbols = np.frombuffer("".join(encoded_runs).encode("utf-16-le"), "<u2")
        state_maps = [StateMap([], 0, WORD_BOUNDARY_STATE)]
        remaining_counts = np.zeros(len(symbols) + 1, np.int64)
        for offset in range(0, len(symbols), CHUNK_SYMBOLS):
            chunk = symbols[offset : offset + CHUNK_SYMBOLS].tolist()
            head_length = next(
                (
                    index + 1
                    for index, symbol in enumerate(chunk)
                    if symbol & END_OF_WORD_OFFSET
                ),
                None,
            )
            if head_length is None:
                state_maps.append(StateMap(chunk, 0, None))
                continue
            state, emitted = self._run(WORD_BOUNDARY_STATE, chunk[head_length:])
            state_maps.append(StateMap(chunk[:head_length], sum(emitted), state))
            remaining_counts[offset + head_length : offset + len(chunk)] = np.cumsum(
                emitted[::-1]
            )[::-1]
        cumulative_counts = np.array(
            [composed.count for composed in prefix_scan(state_maps, self.compose)]
        )
        ends = np.cumsum([0, *map(len, encoded_runs)])
        return np.diff(
            cumulative_counts[-(-ends // CHUNK_SYMBOLS)] - remaining_counts[ends]
        ).tolist()

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks. This operation is associative."""
        if first.exit is None:
            return second._replace(head=first.head + second.head)
        state, emitted = self._run(first.exit, second.head)
        count = first.count + sum(emitted) + second.count
        return StateMap(
            first.head, count, state if second.exit is None else second.exit
        )

    def __missing__(self, key: int) -> int:
        vocabulary, (state_id, symbol) = self._vocabulary, divmod(key, ALPHABET_SIZE)
        character = chr(symbol if vocabulary.suffix else symbol & ~END_OF_WORD_OFFSET)
        candidates, completed = [], None
        for prefix, prev_token, pending in self._states[state_id]:
            prefix += character
            token = vocabulary.prefixes.get(prefix)
            if token is None:
                continue
            if (
                not completed
                and token != NO_TOKEN
                and (prev_token == NO_TOKEN or vocabulary.stay_apart(prev_token, token))
            ):
                completed = ("", token, pending + 1)
            if prefix in vocabulary.open_prefixes:
                candidates.append((prefix, prev_token, pending))
        if symbol & END_OF_WORD_OFFSET:
            return self.setdefault(key, START_STATE + completed[2])
        candidates.append(completed)
        if emitted := min([pending for _, _, pending in candidates]):
            candidates = [
                (prefix, prev_token, pending - emitted)
                for prefix, prev_token, pending in candidates
            ]
        state = tuple(map(self._alternatives.setdefault, candidates, candidates))
        return self.setdefault(key, self._code(state) + emitted)

    def _run(self, state: State, symbols: list[int]) -> tuple[State, list[int]]:
        """Consume ``symbols`` and return the final state and the token count emitted for each symbol.

        State codes are only held within a chunk, so a full cache can be cleared between chunks, even mid-word.
        """
        emitted = []
        for offset in range(0, len(symbols), CHUNK_SYMBOLS):
            if len(self) > REMEMBERED_TRANSITIONS:
                self._forget()
            code = self._code(state)
            for symbol in symbols[offset : offset + CHUNK_SYMBOLS]:
                transition = self[code + symbol]
                emitted.append(count := transition % ALPHABET_SIZE)
                code = transition - count
            state = self._states[code // ALPHABET_SIZE]
        return state, emitted

    def _code(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id * ALPHABET_SIZE

    def _forget(self) -> None:
        self.clear()
        self[START_STATE + SPECIAL_SYMBOL] = START_STATE + 1
        self._states = [WORD_BOUNDARY_STATE]
        self._numbers = {WORD_BOUNDARY_STATE: 0}
        self._alternatives: dict[tuple, tuple] = {}


def prefix_scan(items: Sequence[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute the inclusive prefix scan of ``items`` in logarithmic depth. Steps within a level are independent."""
    scanned = list(items)
    if len(items) > 1:
        scanned[1::2] = prefix_scan(
            list(map(combine, items[0::2], items[1::2])), combine
        )
        scanned[2::2] = map(combine, scanned[1::2], items[2::2])
    return scanned
