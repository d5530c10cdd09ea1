"""Shuffle-free BPE encoding and decoding. Encoding is a depth-first traversal of a trie of distinct words.

Removing the last token from an encoding gives the encoding of the remaining prefix. Each trie node therefore needs only
one state (its last token and a backpointer to that token's start), and common prefixes are encoded only once.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, matching the training shard format.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierlens.llm.arrays import RaggedArray, flatten, to_binary
from tierlens.llm.corpus import map_batches, slices, encode_utf8
from tierlens.llm.vocabulary import (
    NO_TOKEN,
    TEXT_BATCH_BYTES,
    RunCache,
    Vocabulary,
    broadcast_vocabulary,
)

TOKEN_ID_BYTES = 4


def encode(
    documents: DataFrame, tokenizer: str | Path, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and ``token_ids``, matching the tokenizers library.

    Null text is treated as empty. Special tokens are not added, but any that appear in the text map to their ids.
    ``with_decoded`` adds a ``decoded`` column with the decoded text, avoiding a second round trip to Python. Task
    memory must be several times the size of a text and its ids.
    """
    vocabulary_broadcast = broadcast_vocabulary(documents.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vocabulary = Vocabulary(**vocabulary_broadcast.value)
        cache = RunCache(partial(_encode_runs, vocabulary))
        decode_table = _build_decode_table(vocabulary)
        for batch in slices(batches, size=TEXT_BATCH_BYTES):
            encodings, runs = cache.apply(batch["text"])
            ids = _gather_and_concat(pa.array(encodings, pa.large_binary()), runs)
            decoded = [_decode(decode_table, ids)] if with_decoded else []
            yield [
                batch["doc_id"],
                np.diff(ids.offsets) // TOKEN_ID_BYTES,
                to_binary(*ids),
                *decoded,
            ]

    schema = "doc_id long, n_tokens long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(
        documents.select("doc_id", encode_utf8("text").alias("text")),
        encode_batches,
        schema,
    )


def decode(encoded: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary_broadcast = broadcast_vocabulary(encoded.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        decode_table = _build_decode_table(Vocabulary(**vocabulary_broadcast.value))
        for batch in slices(batches, "token_ids", TEXT_BATCH_BYTES):
            yield [batch["doc_id"], _decode(decode_table, flatten(batch["token_ids"]))]

    return map_batches(
        encoded.select("doc_id", "token_ids"),
        decode_batches,
        "doc_id long, text string",
    )


def iter_trie_branches(words: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Traverse a trie of distinct words depth-first, yielding ``(branch depth, word)`` for each word."""
    previous = ""
    for word in sorted(words):
        depth = 0
        for char, previous_char in zip(word, previous, strict=False):
            if char != previous_char:
                break
            depth += 1
        yield depth, word
        previous = word


def encode_words(vocabulary: Vocabulary, words: Iterable[str]) -> dict[str, bytes]:
    """Map each distinct word to its packed token ids."""
    prefixes = vocabulary.prefixes
    is_valid_pair = vocabulary.stay_apart
    # One entry per node on the path from the root: its last token, that token's start depth, and the start depth of
    # the longest suffix that is still a prefix of some token.
    path = [(NO_TOKEN, 0, 0)]
    encodings = {}
    for branch_depth, word in iter_trie_branches(words):
        del path[branch_depth + 1 :]
        min_start = path[-1][2]
        for depth in range(branch_depth + 1, len(word) + 1):
            while (token := prefixes.get(word[min_start:depth])) is None:
                min_start += 1
            start = min_start
            while token == NO_TOKEN or (
                start and not is_valid_pair(path[start][0], token)
            ):
                start += 1
                token = prefixes.get(word[start:depth], NO_TOKEN)
            path.append((token, start, min_start))
        ids, depth = [], len(word)
        while depth:
            token, depth, _ = path[depth]
            ids.append(token.to_bytes(TOKEN_ID_BYTES, "little"))
        encodings[word] = b"".join(reversed(ids))
    return encodings


def _encode_runs(vocabulary: Vocabulary, runs: list[bytes]) -> list[bytes]:
    split_runs = [tuple(vocabulary.split(run)) for run in runs]
    special_tokens = {
        token: token.to_bytes(TOKEN_ID_BYTES, "little")
        for token in vocabulary.specials.values()
    }
    encodings = (
        encode_words(vocabulary, set().union(*split_runs) - special_tokens.keys())
        | special_tokens
    )
    return [b"".join(map(encodings.__getitem__, words)) for words in split_runs]


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    return pa.array([*vocabulary.token_bytes(), b""], pa.large_binary())


def _gather_and_concat(table: pa.Array, indices: RaggedArray) -> RaggedArray:
    """Look up each row's indices in ``table`` and concatenate the entries."""
    data, offsets = flatten(table.take(indices.values))
    return RaggedArray(data, offsets[indices.offsets])


def _decode(decode_table: pa.Array, packed: RaggedArray) -> list[str]:
    if (packed.offsets % TOKEN_ID_BYTES).any():
        raise ValueError(f"Token ids take {TOKEN_ID_BYTES} bytes each.")
    ids = RaggedArray(
        np.minimum(packed.values.view("<u4"), len(decode_table) - 1),
        packed.offsets // TOKEN_ID_BYTES,
    )
    return [
        text.decode(errors="replace")
        for text in to_binary(*_gather_and_concat(decode_table, ids)).to_pylist()
    ]
