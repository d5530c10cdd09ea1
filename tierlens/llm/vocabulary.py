"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` file and pre-tokenize text into words.

A word is a string with one character per byte. If the vocabulary has an end-of-word suffix, the last character is
offset by ``END_OF_WORD_OFFSET``. The tokenizers library is used only for normalisation and pre-tokenization, because
its Unicode tables define the word boundaries.
"""

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tierlens.llm.arrays import SPACE_BYTE, RaggedArray, flatten, to_binary

END_OF_WORD_OFFSET = 0x200
NO_TOKEN = -1
MAX_FILE_BYTES = 64 << 20
TEXT_BATCH_BYTES = 4 << 20
MAX_CACHED_RUNS = 400_000

# Bytes that map to the same code point in a byte-level vocabulary. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Model options that change how merges apply.
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def broadcast_vocabulary(spark: SparkSession, path: str | Path) -> Broadcast:
    """Read a tokenizer file on the driver and broadcast the tables needed to build a ``Vocabulary``."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast.")
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        (model["type"], last_step.get("type"), last_step.get("add_prefix_space"))
        != ("BPE", "ByteLevel", False)
        or any(model.get(option) for option in UNSUPPORTED_OPTIONS)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    ids = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    tables = {
        "ids": ids,
        "merges": np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        ).reshape(-1, 3),
        "suffix": model.get("end_of_word_suffix"),
        "specials": {token["content"]: token["id"] for token in added_tokens},
        "splitter": json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        ),
    }
    return spark.sparkContext.broadcast(tables)


class Vocabulary:
    """BPE tokens and merge rules. Assumes that no word spans from non-whitespace text into the whitespace after it."""

    def __init__(
        self,
        ids: dict,
        merges: np.ndarray,
        suffix: str | None,
        specials: dict,
        splitter: str,
    ) -> None:
        self.suffix = suffix
        self.specials = specials
        self._ids = ids
        self.size = max((ids | specials).values()) + 1
        tokenizer = Tokenizer.from_str(splitter)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(specials, key=len, reverse=True))) or '(?!)'})"
        )

        self._rank_of_pair: dict[int, int] = {}
        self._rank, self._left, self._right = ([-1] * self.size for _ in range(3))
        id_to_token = {token_id: self._spell(token) for token, token_id in ids.items()}
        reachable_ids = {
            token_id for token_id, token in id_to_token.items() if len(token) == 1
        }
        if len(reachable_ids) < (512 if suffix else 256):
            raise ValueError("The vocabulary lacks a token for some byte.")
        for rank, (left, right, merged) in enumerate(merges.tolist()):
            if {left, right} <= reachable_ids and self.stay_apart(left, right):
                reachable_ids.add(merged)
                self._rank[merged], self._left[merged], self._right[merged] = (
                    rank,
                    left,
                    right,
                )
                self._rank_of_pair[left * self.size + right] = rank
        if (
            np.array(self._rank)[merges[:, :2]].max(axis=1) > np.arange(len(merges))
        ).any():
            raise ValueError(
                "The vocabulary ranks a merge before one that makes its parts."
            )
        token_to_id = {id_to_token[token_id]: token_id for token_id in reachable_ids}
        self.open_prefixes = {
            token[:length] for token in token_to_id for length in range(1, len(token))
        }
        self.prefixes = dict.fromkeys(self.open_prefixes, NO_TOKEN) | token_to_id

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenation of two tokens as those same two tokens.

        A token sequence is a valid encoding if and only if this holds for every adjacent pair. The check undoes both
        tokens' merges in reverse order, looking for a higher-priority merge across the token boundary.
        """
        rank = self._rank
        rank_of_pair = self._rank_of_pair
        size = self.size
        rank_limit = no_merge_rank = 1 << 29
        while rank_of_pair.get(left * size + right, no_merge_rank) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], self._right[left]
            elif rank[right] >= 0:
                rank_limit = rank[right] + 1
                right = self._left[right]
            else:
                return True
        return False

    def split(self, run: bytes) -> Iterator[str | int]:
        """Pre-tokenize text, yielding its words and special token IDs in order."""
        for index, part in enumerate(self._special.split(run.decode(errors="replace"))):
            if index % 2:
                yield self.specials[part]
            else:
                for word, _ in self._split(self._normalize(part)):
                    yield mark_end_of_word(word) if self.suffix else word

    def token_bytes(self) -> list[bytes]:
        """Return the decoded bytes for each token ID. The end-of-word suffix decodes to a space."""
        non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        code_point_to_byte = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        id_to_bytes = [b""] * self.size
        for token, token_id in self._ids.items():
            text = (
                token.removesuffix(self.suffix) + " "
                if self.suffix and token.endswith(self.suffix)
                else token
            )
            id_to_bytes[token_id] = text.translate(code_point_to_byte).encode(
                "latin-1", errors="replace"
            )
        for token, token_id in self.specials.items():
            id_to_bytes[token_id] = token.encode()
        return id_to_bytes

    def _spell(self, token: str) -> str:
        return (
            mark_end_of_word(token.removesuffix(self.suffix))
            if self.suffix and token[1:].endswith(self.suffix)
            else token
        )


class RunCache:
    """Memoizes a computation for each distinct *run*, a text segment that ends where whitespace begins.

    Words never cross run boundaries, so runs can be tokenized independently. The cache size is bounded.
    """

    def __init__(self, compute: Callable[[list[bytes]], list]) -> None:
        self._compute = compute
        self._known: dict[bytes, object] = {}

    def apply(self, texts: pa.Array) -> tuple[list, RaggedArray]:
        """Return the values of the distinct runs, and each text's runs as indices into that list."""
        data, offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == SPACE_BYTE) | (data[1:] == ord("\n"))) & (
            data[:-1] > SPACE_BYTE
        )
        # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1-E3. Do not end a run after any such character.
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary(data, boundaries).dictionary_encode()
        runs = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > MAX_CACHED_RUNS:
            self._known = {run: self._known[run] for run in runs if run in self._known}
        cache_misses = [run for run in runs if run not in self._known]
        self._known.update(zip(cache_misses, self._compute(cache_misses), strict=True))
        values = [
            self._known[run] if len(run) <= 64 else self._known.pop(run) for run in runs
        ]
        return values, RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )


def mark_end_of_word(word: str) -> str:
    """Offset the last character's code point to distinguish a word ending from the same bytes mid-word."""
    return word[:-1] + chr(ord(word[-1]) | END_OF_WORD_OFFSET)
