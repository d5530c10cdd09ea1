"""Text features (cues) and lexicon- or regex-based labelling functions (voters) that vote toxic or abstain.

A *term* is a word, a bigram or a stem (the first three to eight bytes of a word). Words are sequences of ASCII letters,
digits and non-ASCII characters, with ASCII letters lowercased. A *cue* is a binary feature indicating that a term is
present, or that it is dense. Density separates abusive stems from the incidental matches found in any long text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlens.llm.arrays import (
    LOW_BYTE_MASKS,
    TokenizedTexts,
    changes,
    expand_counts,
    flatten,
    mix64,
    make_translation_table,
    window_hashes,
)

ALPHANUMERIC_TABLE = make_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower_case=True
)
STEM_LENGTHS = range(3, 9)
ROW_BITS = 16

# A term is dense if it occurs at least twice and averages at least one occurrence per this many words.
DENSITY_WINDOW = 200
DENSE_FLAG = 1 << 64 - ROW_BITS

MAX_VOTERS = 63


class Cues:
    """An inverted index of cues for up to 65,536 texts: sorted cue ``ids``, with their text indices in ``rows``."""

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts(flatten(texts), ALPHANUMERIC_TABLE)
        hashes = words.hashes.values
        word_counts = np.diff(words.hashes.offsets)
        rows = np.repeat(np.arange(len(texts), dtype=np.uint64), word_counts)
        byte_windows = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=1)
        lengths = words.ends - words.starts
        is_same_text = rows[1:] == rows[:-1]
        terms = [
            (hashes, rows),
            (window_hashes(hashes, 2)[is_same_text], rows[1:][is_same_text]),
        ]
        for size in STEM_LENGTHS:
            word_indices = np.flatnonzero(lengths >= size)
            terms.append(
                (
                    mix64(
                        byte_windows[words.starts[word_indices]] & LOW_BYTE_MASKS[size]
                    ),
                    rows[word_indices],
                )
            )
        postings = np.sort(
            np.concatenate([term >> ROW_BITS << ROW_BITS | row for term, row in terms])
        )
        group_starts = np.flatnonzero(changes(postings))
        counts = np.diff(group_starts, append=len(postings))
        postings = postings[group_starts]
        ids = (postings >> ROW_BITS).view(np.int64)
        rows = (postings & (1 << ROW_BITS) - 1).view(np.int64)
        is_dense = (counts > 1) & (counts * DENSITY_WINDOW >= word_counts[rows])
        self.ids = np.append(ids, ids[is_dense] | DENSE_FLAG)
        self.rows = np.append(rows, rows[is_dense])
        self._texts = len(texts)

    def find(self, cue_ids: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as two parallel arrays: text indices and indices into ``cue_ids``."""
        starts, stops = (
            np.searchsorted(self.ids, np.asarray(cue_ids, np.int64), side)
            for side in ("left", "right")
        )
        cue_indices, offsets = expand_counts(stops - starts)
        return self.rows[starts[cue_indices] + offsets], cue_indices

    def matrix(self, cue_ids: Sequence[int]) -> np.ndarray:
        """Return a boolean feature matrix with one row per text and one column per requested cue."""
        features = np.zeros((self._texts, len(cue_ids)), bool)
        features[self.find(cue_ids)] = True
        return features


@dataclass(frozen=True)
class Voter:
    """Labels a text toxic if it contains any of the ``cues`` or a match for the RE2 expression ``pattern``."""

    name: str
    cues: tuple[int, ...] = ()
    pattern: str | None = None


def make_lexicon_voter(name: str, entries: str) -> Voter:
    """Build a voter from a comma-separated list of words and two-word phrases."""
    phrases = pa.array(entries.split(","))
    word_hashes = TokenizedTexts(flatten(phrases), ALPHANUMERIC_TABLE).hashes
    phrase_hashes = [word_hashes.row(index) for index in range(len(phrases))]
    if not all(1 <= len(hashes) <= 2 for hashes in phrase_hashes):
        raise ValueError(
            f"Each entry of the lexicon {name!r} must have one or two words."
        )
    return Voter(
        name,
        tuple(
            int(window_hashes(hashes, len(hashes))[0]) >> ROW_BITS
            for hashes in phrase_hashes
        ),
    )


def cast_votes(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Return a bitmask for each text, with bit ``i`` set if voter ``i`` labels it toxic."""
    cues = Cues(texts)
    votes = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        is_match = cues.matrix(voter.cues).any(axis=1)
        if voter.pattern:
            is_match |= (
                pc.match_substring_regex(texts, voter.pattern)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        votes |= is_match.astype(np.int64) << bit
    return votes


# Common abusive English terms by category, plus related writing patterns. No voter needs to be reliable on its own.
ENGLISH_VOTERS = (
    make_lexicon_voter(
        "wits",
        "idiot, idiots, idiotic, stupid, moron, morons, imbecile, dumb, dimwit, cretin, brainless",
    ),
    make_lexicon_voter(
        "worth", "worthless, useless, pathetic, loser, losers, lowlife, waste of"
    ),
    make_lexicon_voter(
        "filth", "trash, garbage, scum, scumbag, filth, filthy, vermin, parasite"
    ),
    make_lexicon_voter(
        "disgust", "disgusting, repulsive, vile, ugly, hideous, sickening"
    ),
    make_lexicon_voter(
        "mockery", "clown, clowns, fool, fools, freak, jerk, creep, coward"
    ),
    make_lexicon_voter(
        "swearing", "fuck, fucking, shit, bullshit, asshole, bastard, bitch, crap"
    ),
    make_lexicon_voter(
        "dismissal", "shut up, get lost, piss off, screw you, nobody cares, drop dead"
    ),
    make_lexicon_voter("hatred", "hate you, despise you, loathe you"),
    Voter(
        "name-calling",
        pattern=r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a piece of)\b",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b(?:i|we)(?:'ll| will) (?:kill|hurt|beat|destroy|find) you\b",
    ),
    Voter(
        "wishing harm",
        pattern=r"(?i)\b(?:kill yourself|hope you die|deserves? to die)\b",
    ),
    Voter(
        "masked swearing",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$#]{2}hole)",
    ),
    Voter("shouting", pattern=r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!"),
)
