"""Heuristic quality rules, defined as a table of thresholds and compiled into one projection of built-in functions.

No shuffles or Python UDFs are needed. The default thresholds follow Rae et al., "Scaling language models:
methods, analysis and insights from training Gopher", 2021, appendix A.1.1.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.llm.corpus import unpack_row
from tierlens.operators.columns import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*$"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *("the", "be", "to", "of", "and", "that", "have", "with", "a", "in", "is", "it"),
    *("le", "la", "les", "de", "des", "et", "un", "une", "du", "en", "que", "est"),
    *("der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht"),
    *("el", "y", "los", "las", "del", "se", "por", "con", "una"),
)


class Rule(NamedTuple):
    """Inclusive lower and upper bounds for a metric. None means unbounded on that side."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", 50, 100_000),
    Rule("mean_word_length", 3, 10),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02),
    Rule("upper_case_share", most=0.5),
    Rule("repeat_word_share", most=0.5),
    Rule("duplicate_line_share", most=0.3),
    Rule("bullet_line_share", most=0.9),
    Rule("ellipsis_line_share", most=0.3),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the rules and add the ``counts`` struct, ``failed_rules`` (the out-of-bounds metrics) and ``kept``.

    Each rule refers to a count or one of ``RATIOS``. Words are split on ASCII whitespace, and blank lines are ignored.
    Null text is treated as empty, a ratio with a zero denominator is zero, and rows are evaluated independently. The
    three new columns overwrite existing columns of the same names. Each text is expanded into word and line arrays, so
    it needs many times its size in task memory.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed = F.array_compact(
            F.array(
                *(F.when(~_passes_rule(rule, counts), rule.measure) for rule in rules)
            )
        )
        return F.struct(
            counts.alias("counts"), failed.cast("array<string>").alias("failed")
        )

    result = let(
        _compute_text_counts(F.coalesce("text", F.lit("")), stop_words), evaluate_rules
    )
    evaluated = documents.select(F.struct("*").alias("row"), result.alias("verdict"))
    failed = F.col("verdict.failed")
    return unpack_row(
        evaluated,
        counts=F.col("verdict.counts"),
        failed_rules=failed,
        kept=F.size(failed) == 0,
    )


def _passes_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
    else:
        value = counts[rule.measure]
    meets_minimum = F.lit(True) if rule.least is None else value >= rule.least
    return meets_minimum if rule.most is None else meets_minimum & (value <= rule.most)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_upper_case": F.length(text)
            - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(*_case_variants(stop_words)))
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]"))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.right(F.rtrim(line), F.lit(4)).rlike(
                        ELLIPSIS_PATTERN
                    ),
                )
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        words, lambda words: let(lines, lambda lines: build_counts(words, lines))
    )


def _case_variants(words: Collection[str]) -> list[str]:
    return [variant for word in words for variant in (word, word.capitalize())]


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            previous = F.get(trigrams, index - 1)
            following = F.get(trigrams, index + 1)
            return (trigram["words"] == previous["words"]) | (
                trigram["words"] == following["words"]
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda trigram: F.sequence(trigram["at"], trigram["at"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def build_trigram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", words[start], words[start + 1], words[start + 2]).alias(
                "words"
            ),
            start.alias("at"),
        )

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(F.size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)
