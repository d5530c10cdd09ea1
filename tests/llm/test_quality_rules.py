from collections import Counter

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generated,
    random_text,
    assert_same_rows,
)
from tierlens.llm import queries
from tierlens.llm.quality_rules import Rule, apply_rules

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINES = [f"The {random_text(seed, 9)}" for seed in range(8)]


def brute_force(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(byte in b"#*$%&|<>" for byte in data)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_for_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "l\n \n \nl\nl \nl\r\nl",
        random_text(1, 100_000),
    ]
    documents = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    counts_df = apply_rules(make_documents_df(spark, documents)).select(
        "doc_id", *(f"counts.{name}" for name in COUNTS)
    )
    assert_same_rows(
        counts_df, [(doc_id, *brute_force(text)) for doc_id, text in documents]
    )


def test_each_rule_detects_its_violation(spark):
    # Variants of one synthetic text, keyed by the rule they deliberately violate.
    texts_by_rule = {
        "": "\n".join(LINES),
        "n_words": "\n".join(LINES[:4]),
        "mean_word_length": "\n".join([*LINES, "x" * 500]),
        "symbols_per_word": "##\n".join(LINES),
        "stop_word_share": random_text(1, 80).replace("en", "em"),
        "upper_case_share": "\n".join(LINES).upper().replace("THE ", "The "),
        "repeat_word_share": " ".join(LINES * 2),
        "duplicate_line_share": "\nmenu\n".join(LINES),
        "bullet_line_share": "\n".join(f"• {line}" for line in LINES),
        "ellipsis_line_share": "...\r\n".join(LINES),
    }
    result_df = apply_rules(
        make_documents_df(spark, list(enumerate(texts_by_rule.values())))
    )
    expected = [
        (doc_id, [rule] if rule else [], not rule)
        for doc_id, rule in enumerate(texts_by_rule)
    ]
    assert_same_rows(result_df.select("doc_id", "failed_rules", "kept"), expected)


@pytest.mark.parametrize(
    "rules, kept", [([], [1, 2, 3, 4]), ([Rule("n_words", 2, 3)], [2, 3])]
)
def test_custom_rule_bounds_are_inclusive(spark, rules, kept):
    result_df = apply_rules(
        make_documents_df(spark, [(size, "w " * size) for size in range(1, 5)]), rules
    )
    assert sorted(row.doc_id for row in result_df.filter("kept").collect()) == kept


def test_empty_table(spark):
    assert apply_rules(make_documents_df(spark, [])).collect() == []


def test_generated_documents_without_shuffle_or_python_udfs(spark, data_root):
    data_dir = data_root / "sf0.01"
    verdicts_df = queries.quality_rule_verdicts(spark, str(data_dir))
    assert_same_rows(
        verdicts_df.select("doc_id", *COUNTS),
        [(doc_id, *brute_force(text)) for doc_id, text in generated(data_dir)],
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Generate"))
    quality_labels = dict(generated(data_dir, "labels", ("doc_id", "quality")))
    eligible_rows = verdicts_df.filter("n_words >= 50").collect()
    matches_label = [
        row.kept == quality_labels[row.doc_id]
        for row in eligible_rows
        if row.doc_id in quality_labels
    ]
    assert sum(matches_label) > 0.95 * len(matches_label)
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    documents_df = make_documents_df(spark, [(1, "two words")])
    result_df = apply_rules(documents_df)
    assert result_df.columns == [*documents_df.columns, "failed_rules"]
    assert tuple(result_df.select("counts.n_words", "kept", "n_words").first()) == (
        2,
        False,
        "extra",
    )
