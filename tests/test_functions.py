import hashlib
import re
import unicodedata
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.comparison import rows
from tests.samples import make_df
from tierlens.functions import documents, tiers
from tierlens.functions.keys import NULL_PLACEHOLDER, surrogate_key
from tierlens.functions.names import fold
from tierlens.sources.snapshots import has_unique_keys_per_entry, is_valid_snapshot


def evaluate(spark, expression: Column, texts) -> dict:
    return dict(
        make_df(spark, "text string", [(text,) for text in texts])
        .select("text", expression)
        .collect()
    )


def test_json_must_be_exactly_one_standard_value(spark):
    # The malformed inputs are synthetic.
    valid = ["{}", " [1,\n2] ", "null", '"text"', "-1.5e3", '{"a": 1, "a": 2}']
    malformed = [
        None,
        "",
        " ",
        "{",
        "{} {}",
        "{},{}",
        "{}]",
        '{},{"_seal":1}]',
        "{'a': 1}",
        "NaN",
        "01",
        "[1,]",
        '"a\nb"',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert evaluate(spark, documents.is_json("text"), expected) == expected
    expected['{"a": 1, "a": 2}'] = False
    assert (
        evaluate(spark, documents.is_json_with_unique_keys("text"), expected)
        == expected
    )


def test_snapshot_validation_allows_missing_fields_and_rejects_wrong_types(spark):
    entries = {
        "null": True,
        '{"usage": 1, "Raw count": null, "Moves": {"": null}, "Usage": "free", "mismatch": 1}': True,
        "[]": False,
        '{"usage": "0.5"}': False,
        '{"usage": "NaN"}': False,
        '{"usage": true}': False,
        '{"Raw count": 1.0}': False,
        '{"Teammates": []}': False,
        '{"Teammates": {"B": {}}}': False,
        '{"Moves": {"x": 1, "x": 2}}': False,
    }
    expected = {
        f'{{"data": {{"A": {entry}}}}}': is_valid for entry, is_valid in entries.items()
    }
    expected |= {"{}": True, '{"data": null, "mismatch": "x"}': True}
    expected |= dict.fromkeys(["[]", "[{}]", "null", None], False)
    assert evaluate(spark, is_valid_snapshot("text"), expected) == expected


def test_detects_duplicate_keys_without_parsing_full_snapshot(spark):
    expected = dict.fromkeys(
        ["{}", '{"data": null}', '{"info": "{", "data": {"A": {"x": 1}, "B": null}}'],
        True,
    )
    duplicate_key_docs = [
        '{"a": 1, "a": 1}',
        '{"info": [{"a": 1, "a": 1}]}',
        '{"data": {"A": 1, "A": 1}}',
    ]
    expected |= dict.fromkeys(
        [
            *duplicate_key_docs,
            '{"data": {"A": {"x": {"y": 1, "y": 1}}}}',
            "{} {}",
            "[]",
            None,
        ],
        False,
    )
    assert evaluate(spark, has_unique_keys_per_entry("text"), expected) == expected


def test_deduplicate_json_keys_keeps_last_value(spark):
    too_deep = "[ " * 1200 + "]" * 1200
    expected = {
        ' {"b": 1.50,\n"a": [] } ': ' {"b": 1.50,\n"a": [] } ',
        too_deep: too_deep,
        '{"a": {"x": 1}, "b": [1e2, 1e2, {}], "a": "}\\""}': '{ "b": [1e2, 1e2, {}], "a": "}\\""}',
        '[{"k": {"a": 1, "\\u0061": null, "": 2}}]': '[{"k": { "\\u0061": null, "": 2}}]',
    }
    assert (
        evaluate(spark, documents.deduplicate_json_keys("text"), expected) == expected
    )


def test_typed_extractors_convert_each_value_or_return_null(spark):
    extractors = (
        documents.integer_at,
        documents.number_at,
        documents.text_at,
        documents.string_at,
        documents.boolean_at,
    )
    expected = {
        "12": (12, 12.0, "12", None, None),
        '"012"': (12, None, "012", "012", None),
        '"12\\n"': (None, None, "12\n", "12\n", None),
        "-1.5": (None, -1.5, "-1.5", None, None),
        "99999999999999999999": (None, 1e20, "99999999999999999999", None, None),
        "true": (None, None, "true", None, True),
        '"[a"': (None, None, "[a", "[a", None),
        "[1]": (None,) * 5,
        "{}": (None,) * 5,
        "null": (None,) * 5,
    }
    assert (
        evaluate(
            spark,
            F.struct(*(extract("parse_json(text)") for extract in extractors)),
            expected,
        )
        == expected
    )


def test_surrogate_key_uses_placeholder_for_nulls(spark):
    keys_df = make_df(spark, "a string, b bigint", [("é", 1), (None, 1)]).select(
        "a", surrogate_key("a", "b")
    )
    hash_inputs = {None: f"{NULL_PLACEHOLDER}-1", "é": "é-1"}
    assert rows(keys_df) == [
        (value, hashlib.md5(text.encode()).hexdigest())
        for value, text in hash_inputs.items()
    ]


def test_fold_matches_unicode_decomposition(spark):
    texts = ["Ruma’drup-50% ", "Éclair", "".join(map(chr, range(0x20, 0x2200)))]
    expected = {
        text: re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", text.lower()))
        for text in texts
    }
    assert evaluate(spark, fold("text"), texts) == expected


def test_parses_tier_components(spark):
    expected = {
        "gen9ou": (9, "ou", 1695, True),
        "gen10ou": (10, "ou", 1695, False),
        "gen9doublesou": (9, "doublesou", 1630, True),
        "gen91v1": (91, "v1", 1630, False),
        "gen9": (9, None, 1630, False),
        "casual": (None, None, 1630, False),
    }
    extractors = (
        tiers.generation_of,
        tiers.format_of,
        tiers.rating_of,
        tiers.is_regular_tier,
    )
    assert (
        evaluate(
            spark, F.struct(*(extract("text") for extract in extractors)), expected
        )
        == expected
    )


def test_parses_month_components(spark):
    expected = {
        "2026-03": (2026, 3, date(2026, 3, 1)),
        "2025-13": (2025, 13, None),
        "2026-03-01": (2026, 3, None),
        "+202-+3": (None, None, None),
        "": (None, None, None),
    }
    extractors = (tiers.year_of, tiers.month_number_of, tiers.first_day_of)
    assert (
        evaluate(
            spark, F.struct(*(extract("text") for extract in extractors)), expected
        )
        == expected
    )
