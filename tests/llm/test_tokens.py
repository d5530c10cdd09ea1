import hashlib
import itertools
import json
import operator
import random
import string

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generated,
    random_text,
    assert_same_rows,
)
from tierlens.llm import bpe, queries, token_counts
from tierlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from tierlens.llm.token_counts import Transducer, count_tokens, prefix_scan
from tierlens.llm.vocabulary import Vocabulary, broadcast_vocabulary

pytestmark = pytest.mark.usefixtures("tokenizer_files")


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_ids(name, documents):
    encodings = load_reference_tokenizer(name).encode_batch(
        [text or "" for _, text in documents], add_special_tokens=False
    )
    return [
        (*document, encoding.ids)
        for document, encoding in zip(documents, encodings, strict=True)
    ]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(0)
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    fragments = [*" \n\t\r'sdtmlrev0aA!.-=é\u00a0\u2003\u0301", "  ", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=200)) for _ in range(100)),
        *(
            "".join(rng.choice(rng.choice([characters, fragments])) for _ in range(200))
            for _ in range(50)
        ),
        random_text(1, 100_000),
        random_text(2, 5_000).replace(" ", ""),
        "=" * 2000 + " " * 2000 + "-" * 777,
    ]
    return [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_reference_tokenizer(spark, documents, name):
    expected = [
        (doc_id, len(ids), pack_token_ids(ids))
        for doc_id, _, ids in reference_token_ids(name, documents)
    ]
    assert_same_rows(
        bpe.encode(make_documents_df(spark, documents), resolve_tokenizer_path(name)),
        expected,
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_counts_match_reference_tokenizer(spark, documents, name):
    rows = reference_token_ids(name, documents)
    expected = [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 2048)
        for doc_id, text, ids in rows
    ]
    assert_same_rows(
        count_tokens(make_documents_df(spark, documents), resolve_tokenizer_path(name)),
        expected,
    )


def test_encode_decode_round_trip(spark, documents):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, documents), tokenizer_path), tokenizer_path
    )
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in documents])


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark):
    id_lists = [
        random.Random(seed).choices([*range(90, 256), 50_256, 60_000], k=30)
        for seed in range(20)
    ]
    rows = [
        (-1, None),
        *((doc_id, pack_token_ids(ids)) for doc_id, ids in enumerate(id_lists)),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids binary"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    assert_same_rows(
        decoded_df,
        [
            (-1, ""),
            *enumerate(
                load_reference_tokenizer(BYTE_TOKENIZER).decode_batch(
                    id_lists, skip_special_tokens=False
                )
            ),
        ],
    )


def test_trie_branches_split_at_common_prefix():
    assert list(bpe.iter_trie_branches({"then", "a", "the", "this"})) == [
        (0, "a"),
        (0, "the"),
        (3, "then"),
        (2, "this"),
    ]


@pytest.mark.parametrize("size", range(10))
def test_prefix_scan_preserves_order(size):
    letters = list("abcdefghij"[:size])
    assert prefix_scan(letters, operator.add) == list(itertools.accumulate(letters))


def test_transition_cache_eviction_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_TRANSITIONS", 50)
    transducer = Transducer(
        Vocabulary(
            **broadcast_vocabulary(spark, resolve_tokenizer_path(WORD_TOKENIZER)).value
        )
    )
    for _, text, ids in reference_token_ids(
        WORD_TOKENIZER, [(seed, random_text(seed, 100)) for seed in range(5)]
    ):
        assert transducer.count([text.encode()]) == [len(ids)]
        assert len(transducer) <= len(text.encode())


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_transition_cache_stays_bounded_within_one_text(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "REMEMBERED_TRANSITIONS", 1_000)
    transducer = Transducer(
        Vocabulary(**broadcast_vocabulary(spark, resolve_tokenizer_path(name)).value)
    )
    alphabets = (string.ascii_lowercase, f"{string.ascii_lowercase} ")
    texts = [
        "".join(random.Random(0).choices(alphabet, k=20_000)) for alphabet in alphabets
    ]
    for _, text, ids in reference_token_ids(name, list(enumerate(texts))):
        assert transducer.count([text.encode()]) == [len(ids)]
        assert len(transducer) <= 1_000 + token_counts.CHUNK_SYMBOLS


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(resolve_tokenizer_path(BYTE_TOKENIZER).read_text()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_vocabulary(spark, tmp_path / "other.json")


def test_rejects_out_of_order_merges(spark):
    tables = broadcast_vocabulary(spark, resolve_tokenizer_path(BYTE_TOKENIZER)).value
    with pytest.raises(ValueError, match="ranks a merge"):
        Vocabulary(**tables | {"merges": tables["merges"][::-1]})


@pytest.mark.parametrize("function", [bpe.encode, count_tokens])
def test_empty_table(spark, function):
    assert (
        function(
            make_documents_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected_digests = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in reference_token_ids(
            BYTE_TOKENIZER, generated(data_dir)
        )
    ]
    assert_same_rows(queries.bpe_round_trip(spark, str(data_dir)), expected_digests)
    expected_counts = [
        (doc_id, len(ids))
        for doc_id, _, ids in reference_token_ids(WORD_TOKENIZER, generated(data_dir))
    ]
    assert_same_rows(
        queries.document_token_counts(spark, str(data_dir)).select(
            "doc_id", "n_tokens"
        ),
        expected_counts,
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(BYTE_TOKENIZER)
