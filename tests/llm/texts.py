"""Small synthetic text corpora for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "key",
    "row",
    "cut",
    "spans",
    "kept",
    "counts",
    "n_words",
    "features",
    "node",
    "part",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded   words \n",
    "It's they're 'll x'd ''s WE'VE 12345 3.14",
    "no\u00a0break\u00a0 em\u2003 \u2003space\u0085 next \u3000\n wide\u2028 end \u1680 x",
    "e\u0301 café İstanbul ΟΔΟΣ ß ǅ 中文字符 😀👩\u200d👩\u200d👧 \u0301mark",
    "a<|endoftext|> <|endoftext|><|startoftext|>b <|ENDOFTEXT|> </w> x</w>",
    "nul\x00byte \x1c\x1d \x7f",
    "a" * 3000,
    "ab " * 700,
]


def random_text(seed: int, num_words: int) -> str:
    """Generate words from random syllables so that different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "ré",
        "in",
        "ed",
        "ñd",
        "ha",
        "at",
        "en",
        "es",
        "ou",
        "ly",
        "st",
        "ble",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def perturb_text(text: str, mean_interval: int, seed: int = 0) -> str:
    """Randomly replace about one in every ``mean_interval`` words."""
    rng = random.Random(seed)
    return " ".join(
        f"x{rng.random():.6f}" if rng.randrange(mean_interval) == 0 else word
        for word in text.split(" ")
    )


def make_overlapping_documents(count: int, seed: int = 0) -> list[Document]:
    """Generate documents that mix overlapping passages from a few shared sources with unique text."""
    rng = random.Random(seed)
    sources = [random_text(1000 + i, 300).split() for i in range(4)]

    def make_passage() -> str:
        start = rng.randrange(250)
        shared_words = rng.choice(sources)[start : start + rng.randrange(5, 150)]
        return " ".join(
            [*shared_words, random_text(rng.getrandbits(32), rng.randrange(30))]
        ).strip()

    return [
        (doc_id, "\n".join(make_passage() for _ in range(rng.randint(1, 4))))
        for doc_id in range(count)
    ]


def make_documents_df(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that conflict with operator column names."""
    ids, texts = zip(*documents, strict=True) if documents else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generated(
    data_dir: Path,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    """Read the rows of a generated Parquet table as tuples."""
    rows = pq.read_table(
        data_dir / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def place(doc_id: int | None) -> float:
    """Return the sort key for a document ID, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def assert_same_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)
