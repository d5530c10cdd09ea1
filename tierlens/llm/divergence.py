"""Audit vocabulary divergence between the sources of a corpus, per language, using exact integer arithmetic.

1. Documents are tokenized once and materialized, partitioned by language.
2. A ``CountVectorizer`` per language keeps the terms that meet the minimum document frequency and emits sparse vectors.
3. Vectors are summed by source: with ``Summarizer`` if its dense buffers fit in a task, else by exploding the entries.
4. Distances are computed from non-zero counts only. Two sources are compared term by term only on their shared terms.

A vectorizer only needs to see a term in ``min_documents`` documents to keep it, so it is fitted on each document's
*witnesses*: its distinct terms, excluding those already seen in that many earlier documents of its block. This yields
the same vocabulary, and the vectors are still built from all terms.

A vectorizer holds its vocabulary on the driver and broadcasts it. A language whose vocabulary is too large for that
is sharded by term hash, with a separate vectorizer for each shard.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.arrays import (
    SPACE_BYTE,
    TokenizedTexts,
    changes,
    expand_counts,
    flatten,
    make_translation_table,
    to_binary,
)
from tierlens.llm.corpus import map_batches, slices, encode_utf8
from tierlens.operators.joins import explode_salts, lookup, hash_salt, salted_join
from tierlens.scratch import materialize, release
from tierlens.session import run_concurrently

LETTERS_TABLE = make_translation_table(
    rb"[\x00-\x40\x5B-\x60\x7B-\x7F]", lower_case=True
)
GROUP_KEYS = ["lang", "source"]
SCALE = 1_000_000_000
UNBOUNDED_VOCAB_SIZE = 2**31 - 1
LANGUAGE_PARTITIONS = 1_024
MAX_CONCURRENT_LANGUAGES = 4
SOURCES_PER_SLICE = 256
CELLS_AT_ONCE = 4_096
DENSE_CELLS = 8_000_000
DISTANCE_BATCH_SIZE = 4_000_000
BLOCK_BYTES = 32 << 20
LOW_32_BITS_MASK = 2**32 - 1

# Fitting shuffles each task's distinct terms, so witnesses are coalesced to about this many bytes per task.
FIT_TASK_BYTES = 384 << 20

# Per-term memory overhead in a vectorizer, in addition to the term's own bytes.
TERM_OVERHEAD = 64

# Terms are stored as a single space-delimited string, which is several times cheaper to write than an array.
_TERMS_SQL = "if(text = '', array(), split(text, ' '))"


def audit_sources(
    documents: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    vocabulary_bytes: int = 64 << 20,
) -> DataFrame:
    """Return pairwise distances and overrepresented terms for every source of every language.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the V terms found in at least ``min_documents`` of its documents. Given N occurrences in
    total, a term's share is ``1 + floor(10^9 * (count + smoothing) / (N + smoothing * V))``. In part ``pair``, the item
    is another source and the value is the L1 distance between the two sources' shares, or 0 if V is 0. In part
    ``term``, the items are the ``top_terms`` terms whose share in the source most exceeds their share in the language,
    and the value is the difference. Rows are ranked by descending value, with ties broken by the item's bytes.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A null ``text``, ``lang`` or ``source`` is
    treated as empty, sources without terms are included, and duplicate rows are all counted. Other columns are never
    read. A task needs about 20x a text's size in memory. ``vocabulary_bytes`` caps the size of each vectorizer and
    does not affect the result.
    """
    groups, counts = count_terms(documents, min_documents, vocabulary_bytes)
    share_sql = partial(smoothed_share, smoothing=smoothing)
    term_stats = materialize(
        counts.groupBy("lang", "term").agg(
            F.sum("count").alias("uses"), F.count("*").alias("users")
        )
    )
    lang_stats = term_stats.groupBy("lang").agg(
        F.count("*").alias("kept"), F.sum("uses").alias("all_uses")
    )
    groups = groups.join(
        counts.groupBy(GROUP_KEYS).agg(F.sum("count").alias("total")),
        GROUP_KEYS,
        "left",
    )
    groups = lookup(
        lookup(groups, lang_stats, ["lang"]),
        groups.groupBy("lang").count().toDF("lang", "peers"),
        ["lang"],
    )
    groups = materialize(
        groups.fillna(0).selectExpr(
            "*", f"coalesce({share_sql('0', 'total')}, 0) AS floor"
        )
    )
    cells = materialize(
        lookup(
            lookup(counts, term_stats, ["lang", "term"]), groups, GROUP_KEYS
        ).selectExpr(
            *GROUP_KEYS,
            "term",
            "users",
            "floor",
            f"{share_sql('count', 'total')} AS p",
            f"{share_sql('uses', 'all_uses')} AS q",
        )
    )
    release(term_stats)
    rank_sql = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    overrepresented = cells.filter("p > q").selectExpr(
        *GROUP_KEYS, "'term' AS part", "term AS item", "p - q AS value"
    )
    ranked_pairs = _compute_pairwise_distances(groups, cells).selectExpr("*", rank_sql)
    ranked_terms = (
        select_top_k_candidates(overrepresented, top_terms)
        .selectExpr("*", rank_sql)
        .filter(f"rank <= {top_terms:d}")
    )
    return ranked_pairs.unionByName(ranked_terms)


def select_top_k_candidates(items: DataFrame, k: int) -> DataFrame:
    """Prefilter each source to about ``k log k`` items that include its top ``k`` by ``value`` and any ties.

    Items are hashed into ``k`` buckets. The bucket maxima are ``k`` distinct items, so anything below the smallest
    maximum can be dropped before sorting. A source with an empty bucket keeps all its items.
    """
    bucket_maxima = items.groupBy(*GROUP_KEYS, hash_salt("item", F.lit(max(k, 1)))).agg(
        F.max("value").alias("best")
    )
    thresholds = bucket_maxima.groupBy(GROUP_KEYS).agg(
        F.when(F.count("*") >= k, F.min("best")).alias("bar")
    )
    return (
        lookup(items, thresholds, GROUP_KEYS)
        .filter("bar IS NULL OR value >= bar")
        .drop("bar")
    )


def smoothed_share(count: str, total: str, smoothing: int) -> str:
    """Build SQL for a term's smoothed share among ``kept`` terms. Decimals are slow, so only used if longs overflow."""
    numerator = f"bigint({count} + {smoothing})"
    denominator = f"nullif({total} + {smoothing} * kept, 0)"
    long_sql, decimal_sql = (
        f"{value} * {SCALE} div {denominator}"
        for value in (numerator, f"CAST({numerator} AS decimal(20))")
    )
    return f"1 + if({numerator} <= {(2**63 - 1) // SCALE}, {long_sql}, {decimal_sql})"


def count_terms(
    documents: DataFrame, min_documents: int, vocabulary_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return all (``lang``, ``source``) groups, and the non-zero ``count`` of each vocabulary ``term`` per group."""
    key_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in GROUP_KEYS
    ]
    schema = "lang string, source string, text string, witnesses string, weight long"
    tokenized = map_batches(
        documents.select(*key_cols, encode_utf8("text").alias("text")),
        partial(_split, min_documents),
        schema,
    )
    tokenized = materialize(
        tokenized.withColumn(
            "folder", F.pmod(F.hash("lang"), F.lit(LANGUAGE_PARTITIONS))
        ),
        ["folder"],
    )
    groups = materialize(
        tokenized.groupBy(*GROUP_KEYS, "folder").agg(
            F.count("*").alias("n"), F.sum("weight").alias("weight")
        )
    )
    size_aggs = (
        F.sum("n").alias("n"),
        F.sum("weight").alias("weight"),
        F.count("*").alias("sources"),
    )
    languages = groups.groupBy("lang", "folder").agg(*size_aggs)
    languages = (
        languages.filter(f"n >= {min_documents:d} AND weight > 0")
        .orderBy(F.desc("weight"))
        .collect()
    )

    def count_assigned_languages(worker_id: int) -> list[DataFrame]:
        counts = []
        for lang, partition, _, weight, num_sources in languages[
            worker_id::MAX_CONCURRENT_LANGUAGES
        ]:
            lang_documents = tokenized.filter(
                (F.col("folder") == partition) & (F.col("lang") == lang)
            )
            fit_tasks = math.ceil(weight / FIT_TASK_BYTES)
            for shard in _split_by_vocabulary_size(
                lang_documents, weight, min_documents, vocabulary_bytes
            ):
                counts.append(
                    _count_by_source(
                        shard, num_sources, min_documents, fit_tasks
                    ).withColumn("lang", F.lit(lang))
                )
        return counts

    spark = documents.sparkSession
    results = run_concurrently(
        spark,
        (
            partial(count_assigned_languages, worker_id)
            for worker_id in range(MAX_CONCURRENT_LANGUAGES)
        ),
    )
    release(tokenized)
    empty_df = spark.createDataFrame(
        [], "lang string, source string, term string, count long"
    ).limit(0)
    return groups.select(GROUP_KEYS), reduce(
        DataFrame.unionByName,
        (df for worker_dfs in results for df in worker_dfs),
        empty_df,
    )


def select_witness_terms(texts: pa.Array, min_documents: int) -> pa.Array:
    """Return each text's distinct terms that appear in fewer than ``min_documents`` earlier texts.

    Every term is space-terminated. A term has at least ``min_documents`` witnesses if and only if it appears in at
    least that many texts, regardless of how the texts are split into blocks.
    """
    data, offsets = flatten(texts)
    term_offsets = np.append(0, np.flatnonzero(data == SPACE_BYTE) + 1).astype(np.int32)
    terms = pc.dictionary_encode(to_binary(data, term_offsets))
    postings = terms.indices.to_numpy().astype(np.int64) << 32
    postings |= np.repeat(
        np.arange(len(texts), dtype=np.int32),
        np.diff(np.searchsorted(term_offsets, offsets)),
    )
    postings.sort()
    postings = postings[changes(postings)]
    is_witness = np.ones(len(postings), bool)
    is_witness[min_documents:] = (
        postings[min_documents:] ^ postings[:-min_documents] > LOW_32_BITS_MASK
    )
    postings = postings[is_witness]
    by_text = np.sort((postings & LOW_32_BITS_MASK) << 32 | postings >> 32)
    witnesses = flatten(terms.dictionary.take(by_text & LOW_32_BITS_MASK))
    return to_binary(
        witnesses.values,
        witnesses.offsets[np.searchsorted(by_text >> 32, np.arange(len(texts) + 1))],
    )


def _split(min_documents: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block in _blocks(batches):
        lang_ids = pc.dictionary_encode(
            block["lang"].combine_chunks()
        ).indices.to_numpy()
        for row_indices in np.split(
            np.argsort(lang_ids, kind="stable"), np.cumsum(np.bincount(lang_ids))[:-1]
        ):
            lang, source, texts = (
                column.combine_chunks() for column in block.take(row_indices).columns
            )
            witnesses = select_witness_terms(texts, max(min_documents, 1))
            num_terms = pc.count_substring(witnesses, " ").to_numpy().astype(np.int64)
            estimated_bytes = (
                pc.binary_length(witnesses).to_numpy() + TERM_OVERHEAD * num_terms
            )
            yield [
                lang,
                source,
                *(
                    pc.ascii_rtrim(array.view(pa.string()), " ")
                    for array in (texts, witnesses)
                ),
                estimated_bytes,
            ]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield blocks of whole rows, about ``BLOCK_BYTES`` each, with texts normalized to space-terminated terms."""
    buffer, buffered_bytes = [], 0
    for batch in slices(batches):
        data, offsets = flatten(
            pc.binary_join_element_wise(batch["text"].cast(pa.binary()), b"", b" ")
        )
        data = np.frombuffer(data.tobytes().translate(LETTERS_TABLE), np.uint8)
        is_extra_space = (data == SPACE_BYTE) & np.append(True, data[:-1] == SPACE_BYTE)
        texts = to_binary(
            data[~is_extra_space],
            offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
        )
        buffer.append(batch.select(GROUP_KEYS).append_column("text", texts))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes > BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_term_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield partial term counts, keyed by 56 bits of the term's hash and the 8-bit log of its estimated size."""

    def count_keys(chunks: list[np.ndarray]) -> list[np.ndarray]:
        keys = np.sort(np.concatenate([np.zeros(0, np.int64), *chunks]))
        run_starts = np.flatnonzero(changes(keys))
        return [keys[run_starts], np.diff(run_starts, append=len(keys))]

    buffer: list[np.ndarray] = []
    for batch in slices(batches):
        words = TokenizedTexts(flatten(batch["text"]), LETTERS_TABLE)
        log_sizes = np.ceil(
            8 * np.log2(words.ends - words.starts + TERM_OVERHEAD)
        ).astype(np.int64)
        buffer.append(words.hashes.values.view(np.int64) << 8 | log_sizes)
        if sum(map(len, buffer)) > DISTANCE_BATCH_SIZE:
            yield count_keys(buffer)
            buffer = []
    yield count_keys(buffer)


def _split_by_vocabulary_size(
    documents: DataFrame, weight: int, min_documents: int, max_bytes: int
) -> Iterator[DataFrame]:
    """Shard one language's documents by term hash so that each shard's vocabulary fits in ``max_bytes``.

    ``weight`` is the estimated size of all witnesses in bytes. Each vocabulary term has at least ``min_documents``
    witnesses, which bounds the vocabulary size. Frequent terms are only counted if that bound exceeds the limit.
    """
    weight //= min_documents
    if weight > max_bytes:
        by_term = map_batches(
            _witnesses_as_text(documents), _count_term_hashes, "term long, uses long"
        ).groupBy("term")
        frequent_terms = by_term.agg(F.sum("uses").alias("uses")).filter(
            F.col("uses") >= min_documents
        )
        weight = frequent_terms.selectExpr(
            "coalesce(sum(pow(2, (term & 255) / 8)), 0)"
        ).first()[0]
    if weight <= max_bytes:
        yield documents
        return
    num_shards = math.ceil(2 * weight / max_bytes)
    sorted_terms_sql = f"sort_array(transform({_TERMS_SQL}, term -> struct(pmod(hash(term), {num_shards}) AS piece, term)))"
    boundaries_sql = "filter(sequence(0, size(dealt)), at -> NOT get(dealt, at).piece <=> get(dealt, at - 1).piece)"
    shard_sql = "struct(array_join(slice(dealt, first + 1, cuts[at + 1] - first).term, ' ') AS text, dealt[first].piece)"
    shards_sql = (
        f"transform(slice(cuts, 1, size(cuts) - 1), (first, at) -> {shard_sql})"
    )
    sharded = (
        documents.filter("text != ''")
        .selectExpr("source", f"{sorted_terms_sql} AS dealt")
        .selectExpr("*", f"{boundaries_sql} AS cuts")
    )
    sharded = materialize(
        sharded.selectExpr("source", f"inline_outer({shards_sql})"), ["piece"]
    )
    yield from (
        sharded.filter(F.col("piece") == shard).withColumn("witnesses", F.col("text"))
        for shard in range(num_shards)
    )
    release(sharded)


def _witnesses_as_text(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("witnesses AS text")


def _count_by_source(
    documents: DataFrame, num_sources: int, min_documents: int, fit_tasks: int
) -> DataFrame:
    """Fit a vectorizer and count each vocabulary term per source.

    Uses ``Summarizer.normL1``, which is exact below 2^53, because ``Summarizer.sum`` is derived from rounded means.
    """
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="vector",
        minDF=min_documents,
        vocabSize=UNBOUNDED_VOCAB_SIZE,
    )
    model = vectorizer.fit(
        _witnesses_as_text(documents)
        .selectExpr(f"{_TERMS_SQL} AS terms")
        .coalesce(fit_tasks)
    )
    terms = pa.array(model.vocabulary, pa.string())
    vocabulary = documents.sparkSession.createDataFrame(
        pa.table({"index": np.arange(len(terms)), "term": terms})
    )
    vectors = model.transform(documents.selectExpr("source", f"{_TERMS_SQL} AS terms"))
    if 0 < num_sources * len(terms) <= DENSE_CELLS:
        sums = vectors.groupBy("source").agg(
            Summarizer.normL1(F.col("vector")).alias("vector")
        )
        sums = sums.select(
            "source",
            F.posexplode(vector_to_array(F.col("vector"))).alias("index", "count"),
        )
    else:
        entries = vectors.select(
            "source", F.unwrap_udt(F.col("vector")).alias("sparse")
        )
        entries = entries.selectExpr(
            "source",
            "inline(arrays_zip(sparse.indices, sparse.values)) AS (index, count)",
        )
        sums = entries.groupBy("source", "index").agg(F.sum("count").alias("count"))
    term_counts = sums.filter("count > 0").join(F.broadcast(vocabulary), "index")
    return materialize(
        term_counts.selectExpr("source", "term", "bigint(count) AS count")
    )


def _compute_pairwise_distances(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the L1 distance between the term shares of each pair of sources in a language.

    A term missing from a source gets that source's ``floor`` share, so the baseline distance assumes both sources lack
    every term. It is corrected for each source's own terms, grouped by share, assuming the other source lacks them.
    A second correction accounts for shared terms.
    """
    floor_diff_sql = "abs(floor - other_floor)"
    other_sources = groups.selectExpr(
        "lang", "peers", "source AS other", "floor AS other_floor"
    )
    share_counts = lookup(cells.groupBy(*GROUP_KEYS, "p").count(), groups, GROUP_KEYS)
    baseline, one_sided = (
        salted_join(df, other_sources, ["lang", "peers"], F.col("peers"), "source")
        for df in (groups, share_counts)
    )
    components = (
        (baseline, "source < other", f"kept * {floor_diff_sql}"),
        (
            one_sided,
            "source != other",
            f"count * (abs(p - other_floor) - {floor_diff_sql})",
        ),
        (_shared_term_corrections(cells), "source != other", "correction"),
    )
    pair_keys = (
        "lang",
        "least(source, other) AS low",
        "greatest(source, other) AS high",
    )
    contributions = (
        df.filter(predicate).selectExpr(*pair_keys, f"{value_sql} AS value")
        for df, predicate, value_sql in components
    )
    distances = (
        reduce(DataFrame.union, contributions)
        .groupBy("lang", "low", "high")
        .agg(F.sum("value").alias("value"))
    )
    directed = distances.selectExpr(
        "lang", "value", "stack(2, low, high, high, low) AS (source, item)"
    )
    return directed.selectExpr(*GROUP_KEYS, "'pair' AS part", "item", "value")


def _shared_term_corrections(cells: DataFrame) -> DataFrame:
    """Return partial sums of the shared-term ``correction`` for each (``source``, ``other``) pair.

    A term's sources are salted into slices, and each pair of slices forms a *tile*. This spreads a term shared by all
    sources across many tasks. Source pairs are aggregated within a tile without being materialized as rows.
    """
    num_slices = F.ceil(F.col("users") / SOURCES_PER_SLICE)
    salted = (
        cells.filter("users > 1")
        .withColumn("own", hash_salt("source", num_slices))
        .withColumn("met", explode_salts(num_slices))
    )
    tile_exprs = (
        "least(own, met) * users + greatest(own, met) AS tile",
        "tinyint(sign(own - met)) AS side",
    )
    tiles = salted.selectExpr(
        *GROUP_KEYS, "term", *tile_exprs, "floor", "p"
    ).repartition("lang", "term", "tile")
    # A numeric sort prefix avoids most string comparisons.
    sort_prefix = F.expr("shiftleft(bigint(hash(lang)), 32) ^ hash(term, tile)")
    sorted_tiles = tiles.sortWithinPartitions(sort_prefix, "lang", "term", "tile")
    return map_batches(
        sorted_tiles,
        _sum_tile_corrections,
        "lang string, source string, other string, correction long",
    )


def _sum_tile_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Sum the corrections per source pair by pairing each cell with the earlier cells in its tile.

    In a single-slice tile all cells are paired; otherwise only cells from opposite slices are.
    """
    carryover: list[pa.RecordBatch] = []
    for chunk in (
        batch.slice(start, CELLS_AT_ONCE)
        for batch in batches
        for start in range(0, len(batch), CELLS_AT_ONCE)
    ):
        cells = pa.concat_batches([*carryover, chunk])
        lang, source, term = (
            pc.dictionary_encode(cells[name]).indices.to_numpy()
            for name in (*GROUP_KEYS, "term")
        )
        tile, side, floor, p = (
            cells[name].to_numpy() for name in ("tile", "side", "floor", "p")
        )
        tile_starts = np.flatnonzero(changes(lang, term, tile))
        _, num_preceding = expand_counts(np.diff(tile_starts, append=len(cells)))
        num_preceding[: len(cells) - len(chunk)] = 0
        carryover = [cells.slice(tile_starts[-1])]

        left, lag = expand_counts(num_preceding)
        right = left - lag - 1
        is_valid_pair = side[left] == -side[right]
        left = left[is_valid_pair]
        right = right[is_valid_pair]
        left_p = p[left]
        left_floor = floor[left]
        right_p = p[right]
        right_floor = floor[right]
        already_counted = (
            abs(left_p - right_floor)
            + abs(left_floor - right_p)
            - abs(left_floor - right_floor)
        )

        _, first_rows, group_ids = np.unique(
            lang * np.int64(len(cells)) + source, return_index=True, return_inverse=True
        )
        pairs = pc.dictionary_encode(
            pa.array(group_ids[left] * len(first_rows) + group_ids[right])
        )
        totals = np.zeros(len(pairs.dictionary), np.int64)
        np.add.at(
            totals, pairs.indices.to_numpy(), abs(left_p - right_p) - already_counted
        )
        left, right = (
            first_rows[ids]
            for ids in np.divmod(pairs.dictionary.to_numpy(), len(first_rows))
        )
        yield [
            cells["lang"].take(left),
            cells["source"].take(left),
            cells["source"].take(right),
            totals,
        ]
