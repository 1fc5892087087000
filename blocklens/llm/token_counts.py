"""Exact token counts using a two-tier map-side lookup that avoids shuffling pre-tokens.

Token counts for the most frequent pre-tokens are broadcast. Other pre-tokens are looked up in a
cache local to each Python worker and encoded on a cache miss. The frequent pre-tokens come from a
sample, which affects performance but not the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blocklens.llm.documents import slice_by_size
from blocklens.llm.tokenizer import encode_words, pre_tokenize

# Together with the entry limits, this bounds the memory used by the lookup table and each cache.
_MAX_CACHED_WORD_CHARS = 64
_WORDS_PER_BATCH = 2**20


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    table_entries: int = 2**17,
    cache_entries: int = 2**18,
    sample_documents: int = 5_000,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` without adding special tokens.

    Null text has zero tokens. An existing `n_tokens` column is replaced. Rows are counted
    independently, so ids and duplicates have no effect, and empty input produces empty output.
    """
    sc = documents.sparkSession.sparkContext
    lookup = _build_token_count_lookup(
        documents, tokenizer, table_entries, sample_documents
    )
    # Each worker deserializes a broadcast once, so the initially empty cache persists across tasks.
    broadcast_state = sc.broadcast((lookup, {}, tokenizer))

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        worker_lookup, cache, worker_tokenizer = broadcast_state.value
        counts = []
        for row_slice in slice_by_size(texts.value_lengths(), _WORDS_PER_BATCH):
            occurrences = texts[row_slice].flatten().dictionary_encode()
            words = occurrences.dictionary.to_pylist()
            lengths = np.array(
                [worker_lookup.get(w) or cache.get(w, 0) for w in words], np.int32
            )
            miss_indices = np.flatnonzero(lengths == 0)
            uncached_words = [words[i] for i in miss_indices]
            lengths[miss_indices] = (
                encode_words(worker_tokenizer, uncached_words)
                .value_lengths()
                .to_numpy()
            )
            _update_cache(
                cache,
                zip(uncached_words, lengths[miss_indices].tolist()),
                cache_entries,
            )

            end_offsets = np.cumsum(texts[row_slice].value_lengths().to_numpy())
            counts += map(
                np.sum,
                np.split(lengths[occurrences.indices.to_numpy()], end_offsets[:-1]),
            )
        return pa.array(counts, pa.int64())

    return documents.withColumn("n_tokens", token_count(F.expr(pre_tokenize("text"))))


def _build_token_count_lookup(
    documents: DataFrame, tokenizer: Tokenizer, max_entries: int, sample_documents: int
) -> dict[str, int]:
    """Map the most frequent pre-tokens in a sample of the documents to their token counts."""

    def encode_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for words in batch["words"]:
                counts.update(words.values.to_numpy(zero_copy_only=False))
                if len(counts) > 2 * max_entries:
                    counts = Counter(dict(counts.most_common(max_entries)))
        words = [
            w
            for w, _ in counts.most_common(max_entries)
            if len(w) <= _MAX_CACHED_WORD_CHARS
        ]
        lengths = encode_words(tokenizer, words).value_lengths()
        yield pa.record_batch({"word": pa.array(words, pa.string()), "tokens": lengths})

    fraction = min(1.0, sample_documents / max(1, documents.count()))
    sample_df = documents.select("text").sample(fraction, seed=0).repartition(1)
    words_df = sample_df.selectExpr(f"{pre_tokenize('text')} AS words")
    table = words_df.mapInArrow(
        encode_frequent_words, "word string, tokens int"
    ).toArrow()
    return dict(zip(table["word"].to_pylist(), table["tokens"].to_pylist()))


def _update_cache(
    cache: dict[str, int], lengths: Iterator[tuple[str, int]], max_entries: int
) -> None:
    """Add token counts to the cache, clearing it whenever it exceeds `max_entries`."""
    for word, length in lengths:
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            cache[word] = length
        if len(cache) > max_entries:
            cache.clear()
