"""Distributed BPE encoding via a distinct-word table, and decoding via a vocabulary table.

Spark pre-tokenizes the texts into words, and documents are hashed into blocks of bounded size. Each
block's distinct words are hash-partitioned into lookup requests against the word table. Every
distinct word in the corpus is encoded once, and the responses are joined back to the word positions
in each block. Even the most frequent word is thus looked up once per block, not per occurrence.

Words and ids are shuffled as compressed lists. Individual rows would be several times the size of
the corpus.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blocklens.functions.sql import Sql, to_named_columns
from blocklens.llm.documents import slice_by_size, get_shuffle_partitions
from blocklens.llm.tokenizer import encode_words, pre_tokenize
from blocklens.sources.scratch import materialize

MAX_BLOCK_BYTES = 12 * 2**20
MIN_BLOCK_BYTES = 2**20
_IDS_AT_ONCE = 2**19

# 0xFF is a safe delimiter: it never occurs in UTF-8 or as the last byte of a little-endian id.
_WORD_SEPARATOR = b"\xff"
_ID_SEPARATOR = _WORD_SEPARATOR * 4
_TOKEN_ID_DTYPE = np.dtype("<i4")

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each row's full `text` without adding special tokens, returning `doc_id` and `ids`.

    Null or empty text yields empty `ids`. A special token's string in the text is encoded as that
    token. Rows with a null `doc_id` and duplicate rows are preserved. Other columns are ignored,
    and empty input produces empty output.
    """
    cogrouped = _cogroup_blocks_with_token_ids(documents, tokenizer)
    return cogrouped.applyInArrow(_assemble_token_ids, "doc_id long, ids array<int>")


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Fuse `encode` and `decode`, using one Python worker per task instead of two."""
    vocab_bc = documents.sparkSession.sparkContext.broadcast(
        build_vocab_table(tokenizer)
    )

    def encode_and_decode(block: pa.Table, responses: pa.Table) -> pa.Table:
        encoded = _assemble_token_ids(block, responses)
        texts = list(_decode_token_ids(encoded["ids"].chunks, vocab_bc.value))
        return encoded.append_column("decoded", pa.chunked_array(texts, pa.string()))

    cogrouped = _cogroup_blocks_with_token_ids(documents, tokenizer)
    return cogrouped.applyInArrow(
        encode_and_decode, "doc_id long, ids array<int>, decoded string"
    )


def _cogroup_blocks_with_token_ids(
    documents: DataFrame, tokenizer: Tokenizer
) -> PandasCogroupedOps:
    """Cogroup each block of documents with the token ids of its distinct words."""
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    words_df, num_partitions = split_into_word_blocks(documents)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_word_requests(block, num_partitions)

    def encode_requests(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_requested_words(requests, tokenizer_bc.value)

    blocks = words_df.groupBy("block")
    requests_df = blocks.applyInArrow(
        build_requests, "part long, block long, words binary"
    )
    responses_df = requests_df.groupBy("part").applyInArrow(
        encode_requests, "block long, words binary, ids binary"
    )
    return blocks.cogroup(responses_df.groupBy("block"))


def split_into_word_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame of `block`, `doc_id` and compressed `words`, and the number of blocks.

    Rows are assigned to blocks by content hash, so the assignment is stable across task retries. If
    one row's duplicates would skew a block, rows are hashed by position instead and materialized.
    """
    row_stats_df = documents.groupBy(F.xxhash64("doc_id", "text")).agg(
        *to_named_columns(
            size="max(nvl(octet_length(text), 0) + 32L)", copies="count(*)"
        )
    )
    total_bytes, max_duplicate_bytes = row_stats_df.selectExpr(
        "nvl(sum(size * copies), 1)", "nvl(max(size * (copies - 1)), 0)"
    ).first()
    block_bytes = min(
        MAX_BLOCK_BYTES,
        max(MIN_BLOCK_BYTES, total_bytes // get_shuffle_partitions(documents)),
    )
    num_blocks = -(-total_bytes // block_bytes)

    @F.arrow_udf("binary")
    def compress(word_lists: pa.Array) -> pa.Array:
        return _compress(words.as_py() for words in word_lists)

    def assign_blocks(hash_key: Sql) -> DataFrame:
        words = f"binary(array_join({pre_tokenize('text')}, string(X'{_WORD_SEPARATOR.hex()}')))"
        return documents.select(
            *to_named_columns(
                block=f"pmod(xxhash64({hash_key}), {num_blocks})",
                doc_id="bigint(doc_id)",
            ),
            compress(F.expr(words)).alias("words"),
        )

    if max_duplicate_bytes > block_bytes // 2:
        return materialize(assign_blocks("monotonically_increasing_id()")), num_blocks
    return assign_blocks("doc_id, text"), num_blocks


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `ids` into a `decoded` text column, replacing any existing column of that name.

    Uses a map-side join against the broadcast vocabulary table, which has one row per token.
    Special tokens are kept. Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(
        build_vocab_table(tokenizer)
    )

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _decode_token_ids(batches, vocab_bc.value)

    return encoded_df.withColumn(
        "decoded", decode_batches(F.col("ids").cast("array<int>"))
    )


def build_vocab_table(tokenizer: Tokenizer) -> pa.Table:
    """Build a lookup table from each token `id` to its raw bytes, `piece`."""
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte.update({chr(0x100 + n): byte for n, byte in enumerate(non_printable)})
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )
        for token in vocabulary
    ]
    return pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})


def _build_word_requests(block: pa.Table, num_partitions: int) -> pa.Table:
    """Hash-partition the block's distinct words into one request per word table partition."""
    by_partition = defaultdict(list)
    for word in _distinct_words(block):
        by_partition[zlib.crc32(word) % num_partitions].append(word)
    return pa.table(
        {
            "part": pa.array(list(by_partition), pa.int64()),
            "block": pa.repeat(block["block"][0], len(by_partition)),
            "words": _compress(
                _WORD_SEPARATOR.join(sorted(words)) for words in by_partition.values()
            ),
        }
    )


def _encode_requested_words(
    requests: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    """Encode one partition of the word table and yield the token ids for each request.

    Frequent words are requested by every block, so requests are streamed and only the per-word
    cache stays in memory.
    """
    word_to_ids: dict[bytes, bytes] = {}
    for batch in requests:
        new_words = [word for word in _distinct_words(batch) if word not in word_to_ids]
        encoded = encode_words(tokenizer, [word.decode() for word in new_words])
        ids = encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE)
        spans = pairwise(encoded.offsets.to_numpy())
        word_to_ids.update(
            (word, ids[start:end].tobytes())
            for word, (start, end) in zip(new_words, spans)
        )
        word_lists = _unpack(batch["words"], _WORD_SEPARATOR)
        packed_ids = _compress(
            _ID_SEPARATOR.join(map(word_to_ids.__getitem__, words))
            for words in word_lists
        )
        yield pa.record_batch(
            {"block": batch["block"], "words": batch["words"], "ids": packed_ids}
        )


def _assemble_token_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
    """Look up each word's token ids and concatenate them in order for each document."""
    words = chain.from_iterable(_unpack(responses["words"], _WORD_SEPARATOR))
    word_to_ids = dict(
        zip(words, chain.from_iterable(_unpack(responses["ids"], _ID_SEPARATOR)))
    )
    ids, lengths = bytearray(), []
    for doc_words in _unpack(block["words"], _WORD_SEPARATOR):
        id_bytes = b"".join(map(word_to_ids.__getitem__, doc_words))
        ids += id_bytes
        lengths.append(len(id_bytes) // _TOKEN_ID_DTYPE.itemsize)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "ids": _to_list_array(np.frombuffer(ids, _TOKEN_ID_DTYPE), lengths),
        }
    )


def _decode_token_ids(
    batches: Iterable[pa.ListArray], table: pa.Table
) -> Iterator[pa.Array]:
    """Decode each list of ids to text with the vocabulary table, one chunk of rows at a time."""
    vocab_ids, pieces = (column.combine_chunks() for column in table.columns)
    for id_lists in batches:
        lengths = id_lists.value_lengths().fill_null(0)
        for row_slice in slice_by_size(lengths, _IDS_AT_ONCE):
            matched = pieces.take(
                pc.index_in(id_lists[row_slice].flatten(), vocab_ids)
            ).fill_null(b"")
            joined = pc.binary_join(
                _to_list_array(matched, lengths[row_slice].to_numpy()), b""
            )
            yield pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )


def _distinct_words(rows: pa.Table | pa.RecordBatch) -> list[bytes]:
    return list(set(chain.from_iterable(_unpack(rows["words"], _WORD_SEPARATOR))))


def _compress(values: Iterable[bytes]) -> pa.Array:
    return pa.array(map(zstandard.ZstdCompressor().compress, values), pa.binary())


def _unpack(packed: pa.ChunkedArray, separator: bytes) -> Iterator[list[bytes]]:
    """Lazily decompress and split each value, so a whole block is never uncompressed in memory."""
    decompressor = zstandard.ZstdDecompressor()
    return (decompressor.decompress(value.as_py()).split(separator) for value in packed)


def _to_list_array(
    values: pa.Array | np.ndarray, lengths: Iterable[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)
