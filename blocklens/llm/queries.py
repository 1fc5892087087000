"""Queries that run each corpus operator on a full table in a directory, with production settings.

The SQL constants are DuckDB reference implementations of two of the queries over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.functions.sql import to_named_columns
from blocklens.llm import bpe
from blocklens.llm.capture_index import build_capture_index
from blocklens.llm.documents import read_table
from blocklens.llm.line_dedup import dedup_lines
from blocklens.llm.lm_scoring import score_documents, train_model
from blocklens.llm.mixing import plan_mix
from blocklens.llm.quality import BASE_RULES, apply_rules
from blocklens.llm.sharding import assign_shards
from blocklens.llm.simhash import near_duplicate_groups
from blocklens.llm.token_counts import count_tokens
from blocklens.llm.tokenizer import load_tokenizer
from blocklens.llm.top_k import quantize, top_k
from blocklens.llm.warc import read_archives, write_archives
from blocklens.sources.scratch import get_checkpoint_dir


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the words sampled from each document for a 150% mix with source weights 5, 2 and 1."""
    plan = plan_mix(read_table(spark, source, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def balanced_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Assign each document a byte-balanced shard and a slot. Adding shards requires resharding."""
    return assign_shards(read_table(spark, source, "documents"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        *to_named_columns(law="'bytes'"),
        "shard",
        "slot",
        *to_named_columns(grown_shard="int(NULL)"),
    )


def nearest_vectors(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the top-k neighbors by inner product for each vector whose id is divisible by 100."""
    vectors = quantize(read_table(spark, source, "embeddings"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    deduped_df = dedup_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduped_df.withColumn(
        "n_removed", F.expr("bigint(size(repeated_lines || similar_lines))")
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_table(spark, source, "documents"))
    hex_fingerprint = to_named_columns(
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )
    return groups.select("doc_id", *hex_fingerprint, "component_id")


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    counts_df = count_tokens(
        read_table(spark, source, "documents"), load_tokenizer(tokenizer_file)
    )
    return counts_df.select(
        "doc_id",
        *to_named_columns(n_bytes="bigint(nvl(octet_length(text), 0))"),
        "n_tokens",
        *to_named_columns(over_limit=f"n_tokens > {limit}"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's main quality signals, whether it is kept, and its failed rules."""
    base_rules = F.lit([rule.name for rule in BASE_RULES])
    return apply_rules(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, source, "documents")
    return bpe.round_trip(documents, load_tokenizer(tokenizer_file)).select(
        "doc_id",
        *to_named_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def pseudo_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a model trained on the full corpus."""
    documents = read_table(spark, source, "documents")
    return score_documents(documents, train_model(documents))


def archive_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory `target`, then read and index them.

    If `target` is not set, the archives are written under the shared checkpoint directory.
    """
    target = (
        target
        or (
            get_checkpoint_dir(spark).temporary_child("blocklens-warc") / "archives"
        ).path
    )
    write_archives(read_table(spark, source, "pages"), target)
    return build_capture_index(read_archives(spark, target, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id, 'revisit', 'response')
           AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""
