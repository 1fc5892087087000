"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes the Spark session, the previous stage's output, and the source directory. All but
the last preserve their input columns, regardless of name. See each stage's operator in
`blocklens.llm` for how it handles nulls, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.llm import bpe
from blocklens.llm.documents import (
    unpack_passthrough_columns,
    has_word,
    read_table,
    pack_passthrough_columns,
)
from blocklens.llm.line_dedup import dedup_lines
from blocklens.llm.mixing import mix_documents
from blocklens.llm.quality import apply_rules
from blocklens.llm.simhash import drop_near_duplicates
from blocklens.llm.tokenizer import load_tokenizer
from blocklens.sources.scratch import discard, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return unpack_passthrough_columns(
        apply_rules(pack_passthrough_columns(docs, "text")).filter("kept"), docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, and drop documents that lose all their words.

    `n_chars` is recomputed where the text changes. Null and blank texts pass through unchanged.
    """
    is_changed = "size(repeated_lines) + size(similar_lines) > 0"
    deduped_df = (
        dedup_lines(pack_passthrough_columns(docs, "doc_id", "text", "n_chars"))
        .filter(f"NOT ({is_changed}) OR {has_word('text')}")
        .withColumn("n_chars", F.expr(f"if({is_changed}, length(text), n_chars)"))
    )
    return unpack_passthrough_columns(deduped_df, docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source mix, at most twice each, dropping those with no words."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return `doc_id`, `ids`, `n_tokens` and the decoded `text`.

    A null text produces no token IDs and decodes to an empty string.
    """
    tokenizer = load_tokenizer()
    # Materializing the token IDs halves the number of concurrent Python workers per task.
    decoded_df = bpe.decode(materialize(bpe.encode(docs, tokenizer)), tokenizer)
    return decoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "decoded AS text"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    A stage's scratch table is deleted once the next is complete, so at most two exist at a time.
    """
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = materialize(stage(spark, docs, sf_dir))
        if docs is not source_df:
            discard(docs)
        docs = result_df
    return docs
