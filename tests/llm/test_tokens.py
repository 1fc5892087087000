import os
import random
from hashlib import sha256
from pathlib import Path

import pytest

from blocklens.llm import bpe, queries
from blocklens.llm.token_counts import count_tokens
from blocklens.llm.tokenizer import load_tokenizer, pre_tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import executed_plan, make_df, collect_tuples


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    fragments = [
        *"  \n\t\xa0.,'!<|5",
        "a",
        "the",
        "s",
        "ll",
        "É",
        "я",
        "語",
        "🙂",
        "<|endoftext|>",
    ]
    random_texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(600)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_prose(1, 40_000),
        "x" * 20_000,
        " " * 20_000,
    ]
    return [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, texts[3])]


def test_texts_are_split_only_at_pre_token_boundaries(spark, tokenizer):
    characters = [chr(code) for code in (*range(0x3100), *range(0xFE00, 0x10000))]
    texts = [f"a{c}. {c}{c}, {c} {c}!  {c}b'{c}" for c in characters]
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    for text, pieces in collect_tuples(
        make_documents(spark, texts).selectExpr("text", pre_tokenize("text"))
    ):
        assert [t for piece in pieces for t, _ in split(piece)] == [
            t for t, _ in split(text)
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_non_byte_level_tokenizers(name):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], name)))


@pytest.mark.parametrize(
    "limits", [{}, {"table_entries": 9, "cache_entries": 50, "sample_documents": 20}]
)
def test_token_counts_are_exact_regardless_of_cache_limits(
    spark, tokenizer, rows, configure, limits
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, rows)), tokenizer, **limits
    )
    actual = collect_tuples(counts_df.select("text", "n_tokens"))
    assert len(actual) == len(rows)
    assert actual == [
        (text, len(encode_token_ids(tokenizer, text))) for text, _ in actual
    ]


def test_token_counting_does_not_shuffle(spark, small, small_texts, tokenizer):
    counts_df = queries.token_counts(spark, small)
    assert "Exchange" not in executed_plan(counts_df)
    token_counts = {
        n: len(encode_token_ids(tokenizer, text)) for n, text in small_texts.items()
    }
    expected = [
        (n, len(small_texts[n].encode()), count, count > 512)
        for n, count in token_counts.items()
    ]
    assert collect_tuples(counts_df) == sorted(expected)


def test_ids_match_tokenizer_and_decode_to_original_text(
    spark, tokenizer, rows, monkeypatch
):
    monkeypatch.setattr(bpe, "MAX_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(bpe, "_IDS_AT_ONCE", 500)
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    encoded_df = bpe.encode(docs_df, tokenizer)
    expected = [(n, encode_token_ids(tokenizer, text), text or "") for n, text in rows]
    assert sorted(
        collect_tuples(bpe.decode(encoded_df, tokenizer)), key=repr
    ) == sorted(expected, key=repr)
    assert sorted(
        collect_tuples(bpe.round_trip(docs_df, tokenizer)), key=repr
    ) == sorted(expected, key=repr)


def test_encodes_words_repeated_across_arrow_batches(
    spark, tokenizer, monkeypatch, configure
):
    monkeypatch.setattr(bpe, "MAX_BLOCK_BYTES", 2_000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    texts = [generate_prose(n % 3, 30) for n in range(90)]
    encoded_df = bpe.encode(make_documents(spark, texts), tokenizer)
    assert collect_tuples(encoded_df) == [
        (n, encode_token_ids(tokenizer, text)) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("repeated", [(7, generate_prose(7, 30)), (None, None)])
def test_duplicate_rows_are_distributed_across_blocks(
    spark, tokenizer, monkeypatch, repeated
):
    monkeypatch.setattr(bpe, "MAX_BLOCK_BYTES", 8_000)
    rows = [*((n, generate_prose(n, 30)) for n in range(200)), *[repeated] * 1000]
    docs_df = make_documents(spark, rows)
    blocks_df, _ = bpe.split_into_word_blocks(docs_df)
    assert max(size for _, size in blocks_df.groupBy("block").count().collect()) < 200
    expected = [(n, encode_token_ids(tokenizer, text)) for n, text in rows]
    assert sorted(collect_tuples(bpe.encode(docs_df, tokenizer)), key=repr) == sorted(
        expected, key=repr
    )


def test_decode_matches_tokenizer_for_arbitrary_ids(spark, tokenizer):
    rng = random.Random(1)
    id_sequences = [rng.choices(range(300), k=6) for _ in range(500)]
    id_sequences += [list(range(tokenizer.get_vocab_size() + 5)), []]
    rows = [*enumerate(id_sequences), (-2, None), (-1, [None, -7, 64])]
    decoded_df = bpe.decode(make_df(spark, "n long, ids array<long>", rows), tokenizer)
    texts = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert collect_tuples(decoded_df.select("n", "decoded")) == [
        (-2, ""),
        (-1, "a"),
        *enumerate(texts),
    ]


def test_round_trip_shuffles_texts_once(spark, small, small_texts, tokenizer):
    result_df = queries.bpe_round_trip(spark, small)
    for doc_id, n_tokens, ids_digest, text_digest in result_df.collect():
        ids = encode_token_ids(tokenizer, small_texts[doc_id])
        assert n_tokens == len(ids)
        assert ids_digest == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert text_digest == sha256(small_texts[doc_id].encode()).hexdigest()
    assert "ReusedExchange" in executed_plan(result_df)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert count_tokens(make_documents(spark, []), tokenizer).collect() == []
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
    assert bpe.round_trip(make_documents(spark, []), tokenizer).collect() == []
