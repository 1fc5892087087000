"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each token is predicted from its left and right context, and the log-probabilities are summed. The
network's vocabulary holds the most frequent words. All others map to a single rare token, whose
probability is split among them in proportion to their counts. Word counts cover the whole corpus
and are kept in a DataFrame.

Training uses local SGD with parameter averaging (McDonald, Hall and Mann, 2010): in each step,
every task trains its own replica on the next subset of its documents, and Spark averages the
replicas.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.functions.draws import seeded_random
from blocklens.functions.sql import to_named_columns
from blocklens.llm.documents import slice_by_size
from blocklens.llm.window_network import NetworkShape, WindowNetwork
from blocklens.operators.joins import salted_join
from blocklens.sources.scratch import materialize

# Count and byte-length limits for the frequent words that are broadcast. The rest are joined.
COMMON_WORDS = 2**18
_MAX_COMMON_WORD_BYTES = 64
# Maximum number of replicas trained in parallel, and the number of chunks they are averaged in.
MAX_REPLICAS = 4096
_PARAMETER_CHUNKS = 256

_PUNCTUATION = '.,;:!?()"'
_TEXT_BYTES_PER_BATCH = 4 * 2**20
_TOKENS_AT_ONCE = 2**14


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Each document is used in exactly one step per epoch, with `mask_rate` of its tokens masked.
    """

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    steps_per_epoch: int = 3
    mask_rate: float = 0.15
    batch_tokens: int = 8192
    learning_rate: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the count `n` of each `word` in its training corpus.

    `common_words` holds the top entries of `word_counts` in descending frequency. Its leading
    entries form the network's vocabulary, and the network's last token represents the `rare_total`
    occurrences of all other words.
    """

    network: WindowNetwork
    common_words: pa.Table
    word_counts: DataFrame
    rare_total: int


def train_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the words in `text` and train the network on all documents.

    Words are lowercased, and punctuation marks are separate tokens. Training is deterministic given
    the same rows and partitioning. A corpus with no words yields an untrained model.
    """
    texts_df = documents.select("doc_id", "text")
    word_counts_df = materialize(
        texts_df.select("text")
        .mapInArrow(_count_words, "word string, n long")
        .groupBy("word")
        .agg(*to_named_columns(n="sum(n)"))
    )
    short_words_df = word_counts_df.filter(
        f"octet_length(word) <= {_MAX_COMMON_WORD_BYTES}"
    )
    common_words = short_words_df.filter(
        f"n >= {_min_common_word_count(short_words_df)}"
    ).toArrow()
    common_words = common_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    ).combine_chunks()

    token_counts = np.zeros(config.shape.tokens, np.int64)
    vocab_counts = common_words["n"].to_numpy()[: len(token_counts) - 1]
    token_counts[: len(vocab_counts)] = vocab_counts
    # Add one to reserve probability mass for words that are not in the corpus.
    token_counts[-1] = (
        word_counts_df.selectExpr("nvl(sum(n), 0)").first()[0] - vocab_counts.sum() + 1
    )

    network = WindowNetwork.untrained(config.shape, token_counts, config.seed)
    vocabulary = pa.array(
        common_words["word"][: len(vocab_counts)].to_pylist(), pa.string()
    )
    for epoch in range(config.epochs):
        random_key = seeded_random(config.seed + epoch, "training", "doc_id", "text")
        assigned_step = f"{random_key} % {config.steps_per_epoch}"
        for step in range(config.steps_per_epoch):
            step_df = texts_df.filter(f"{assigned_step} = {step}").select("text")
            network = _train_step(step_df, network, vocabulary, config, epoch)
    return LanguageModel(network, common_words, word_counts_df, int(token_counts[-1]))


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity` for each input row.

    The pseudo-log-likelihood is in nats and covers the whole text. Words missing from the training
    corpus get a count of one. Null or blank text has log-likelihood 0 and null perplexity. Rows
    with null ids and duplicate rows are all returned. Other columns are ignored, and empty input
    produces empty output.
    """
    common_words_bc = documents.sparkSession.sparkContext.broadcast(model.common_words)
    network = model.network
    rare_total = model.rare_total

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_text_size(batches):
            yield _score_batch(batch, network, common_words_bc.value, rare_total)

    schema = "doc_id long, n_tokens long, log_likelihood double, uncommon array<string>"
    scored_df = materialize(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        .mapInArrow(score_partition, schema)
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    # A word that is too long to broadcast, or rare in the training corpus, can still be a hot key
    # in the corpus being scored, so the join is salted.
    uncommon_words_df = scored_df.selectExpr("row_no", "explode(uncommon) AS word")
    # Uncommon words were scored with a count of one, so correct for their actual counts.
    # Summing decimals keeps the result independent of row order.
    corrections_df = (
        salted_join(
            uncommon_words_df,
            model.word_counts.filter("n > 1"),
            ["word"],
            spread_by=["row_no"],
        )
        .groupBy("row_no")
        .agg(*to_named_columns(correction="double(sum(CAST(ln(n) AS DECIMAL(8, 6))))"))
    )
    corrected_score = "(log_likelihood + nvl(correction, 0))"
    return scored_df.join(corrections_df, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        *to_named_columns(
            log_likelihood=corrected_score,
            perplexity=f"exp(try_divide(-{corrected_score}, n_tokens))",
        ),
    )


def _min_common_word_count(word_counts_df: DataFrame) -> int:
    """Return the lowest count threshold that selects at most `COMMON_WORDS` words."""
    cumulative_words = "sum(count) OVER (ORDER BY n DESC) AS words"
    histogram_df = word_counts_df.groupBy("n").count().selectExpr("n", cumulative_words)
    over_limit_df = histogram_df.filter(f"words > {COMMON_WORDS}")
    return over_limit_df.selectExpr("nvl(max(n), 0) + 1").first()[0]


def _train_step(
    texts_df: DataFrame,
    network: WindowNetwork,
    vocabulary: pa.Array,
    config: TrainingConfig,
    epoch: int,
) -> WindowNetwork:
    """Train one replica per task and average them, weighted by the tokens each was trained on."""
    shape = network.shape
    initial_parameters = network.parameters

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = WindowNetwork(shape, initial_parameters.copy())
        tokens_trained = 0
        for batch in _rebatch_by_text_size(batches):
            words, doc_indices = _tokenize_words(batch["text"])
            tokens = (
                pc.index_in(words, vocabulary).fill_null(shape.tokens - 1).to_numpy()
            )
            windows = _ContextWindows(tokens, doc_indices, shape)
            rng = np.random.default_rng([config.seed, epoch, zlib.crc32(tokens)])
            masked_positions = np.flatnonzero(
                rng.random(len(tokens)) < config.mask_rate
            )
            rng.shuffle(masked_positions)
            for start in range(0, len(masked_positions), config.batch_tokens):
                minibatch = masked_positions[start : start + config.batch_tokens]
                replica.learn(
                    windows.around(minibatch), tokens[minibatch], config.learning_rate
                )
            tokens_trained += len(masked_positions)
        if tokens_trained:
            chunks = [
                chunk.tobytes()
                for chunk in np.array_split(replica.parameters, _PARAMETER_CHUNKS)
            ]
            yield pa.record_batch(
                {
                    "piece": range(len(chunks)),
                    "weight": [tokens_trained] * len(chunks),
                    "values": chunks,
                }
            )

    averaged_chunks = (
        texts_df.coalesce(MAX_REPLICAS)
        .mapInArrow(train_replica, "piece long, weight long, values binary")
        .groupBy("piece")
        .applyInArrow(_average_replicas, "piece long, values binary")
        .toArrow()
    )
    if not averaged_chunks.num_rows:
        return network
    parameters = bytearray().join(
        averaged_chunks.sort_by("piece")["values"].to_pylist()
    )
    return WindowNetwork(shape, np.frombuffer(parameters, np.float32))


def _average_replicas(copies: pa.Table) -> pa.Table:
    copies = copies.sort_by([("weight", "ascending"), ("values", "ascending")])
    values = [
        np.frombuffer(chunk, np.float32) for chunk in copies["values"].to_pylist()
    ]
    mean = np.average(values, axis=0, weights=copies["weight"].to_numpy())
    return pa.table(
        {"piece": copies["piece"][:1], "values": [mean.astype(np.float32).tobytes()]}
    )


def _score_batch(
    batch: pa.RecordBatch,
    network: WindowNetwork,
    common_words: pa.Table,
    rare_total: int,
) -> pa.RecordBatch:
    words, doc_indices = _tokenize_words(batch["text"])
    ranks = pc.index_in(words, common_words["word"])
    rare_token = network.shape.tokens - 1
    tokens = np.minimum(ranks.fill_null(rare_token).to_numpy(), rare_token)
    counts = common_words["n"].take(ranks).fill_null(1).to_numpy()
    scores = np.where(tokens == rare_token, np.log(counts / rare_total), 0)
    windows = _ContextWindows(tokens, doc_indices, network.shape)
    for start in range(0, len(tokens), _TOKENS_AT_ONCE):
        minibatch = slice(start, start + _TOKENS_AT_ONCE)
        scores[minibatch] += network.log_probabilities(
            windows.around(minibatch), tokens[minibatch]
        )

    is_uncommon = ranks.is_null().to_numpy(zero_copy_only=False)
    offsets = np.searchsorted(
        doc_indices[is_uncommon], np.arange(batch.num_rows + 1)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.bincount(doc_indices, minlength=batch.num_rows),
            "log_likelihood": np.bincount(doc_indices, scores, batch.num_rows).astype(
                float
            ),
            "uncommon": pa.ListArray.from_arrays(offsets, words.filter(is_uncommon)),
        }
    )


class _ContextWindows:
    """Context window lookup for each token, padded so windows never cross document boundaries."""

    def __init__(
        self, tokens: np.ndarray, doc_indices: np.ndarray, shape: NetworkShape
    ):
        self._places = np.arange(len(tokens)) + (doc_indices + 1) * shape.reach
        padded_length = self._places.max(initial=0) + shape.reach + 1
        self._padded = np.full(padded_length, shape.tokens, np.int32)
        self._padded[self._places] = tokens
        self._steps = np.r_[-shape.reach : 0, 1 : shape.reach + 1][:, None]

    def around(self, positions: np.ndarray | slice) -> np.ndarray:
        return self._padded[self._places[positions] + self._steps]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_text_size(batches):
        words, _ = _tokenize_words(batch["text"])
        yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "n"])


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts, in order, and each word's index into `texts`."""
    texts = pc.utf8_lower(texts.fill_null(""))
    for mark in _PUNCTUATION:
        texts = pc.replace_substring(texts, mark, f" {mark} ")
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(word_lists.flatten(), "")
    return (
        word_lists.flatten().filter(non_empty),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def _rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `_TEXT_BYTES_PER_BATCH` bytes of `text`."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]), _TEXT_BYTES_PER_BATCH
        ):
            yield batch[row_slice]
