"""Weighted source mixing by Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are shuffled with a seed and read as a circular sequence of equal-sized
blocks. The blocks of the mix are the seats, allocated to sources by highest quotient. Consecutive
seats form a shard, so every shard gets a whole number of blocks per source and matches the overall
proportions. Each source fills its quotas from a seeded starting block, wrapping around as needed.
"""

from __future__ import annotations

import heapq
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.errors import JobError
from blocklens.functions.draws import seeded_random
from blocklens.functions.sql import Sql, to_named_columns
from blocklens.llm.documents import (
    ROW_KEY,
    unpack_passthrough_columns,
    pack_passthrough_columns,
    split_words,
)
from blocklens.llm.layout import add_global_offsets
from blocklens.operators.joins import join_lookup
from blocklens.sources.scratch import materialize

# The quota table (one entry per source and shard) is broadcast, so larger tables are rejected.
MAX_QUOTAS = 2_000_000

_ROW_KEY = {**ROW_KEY, "source_key": "xxhash64(source)"}


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` maps sources to weights; unlisted sources get 0. If it is a sequence, it is cycled
    over the sources in code point order, nulls last. The total target is `budget` times the corpus
    word count, but no source is read more than `max_passes` times. Blocks have `max_block_words`
    words, or fewer if the smallest target would otherwise be under `min_blocks` blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_passes: int = 2
    shards: int = 8
    max_block_words: int = 2048
    min_blocks: int = 1000
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError("A mix needs weights and a budget that are not negative")
        if min(self.max_passes, self.shards, self.max_block_words, self.min_blocks) < 1:
            raise ValueError("Passes, shards and blocks must be at least 1")

    def weights_of(self, sources: Sequence[str | None]) -> list[Fraction]:
        if isinstance(self.weights, Mapping):
            return [Fraction(str(self.weights.get(source, 0))) for source in sources]
        return [
            Fraction(str(weight)) for weight, _ in zip(cycle(self.weights), sources)
        ]


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute which word spans of each row are sampled into each shard.

    Returns one row per input row: `doc_id`, `size` in words, the source's `source_size` and
    `target`, `taken` (words sampled, including repeats), `source`, `spans` of
    `(shard, first_word, words)`, and the row key. Each source's sampled word count is within about
    one block of its target.

    A null source is treated like any other source. Null or blank text has no words and is never
    sampled. Duplicate rows and rows with null ids are all counted. Other columns are ignored, and
    empty input produces empty output.
    """
    word_count = f"bigint(size({split_words('text')}))"
    doc_sizes_df = materialize(
        documents.select(
            "doc_id", "source", *to_named_columns(_ROW_KEY, size=word_count)
        )
    )
    quotas_df = F.broadcast(_build_quota_table(doc_sizes_df, config))
    randomized_df = doc_sizes_df.join(
        quotas_df, F.expr("source <=> source_name")
    ).select(
        *doc_sizes_df.columns,
        "source_no",
        *to_named_columns(lot=seeded_random(config.seed, "mix", *_ROW_KEY)),
    )
    return (
        add_global_offsets(randomized_df, ["source_no", "lot", "id_key"])
        .join(quotas_df, "source_no")
        .withColumn(
            "place", F.expr("pmod(start - first_block_start, greatest(source_size, 1))")
        )
        .withColumn("spans", F.expr(_shard_overlap_spans(config)))
        .withColumn(
            "taken", F.expr("aggregate(spans, 0L, (total, span) -> total + span.words)")
        )
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "spans",
            *_ROW_KEY,
        )
    )


def mix_documents(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mix as whole documents, emitting each row with all its columns once per sample.

    Only the documents at either end of a source's block range are partially sampled; their copy
    counts are rounded. Duplicate rows get the same number of copies. See `plan_mix` for all other
    behavior.
    """
    copy_counts_df = materialize(
        plan_mix(documents, config)
        .groupBy(*_ROW_KEY)
        .agg(*to_named_columns(copies="int(round(try_divide(sum(taken), sum(size))))"))
        .filter("copies > 0")
    )
    docs_df = pack_passthrough_columns(documents, "doc_id", "text", "source").select(
        "*", *to_named_columns(_ROW_KEY)
    )
    sampled_df = join_lookup(
        docs_df, copy_counts_df, list(_ROW_KEY), spread_by=["text_key"]
    )
    return unpack_passthrough_columns(
        sampled_df.selectExpr("*", "explode(sequence(1, copies))"), documents
    )


def allocate_capped_targets(
    weights: Sequence[Fraction], limits: Sequence[int], budget: Fraction
) -> list[Fraction]:
    """Allocate `budget` by weight, redistributing any excess over a limit to the other entries."""
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: limits[i] / weights[i]):
        targets[i] = min(Fraction(limits[i]), budget * weights[i] / remaining_weight)
        budget -= targets[i]
        remaining_weight -= weights[i]
    return targets


def allocate_sainte_lague(
    votes: Sequence[Fraction], limits: Sequence[int], seats: int
) -> list[int]:
    """Allocate each seat to the party with the highest `votes / (2 * allocated + 1)`, up to its limit.

    Ties go to the lower index. All quotients above a common divisor are allocated in bulk, which
    leaves about one seat per party for the heap, regardless of the total number of seats.
    """
    seats_per_vote = Fraction(max(0, seats - len(votes))) / (sum(votes) or 1)
    allocated = [
        min(limit, int(vote * seats_per_vote + Fraction(1, 2)))
        for vote, limit in zip(votes, limits)
    ]
    quotient_heap = [
        (-Fraction(vote) / (2 * allocated[i] + 1), i)
        for i, vote in enumerate(votes)
        if vote
    ]
    heapq.heapify(quotient_heap)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and quotient_heap:
        _, i = heapq.heappop(quotient_heap)
        if allocated[i] < limits[i]:
            allocated[i] += 1
            remaining_seats -= 1
            heapq.heappush(
                quotient_heap, (-Fraction(votes[i]) / (2 * allocated[i] + 1), i)
            )
    return allocated


def _build_quota_table(doc_sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, first block offset and cumulative words at shard boundaries."""
    max_sources = MAX_QUOTAS // config.shards
    source_totals = (
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size"))
        .limit(max_sources + 1)
        .collect()
    )
    if len(source_totals) > max_sources:
        raise JobError(
            f"A mix of {config.shards} shards can have at most {max_sources} sources"
        )
    source_totals.sort(key=lambda row: (row[0] is None, row[0]))
    sources = [row[0] for row in source_totals]
    sizes = [row[1] for row in source_totals]

    limits = [config.max_passes * size for size in sizes]
    budget = Fraction(str(config.budget)) * sum(sizes)
    targets = allocate_capped_targets(config.weights_of(sources), limits, budget)
    min_target = min(filter(None, targets), default=0)
    block_size = max(1, min(config.max_block_words, min_target // config.min_blocks))

    total_blocks = round(Fraction(sum(targets), block_size))
    block_limits = [-(-limit // block_size) for limit in limits]
    cumulative_blocks = [
        allocate_sainte_lague(
            targets, block_limits, total_blocks * shard // config.shards
        )
        for shard in range(config.shards + 1)
    ]
    shard_boundaries = [
        [min(limit, blocks[i] * block_size) for blocks in cumulative_blocks]
        for i, limit in enumerate(limits)
    ]
    first_block_starts = [
        start
        + block_size
        * random.Random(f"{config.seed} {source!r}").randrange(size // block_size or 1)
        for source, size, start in zip(sources, sizes, accumulate(sizes, initial=0))
    ]
    table = pa.table(
        {
            "source_no": pa.array(range(len(sources)), pa.int32()),
            "source_name": pa.array(sources, pa.string()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "first_block_start": pa.array(first_block_starts, pa.int64()),
            "marks": pa.array(shard_boundaries, pa.list_(pa.int64())),
        }
    )
    return doc_sizes_df.sparkSession.createDataFrame(table)


def _shard_overlap_spans(config: MixConfig) -> Sql:
    """Return the spans where a row overlaps each shard's blocks, for every pass over its source.

    Pass -1 covers the tail of the document in which the first block starts.
    """
    pass_offsets = f"transform(sequence(-1, {config.max_passes - 1}), pass -> place + pass * source_size)"
    overlap = (
        "named_struct('shard', shard, 'first_word', greatest(marks[shard] - visit, 0L),"
        " 'words', least(marks[shard + 1], visit + size) - greatest(marks[shard], visit))"
    )
    shard_overlaps = f"transform(sequence(0, {config.shards - 1}), shard -> {overlap})"
    return f"filter(flatten(transform({pass_offsets}, visit -> {shard_overlaps})), span -> span.words > 0)"
