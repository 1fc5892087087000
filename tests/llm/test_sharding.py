import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pytest

from blocklens.llm import queries, sharding
from blocklens.llm.sharding import assign_shards, find_minimax_cuts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df


def min_shard_capacity(boundaries, num_shards):
    @cache
    def min_capacity_from(start, remaining_shards):
        if remaining_shards == 1:
            return boundaries[-1] - start
        return min(
            max(cut - start, min_capacity_from(cut, remaining_shards - 1))
            for cut in boundaries
            if cut >= start
        )

    return min_capacity_from(0, num_shards)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


@pytest.mark.parametrize(
    ("seed", "shards", "giant"), [(1, 7, 0), (2, 12, 90_000), (3, 1, 0)]
)
def test_cuts_are_optimal_with_coarse_boundary_summary(
    spark, monkeypatch, seed, shards, giant
):
    monkeypatch.setattr(sharding, "OUTLINE_BITS", 5)
    rng = random.Random(seed)
    sizes = [int(rng.lognormvariate(5, 1)) + 1 for _ in range(300)]
    sizes[200] += giant
    boundaries = list(accumulate(sizes))
    cuts = find_minimax_cuts(make_df(spark, "boundary long", zip(boundaries)), shards)
    shard_sizes = [end - start for start, end in pairwise(cuts)]
    assert set(cuts[1:]) <= set(boundaries) and (cuts[0], cuts[-1]) == (
        0,
        boundaries[-1],
    )
    assert len(shard_sizes) == shards and min(shard_sizes) > 0
    assert max(shard_sizes) == min_shard_capacity(boundaries, shards)


def test_corpus_is_balanced_across_all_shards(spark, sample):
    result_df = queries.balanced_shards(spark, sample)
    assert_no_python_udfs(result_df)
    shards = group_by_shard(result_df.collect())
    shard_sizes = [
        sum(row.size for row in shard_rows) for shard_rows in shards.values()
    ]
    assert sorted(shards) == list(range(40))
    assert max(shard_sizes) < 1.25 * sum(shard_sizes) / 40


def test_duplicate_texts_share_a_shard_despite_skew(spark, as_on_a_cluster):
    rows = [(n, generate_prose(n, 30) if n % 3 else "a copy") for n in range(300)] + [
        (3, "a copy")
    ] * 5
    rows += [(None, text) for text in [*EDGE_CASE_TEXTS, generate_prose(0, 40_000)]]
    result = assign_shards(
        with_conflicting_columns(make_documents(spark, rows)), 6
    ).collect()
    assert len(group_by_shard(result)) == 6
    contents = [(text or "").encode() for _, text in rows]
    expected = sorted((len(content) + 16, zlib.crc32(content)) for content in contents)
    assert sorted((row.size, row.text_crc32) for row in result) == expected
    assert len({(row.text_crc32, row.shard) for row in result}) == len(set(contents))


def test_fewer_groups_than_shards_leaves_empty_shards(spark):
    result = assign_shards(make_documents(spark, ["a", "b", "a"]), 5).collect()
    assert sorted(map(len, group_by_shard(result).values())) == [1, 2]
    assert assign_shards(make_documents(spark, [])).collect() == []
