import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tarnhouse.llm.arrays import rebatch_by_group
from tarnhouse.llm.linking import Matcher, link_components
from tarnhouse.session import create_local_dataframe
from tests.llm.texts import brute_force_components


def test_finds_all_sparse_links_when_hot_keys_are_split_into_blocks(
    spark, many_small_tasks
):
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.randrange(600),
            0.25,
            rng.randrange(3),
            rng.sample(range(4), 2),
            rng.randrange(3),
        )
        for n in range(200)
    ]
    schema = "item long, payload long, load double, home long, keys array<long>, n_indexed int"

    def link_block(block):
        assert len(block.payloads) < 40
        for probe in block.probes:
            for target in block.targets:
                if abs(block.payloads[probe] - block.payloads[target]) <= 1:
                    block.unite(probe, target)

    matcher = Matcher(lambda payloads: payloads.to_pylist(), link_block)
    actual = dict(
        link_components(create_local_dataframe(spark, rows, schema), matcher).collect()
    )

    def are_similar(a, b):
        return abs(a[1] - b[1]) <= 1

    def must_link(a, b):
        return are_similar(a, b) and any(
            set(x[4][: x[5]]) & set(y[4]) for x, y in [(a, b), (b, a)]
        )

    assert all(
        actual[n] == actual[root]
        for n, root in enumerate(brute_force_components(rows, must_link))
    )
    all_pairs_labels = brute_force_components(rows, are_similar)
    assert all(
        all_pairs_labels[item] == all_pairs_labels[component]
        for item, component in actual.items()
    )


@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_rebatch_splits_only_at_group_boundaries(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(table.to_batches(batch_size), "key")
    ]
    assert sum(key_batches, []) == sorted(keys)
    assert all(a[-1] != b[0] for a, b in zip(key_batches, key_batches[1:]))
