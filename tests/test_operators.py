"""Test operators against plain Python references, on inputs that force every large-data code path."""

import itertools
import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnhouse.operators.ancestry import find_ancestors
from tarnhouse.operators.chains import Neighbourhood, with_connected_clusters
from tarnhouse.operators.components import connected_components
from tarnhouse.operators.kmeans import fit_centres, nearest_centre
from tarnhouse.operators.latest import latest_by_key
from tarnhouse.operators.nearby import summarize_nearby
from tarnhouse.operators.quantiles import exact_percentiles
from tarnhouse.operators.sessions import event_spans, merge_spans
from tarnhouse.operators.subtrees import subtree_totals
from tarnhouse.operators.timelines import Timelines, detect_skewed_keys
from tests.compare import assert_same_rows, collect_rows
from tests.records import NOON, make_df


def collect_components(node_labels) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return set(map(frozenset, members.values()))


def expected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def test_latest_by_key_ranks_null_lowest_and_nan_highest():
    df = make_df(
        "k string, at int, v double",
        (None, 1, 5.0),
        (None, 1, math.nan),
        (None, None, 9.0),
        ("a", None, None),
    )
    assert_same_rows(
        latest_by_key(df, ["k"], ["at"], n=F.count("*")),
        [(None, 1, math.nan, 3), ("a", None, None, 1)],
    )


class TestTimelines:
    @pytest.fixture(scope="class")
    @classmethod
    def timelines(cls) -> dict[str, list[tuple]]:
        rng = random.Random(1)
        values = {
            "busy": [None, 1, 1, 1, 2],
            "constant": [3],
            "restless": range(99),
            "single": [None],
        }
        return {
            key: sorted(
                (
                    key,
                    NOON + timedelta(seconds=rng.randrange(600)),
                    n,
                    rng.choice(choices),
                )
                for n in range(1 if key == "single" else 120)
            )
            for key, choices in values.items()
        }

    @pytest.fixture
    def rows(self, timelines):
        return make_df(
            "k string, at timestamp_ntz, n int, v int",
            *itertools.chain(*timelines.values()),
        ).repartition(3)

    @pytest.fixture(
        params=["false", "true", "k < 'd'"], ids=["whole", "split", "mixed"]
    )
    def ordered(self, request) -> Timelines:
        is_skewed = None if request.param == "false" else F.expr(request.param)
        return Timelines(["k"], ["at", "n"], is_skewed)

    def test_only_high_frequency_keys_are_flagged_as_skewed(self, spark):
        df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) as k")
        assert detect_skewed_keys(df, "k") is None
        assert 1000 <= df.filter(detect_skewed_keys(df, "k", limit=500)).count() < 1010

    def test_skewed_key_with_tied_timestamps_is_ranked_across_segments(self, spark):
        df = spark.range(100_000).selectExpr(
            "'hot' as k", "timestamp_ntz '2025-03-09' at", "id n"
        )
        timeline = Timelines(["k"], ["at", "n"], detect_skewed_keys(df, "k"))
        assert (
            timeline.with_recency_rank(df, "rank").filter("rank + n = 100000").count()
            == 100_000
        )
        assert max(
            collect_rows(
                timeline._segmented(df).groupBy("_range").count().select("count")
            )
        ) < (15_000,)

    def test_recency_rank(self, rows, timelines, ordered):
        expected = [
            (*row, len(timeline) - index)
            for timeline in timelines.values()
            for index, row in enumerate(timeline)
        ]
        assert_same_rows(ordered.with_recency_rank(rows, "rank"), expected)

    def test_max_over_preceding_rows(self, rows, timelines, ordered):
        expected = [
            (
                *row,
                max((v for *_, v in timeline[:index] if v is not None), default=None),
            )
            for timeline in timelines.values()
            for index, row in enumerate(timeline)
        ]
        assert_same_rows(ordered.with_earlier_max(rows, "v", "before"), expected)

    def test_runs_continue_across_segments(self, rows, timelines, ordered):
        expected = []
        for timeline in timelines.values():
            runs = [
                list(run)
                for _, run in itertools.groupby(timeline, key=lambda row: row[-1])
            ]
            next_starts = [run[0][1] for run in runs[1:]] + [None]
            expected += [
                (*run[0], run_no, len(run), next_starts[run_no - 1])
                for run_no, run in enumerate(runs, start=1)
            ]
        assert_same_rows(ordered.collapse_runs(rows, ["v"]), expected)


@pytest.mark.parametrize("bucket_bits", [0, 4, 23])
def test_percentiles_are_exact_at_any_bucket_width(bucket_bits):
    rng = random.Random(2)
    groups = {
        "spread": [rng.randrange(-500, 500) for _ in range(300)],
        "tied": [7] * 99 + [8],
        None: [-1],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("tied", None),
        ("void", None),
    ]
    percentiles = {"p0": 0, "p7": 7, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[max(0, -(-len(values) * p // 100) - 1)]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(
            make_df("k string, v bigint", *rows), ["k"], "v", percentiles, bucket_bits
        ),
        expected,
    )


def make_parent_graph() -> dict:
    """Build a node-to-parent map with a long chain, a path into a long cycle, and random edges."""
    rng = random.Random(3)
    parents = {n: n + 1 for n in range(300)} | {
        n: rng.choice([None, *range(400, 460)]) for n in range(400, 450)
    }
    return parents | {n: n + 1 for n in range(500, 560)} | {560: 510, 600: 600}


def get_ancestor_path(parents: dict, start: int) -> list[int]:
    path = [start]
    while parents.get(path[-1]) not in (None, *path):
        path.append(parents[path[-1]])
    return path


def test_find_ancestors_traverses_long_chains_and_terminates_on_cycles():
    parents = make_parent_graph()
    start_nodes = [0, 237, 299, 300, 500, 600, *range(400, 450)]
    expected = [
        (start, node, depth)
        for start in start_nodes
        for depth, node in enumerate(get_ancestor_path(parents, start))
    ]
    ancestors_df = find_ancestors(
        make_df("start bigint", *zip(start_nodes)),
        make_df("node bigint, parent bigint", *parents.items()),
    )
    assert_same_rows(ancestors_df, expected)


@pytest.mark.parametrize("nodes", [range(700), range(300), range(510, 700), range(0)])
def test_subtree_totals_count_each_value_once_per_ancestor(nodes):
    parents = {
        node: parent for node, parent in make_parent_graph().items() if node in nodes
    }
    measures = [(node, node % 2, node, node) for node in [*parents, 999, 999]]
    subtree_values = defaultdict(list)
    for start, parity, *_ in measures:
        for node in get_ancestor_path(parents, start):
            subtree_values[node, parity].append(start)
    totals = subtree_totals(
        make_df("node bigint, parity int, total bigint, least bigint", *measures),
        make_df("node bigint, parent bigint", *parents.items()),
        ["parity"],
        {"total": F.sum, "least": F.min},
    )
    assert_same_rows(
        totals,
        [(*key, sum(values), min(values)) for key, values in subtree_values.items()],
    )


def test_connected_components_merge_across_chunks(many_small_tasks):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1000, 1100)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    node_labels = collect_rows(
        connected_components(make_df("a bigint, b bigint", *edges), chunk_edges=16)
    )
    assert collect_components(node_labels) == expected_components(edges)
    assert len(node_labels) == len(dict(node_labels))


def generate_point_clusters(
    rng: random.Random, count: int, size: int, extent: float, width: float
) -> list[tuple]:
    centres = [[rng.uniform(-extent, extent) for _ in range(3)] for _ in range(count)]
    return [
        tuple(rng.gauss(mean, width) for mean in centre)
        for centre in centres
        for _ in range(size)
    ]


@pytest.mark.parametrize("sparse_size", [2, 1000])
def test_connected_clusters_match_brute_force(sparse_size):
    rng = random.Random(5)
    positions = generate_point_clusters(rng, count=30, size=12, extent=1.6, width=0.04)
    points = [
        (n, 100 * (n // 12 % 4) + rng.randrange(-8, 8), *coords)
        for n, coords in enumerate(positions)
    ]
    points += [(1000 + n, *points[0][1:]) for n in range(20)]
    neighbours = [
        (a[0], b[0])
        for a in points
        for b in points
        if abs(a[1] - b[1]) <= 90 and math.dist(a[2:], b[2:]) <= 1
    ]
    df = make_df("id int, t bigint, x double, y double, z double", *points)
    clustered_df = with_connected_clusters(
        df, Neighbourhood(radius=1.0, duration=90), sparse_size
    )
    assert collect_components(
        collect_rows(clustered_df.select("id", "cluster"))
    ) == expected_components(neighbours)


@pytest.mark.parametrize("sparse_size", [3, 1000])
def test_nearby_summaries_match_brute_force(sparse_size):
    rng = random.Random(6)
    positions = generate_point_clusters(rng, count=6, size=60, extent=1.5, width=0.15)
    points = [(*coords, rng.random()) for coords in positions + [positions[0]] * 30]
    sites = [
        (n, *coords)
        for n, coords in enumerate(
            [positions[0], *generate_point_clusters(rng, 30, 1, extent=2.5, width=0)]
        )
    ]
    expected = []
    for key, *site in sites:
        if neighbours := [
            (distance, value)
            for *coords, value in points
            if (distance := math.dist(site, coords)) <= 1
        ]:
            expected.append(
                (
                    key,
                    len(neighbours),
                    min(neighbours)[0],
                    max(value for _, value in neighbours),
                )
            )
    summaries = summarize_nearby(
        make_df("id int, x double, y double, z double", *sites),
        "id",
        make_df("x double, y double, z double, v double", *points),
        radius=1.0,
        maxima=["v"],
        sparse_size=sparse_size,
        tolerance=0,
    )
    assert_same_rows(summaries, expected)


def test_late_event_merges_two_sessions():
    def make_spans(*micros: int):
        events = make_df(
            "k int, at timestamp_ntz",
            *((1, NOON + timedelta(microseconds=m)) for m in micros),
        )
        return event_spans(events, ["k"], "at", gap=10)

    sessions_df = merge_spans(make_spans(0, 10, 10, 21), ["k"], "at", gap=10)
    assert_same_rows(sessions_df.select("rows_count"), [(3,), (1,)])
    merged_df = merge_spans(sessions_df.union(make_spans(15)), ["k"], "at", gap=10)
    assert_same_rows(merged_df, [(1, NOON, NOON + timedelta(microseconds=21), 5)])


class TestKMeans:
    def clusters(self, points, partitions=1) -> dict[int, int]:
        df = make_df(
            "id int, x double, y double",
            *((n, *point) for n, point in enumerate(points)),
        )
        centres = fit_centres(df.repartition(partitions), ["x", "y"], ["x", "id"], k=4)
        return dict(collect_rows(df.select("id", nearest_centre(["x", "y"], centres))))

    def test_converges_to_same_clusters_regardless_of_partitioning(self):
        points = np.random.default_rng(7).normal(size=(150, 2)) * [5, 1]
        clusters = self.clusters(points.tolist())
        assert clusters == self.clusters(points.tolist(), partitions=5)
        labels = np.array([clusters[n] for n in range(len(points))])
        means = np.array(
            [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
        )
        assert (np.diff(means[:, 0]) > 0).all()
        assert (
            ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1 == labels
        ).all()

    def test_labels_are_consecutive_with_fewer_than_k_clusters(self):
        assert self.clusters([(9.0, 1.0), *[(2.0, 1.0)] * 5]) == {
            0: 2,
            **dict.fromkeys(range(1, 6), 1),
        }
        assert self.clusters([]) == {}
