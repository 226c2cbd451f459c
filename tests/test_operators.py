"""Tests for generic operators on skewed data, compared against pure Python reference implementations."""

import json
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.operators.graph import ancestors, connected_components
from rollbook.operators.keyed import with_group_aggregates
from rollbook.operators.ranking import (
    exact_median,
    with_row_number,
    with_rank,
    with_running_totals,
    top_n_per_group,
)
from rollbook.operators.trees import flatten_tree
from rollbook.session import configured
from tests.support import assert_same_rows, records, collect_tuples


@pytest.fixture
def skewed(spark):
    """Yield skewed rows by group and as a DataFrame. Partitions are kept small so the hot key spans several."""
    rng = random.Random(5)
    groups = defaultdict(list)
    for position in range(600):
        group = rng.choice(
            ["hot", "hot", None, "", rng.choice("abcdefgh"), f"single{position}"]
        )
        groups[group].append((position, rng.randint(0, 12)))
    rows = [(group, *row) for group, members in groups.items() for row in members]
    with configured(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        },
    ):
        yield groups, spark.createDataFrame(
            rows, "team string, position int, amount int"
        )


def test_running_totals_and_row_numbers(skewed):
    groups, df = skewed
    totals_df = with_running_totals(
        df, ["team"], [F.desc("position")], later=F.col("amount")
    )
    assert_same_rows(
        collect_tuples(
            with_row_number(totals_df, ["team"], ["position"], "number"),
            "position",
            "later",
            "number",
        ),
        [
            (position, sum(amount for _, amount in members[row_number:]), row_number)
            for members in groups.values()
            for row_number, (position, _) in enumerate(members, 1)
        ],
    )


def test_ties_share_a_rank(skewed):
    groups, df = skewed
    assert_same_rows(
        collect_tuples(with_rank(df, ["team"], "amount", "rank"), "position", "rank"),
        [
            (position, 1 + sum(other_amount > amount for _, other_amount in members))
            for members in groups.values()
            for position, amount in members
        ],
    )


def test_exact_median_skips_nulls(skewed):
    groups, df = skewed
    amounts_by_group = {
        group: [amount for _, amount in members if amount]
        for group, members in groups.items()
    }
    assert_same_rows(
        collect_tuples(
            exact_median(df.replace(0, None, "amount"), ["team"], "amount", "median")
        ),
        [
            (group, float(statistics.median(amounts)))
            for group, amounts in amounts_by_group.items()
            if amounts
        ],
    )


def test_group_aggregates_treat_null_key_as_a_group(skewed):
    groups, df = skewed
    assert_same_rows(
        collect_tuples(
            with_group_aggregates(df, ["team"], size=F.count("*")), "position", "size"
        ),
        [
            (position, len(members))
            for members in groups.values()
            for position, _ in members
        ],
    )


def test_top_n_applies_limit_before_shuffle(skewed, capsys):
    top_n_per_group(skewed[1], ["team"], ["position"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(11)
    ids = rng.sample(range(10_000), 1500)
    chain = ids[:600]
    star = ids[600:1100]
    cycle = ids[1100:1200]
    sorted_chain = sorted(ids[1200:])
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        *zip(sorted_chain, sorted_chain[1:], strict=False),
        (None, chain[0]),
    ]
    assert_same_rows(
        collect_tuples(
            connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
        ),
        [
            (node, min(component))
            for component in (chain, star, cycle, sorted_chain)
            for node in component
            if node != min(component)
        ],
    )


def test_ancestors_stop_at_cycles_and_unknown_parents(spark):
    parents = {node: node - 1 for node in range(20)} | {
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
        41: None,
    }
    expected = []
    for start in parents:
        path = [start]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (start, ancestor, distance) for distance, ancestor in enumerate(path)
        ]
    assert_same_rows(
        collect_tuples(
            ancestors(
                spark.createDataFrame(list(parents.items()), "id int, parent int")
            )
        ),
        expected,
    )


def test_flatten_tree_handles_arbitrary_depth(spark):
    depth = 1500
    deep_tree = (
        '{"identifier":"unit","children":[' * depth
        + '{"identifier":"leaf"}'
        + "]}" * depth
    )
    irregular_tree = json.dumps(
        {
            "identifier": 5,
            "children": [None, {"children": []}, {"identifier": "x", "children": None}],
        }
    )
    trees = [
        ("deep", deep_tree),
        ("odd", irregular_tree),
        ("cut", deep_tree[:50]),
        ("list", "[]"),
        ("none", None),
    ]
    nodes_df = flatten_tree(
        spark.createDataFrame(trees, "name string, tree string"), "name", "tree"
    )

    deep_nodes = records(nodes_df.where("name = 'deep'"), "depth")
    assert [row["descendants"] for row in deep_nodes] == list(range(depth, -1, -1))
    assert collect_tuples(
        nodes_df.where("name <> 'deep'"),
        "path",
        "node_id",
        "parent_id",
        "is_leaf",
        "descendants",
    ) == [
        ("1", "5", None, False, 2),
        ("1.2", None, "5", False, 0),
        ("1.3", "x", "5", True, 0),
    ]
