"""Compare the distributed algorithms with brute-force results on data spread across many partitions."""

import random
from math import inf

import numpy as np
import pytest

from termsight.models.difficulty import L2_PENALTY, TOLERANCE, course_difficulty
from termsight.operators.components import connected_components
from termsight.operators.neighbors import nearest_neighbors
from termsight.operators.ordering import sort_with_row_number
from termsight.operators.statistics import correlation, exact_quantiles, value_ranks
from tests.rows import collect_by_key

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_row_numbers_are_consecutive(spark):
    values = random.Random(0).sample(range(10_000), 500)
    numbered_df = sort_with_row_number(
        spark.createDataFrame([(value,) for value in values], "x int"),
        ["x"],
        "position",
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (value, i) for i, value in enumerate(sorted(values), 1)
    ]


def test_value_ranks_are_correct_across_blocks_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaabc"), rng.choice([None, inf, -inf, 1.0, rng.random()]))
        for _ in range(600)
    ]
    ranks_df = value_ranks(
        spark.createDataFrame(rows, "g string, x double"), ["g"], "x"
    )
    values = {
        group: [x for g, x in rows if g == group and x is not None] for group in "abc"
    }
    assert collect_by_key(ranks_df, "g x", "n_below n_equal n_values") == {
        (group, x): (sum(other < x for other in xs), xs.count(x), len(xs))
        for group, xs in values.items()
        for x in xs
    }


def test_exact_quantiles_match_numpy_interpolation(spark):
    rng = np.random.default_rng(2)
    groups = {
        "hot": rng.integers(-50, 50, 900) / 7,
        "pair": np.array([1.0, 3.0]),
        "single": np.array([0.5]),
    }
    df = spark.createDataFrame(
        [(name, float(x)) for name, xs in groups.items() for x in xs],
        "g string, x double",
    )
    actual = collect_by_key(
        exact_quantiles(df, ["g"], "x", {"p0": 0.0, "p33": 0.33, "p100": 1.0}),
        "g",
        "p0 p33 p100",
    )
    for name, values in groups.items():
        assert actual[name] == pytest.approx(np.quantile(values, [0, 0.33, 1]))


def test_correlation_is_null_for_zero_variance(spark):
    rows = [("constant", 0.1, float(y)) for y in range(30)] + [("single", 1.0, 2.0)]
    rows += [("falling", float(x), -0.3 * x) for x in range(30)]
    pairs_df = spark.createDataFrame(rows, "g string, x double, y double")
    actual_df = pairs_df.groupBy("g").agg(correlation("x", "y").alias("r"))
    assert collect_by_key(actual_df, "g", "r") == {
        "constant": None,
        "single": None,
        "falling": pytest.approx(-1),
    }


def test_connected_components_merge_across_small_tasks(spark):
    chain = range(-30, 30)
    star = range(1000, 1100)
    ring = [2**63 - 1, -(2**63), 500]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").repartition(8),
        nodes_per_task=6,
    )
    nodes_by_component = {}
    for node, component in collect_by_key(labels_df, "node", "component").items():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(ring),
        set(chain),
        set(star),
    ]


@pytest.mark.parametrize(
    ("n_items", "items_per_task"),
    [(0, 4000), (3, 4000), (4000, 4000), (4000, 60), (30, 2)],
)
def test_nearest_neighbors_are_exact_across_cells_with_ties_and_skew(
    spark, n_items, items_per_task
):
    rng = np.random.default_rng(3)

    def generate_points(n: int) -> np.ndarray:
        points = np.column_stack(
            [rng.integers(0, 6, n), rng.random(n), rng.normal(size=n)]
        )
        points[: n // 3] = 0.5
        return points

    def make_points_df(id_column: str, points: np.ndarray):
        rows = [(i, tuple(point)) for i, point in enumerate(points.tolist())]
        return spark.createDataFrame(
            rows, f"{id_column} int, point struct<a: double, b: double, c: double>"
        )

    queries = np.vstack([generate_points(300), [50, -50, 50]])
    items = generate_points(n_items)
    k = 5
    input_dfs = make_points_df("query", queries), make_points_df("item", items)
    actual = nearest_neighbors(
        *input_dfs,
        k,
        min_items_per_cell=50,
        queries_per_task=40,
        items_per_task=items_per_task,
    )
    actual = actual.orderBy("query", "neighbor_rank").toPandas()
    distances = np.linalg.norm(queries[:, None] - items[None], axis=2)
    np.testing.assert_allclose(
        actual["distance"], np.sort(distances, axis=1)[:, :k].ravel(), atol=1e-7
    )
    np.testing.assert_allclose(
        actual["distance"], distances[actual["query"], actual["item"]]
    )
    assert not actual.duplicated(["query", "item"]).any()


def test_course_effects_match_dense_ridge_solution(spark):
    rng = np.random.default_rng(4)
    students = rng.integers(0, 40, 400)
    courses = rng.integers(0, 12, 400)
    students[:130], courses[-130:] = 0, 0
    grades = np.clip(3 - courses / 10 + students / 50 + rng.normal(0, 0.5, 400), 0, 4)
    design = np.hstack([np.eye(12)[courses], np.eye(40)[students]])
    effects = np.linalg.solve(
        design.T @ design + L2_PENALTY * np.eye(52), design.T @ (grades - grades.mean())
    )

    rows = [
        *zip(students.tolist(), map(str, courses), grades.tolist()),
        (1, None, 2.0),
        (1, "3", None),
        (1, "3", 9.9),
    ]
    actual_df = course_difficulty(
        spark.createDataFrame(
            rows, "student_key bigint, course string, numeric_grade double"
        )
    )
    expected = {str(course): grades.mean() + effects[course] for course in range(12)}
    assert collect_by_key(actual_df, "course", "adjusted_grade") == pytest.approx(
        expected, abs=TOLERANCE
    )
