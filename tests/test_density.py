"""Check that kernel density estimates match the exact computation within the documented error bound."""

import numpy as np
import pandas as pd
import pytest

from termsight.operators.density import kernel_density
from termsight.plans import diagnostics
from tests.compare import run_reference_query


def test_term_score_density_approximates_exact_reference_query(spark, messy_dir):
    key = ["yrq", "measure_name", "point"]
    actual, expected = diagnostics.term_score_density(
        spark, messy_dir
    ).toArrow(), run_reference_query("exact_score_density", messy_dir)
    assert actual.schema.types == expected.schema.types
    actual, expected = (
        table.to_pandas().set_index(key).sort_index() for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="density"), expected.drop(columns="density"), rtol=1e-9
    )
    np.testing.assert_allclose(
        actual.density, expected.density, rtol=0.0025, atol=1e-12
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_kernel_density_handles_outliers_ties_and_small_groups(spark):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.normal(size=20_000),
        "bulk between two points": np.append(rng.normal(size=5_000), [-1e15, 3e14]),
        "bulk in the tail of a point": np.append(rng.normal(size=5_000), [-4.9, 1e5]),
        "mostly one value": np.append(np.ones(5_000), rng.uniform(size=100)),
        "two": np.array([0.0, 1.0]),
        "one": np.array([1.0]),
        "flat": np.array([1.0, 1.0 + 1e-10]),
    }
    samples = pd.DataFrame(
        [(name, value) for name, values in groups.items() for value in values],
        columns=["name", "v"],
    )
    actual = (
        kernel_density(spark.createDataFrame(samples), ["name"], "v")
        .toPandas()
        .sort_values("point")
    )
    assert set(actual.name) == groups.keys() - {"one", "flat"}
    for name, curve in actual.groupby("name"):
        values = groups[name]
        iqr = np.subtract(*np.quantile(values, [0.75, 0.25]))
        bandwidth = (
            0.9 * min(values.std(ddof=1), iqr / 1.34 or np.inf) * len(values) ** -0.2
        )
        x = np.linspace(values.min(), values.max(), 512)
        expected = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(
            [curve.x, curve.bandwidth], [x, [bandwidth] * 512], atol=1e-12
        )
        assert np.abs(curve.density - expected).max() <= 0.0025 * expected.max(), name
