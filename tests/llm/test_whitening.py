import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hostlake.llm import whitening
from hostlake.llm.bidiagonal import truncated_svd
from hostlake.llm.queries import whitened_embeddings
from hostlake.llm.whitening import fit_whitening, scaled_squared_distance, whitened
from tests.comparing import to_tuples
from tests.llm.corpora import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def make_matrix_with_spectrum(singular_values, num_rows=400):
    rng = np.random.default_rng(3)
    dimensions = len(singular_values)
    left, right = (
        np.linalg.qr(rng.standard_normal((size, dimensions)))[0]
        for size in (num_rows, dimensions)
    )
    return left * singular_values @ right.T


@pytest.mark.parametrize(
    ("singular_values", "most_passes"),
    [
        (np.linspace(1.1, 1, 64), 64),
        (1 / np.arange(1, 301), 45),
        ([9, 9, 9, 5, 5, *np.linspace(1, 0.1, 195)], 120),
        ([3] * 40, 8),
        ([5, 5, 4, 4, 3, 3, 2, 2, 1, 1] * 6, 60),
        ([1000, 1, 0.1, 0.05, *[0] * 96], 30),
        ([2, 1], 2),
    ],
    ids=["flat", "falling", "tied", "all equal", "few values", "singular", "narrow"],
)
def test_truncated_svd_finds_top_components_within_pass_limit(
    singular_values, most_passes
):
    matrix = make_matrix_with_spectrum(np.array(singular_values, dtype=float))
    passes = []

    def compute_products(vector):
        passes.append(projection := matrix @ vector)
        return np.append(matrix.T @ projection, projection @ projection)

    eigenvalues, components = truncated_svd(
        compute_products, matrix.shape[1], 4, np.sum(matrix**2)
    )
    expected = np.sort(singular_values)[::-1][:4] ** 2
    assert (
        np.abs(eigenvalues - expected).max() < 1e-13 * expected[0]
        and len(passes) <= most_passes
    )
    assert (
        np.abs(components @ matrix.T @ matrix - eigenvalues[:, None] * components).max()
        < 1e-13 * expected[0]
    )
    assert np.abs(components @ components.T - np.eye(len(eigenvalues))).max() < 1e-13


def test_whitened_embeddings_match_dense_eigendecomposition(
    spark, small_fleet, tmp_path
):
    rows = to_tuples(
        pq.read_table(
            f"{small_fleet}/embeddings.parquet", columns=["vec_id", "embedding"]
        )
    )
    rows += [rows[0]] * 200 + [(-1, [0.0] * 64), (-2, [-0.0] * 64)]
    invalid_rows = [
        (-3, None),
        *(
            (-4, [bad_value] + [0.5] * 63)
            for bad_value in (None, np.nan, np.inf, -np.inf)
        ),
    ]
    with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows + invalid_rows)
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = (
        whitened_embeddings(spark, str(tmp_path))
        .toPandas()
        .sort_values(["component", "vec_id"])
    )

    ids, vectors = zip(*sorted(rows))
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    x_unique = np.unique(x, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(x_unique.T, bias=True))
    assert sorted(set(actual.component)) == [1, 2, 3, 4] and set(actual.n) == {
        len(x_unique)
    }
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-12
    for component, group in actual.groupby("component"):
        expected = (
            (x - x_unique.mean(axis=0))
            @ eigenvectors[:, -component]
            / np.sqrt(variances[-component])
        )
        assert list(group.vec_id) == list(ids)
        assert list(group.deviation) == list(
            ((len(x_unique) * x - x_unique.sum(axis=0)) ** 2).sum(axis=1)
        )
        assert (
            min(np.abs(group.whitened - sign * expected).max() for sign in (1, -1))
            < 1e-10
        )
        assert np.allclose(
            group.explained, variances[-component] / variances.sum(), rtol=1e-12, atol=0
        )


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[]], [[0.5, 0.25]] * 3],
    ids=["none", "null", "empty", "equal"],
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whitened_embeddings(spark, str(tmp_path)).isEmpty()


def test_short_vectors_are_zero_padded_and_collinear_data_has_one_component(spark):
    vectors_df = table(
        spark, "vector array<long>", [([],), ([0],), ([3, 4],), ([3, 4],), (None,)]
    )
    model = fit_whitening(vectors_df, 4)
    vector_col = col("vector")
    assert (
        np.allclose(model.components, [[0.6, 0.8]])
        and np.allclose(model.explained, [1])
        and model.sums == [6, 8]
    )
    *actual, null_row = to_tuples(vectors_df.select(whitened(vector_col, model)))
    assert np.allclose(np.ravel(actual), [-1, -1, 1, 1]) and null_row == (None,)
    outliers_df = table(
        spark, "vector array<long>", [([],), ([2**29, 4],), ([2**40, 4],)]
    )
    assert to_tuples(
        outliers_df.select(scaled_squared_distance(vector_col, model))
    ) == [(100,), ((2**31 - 6) ** 2 + 64,), (None,)]


def test_two_level_aggregation_of_partial_sums_gives_correct_variances(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "ENTRIES_PER_TASK", 100)
    monkeypatch.setattr(whitening, "PARTIAL_SUMS", 2)
    matrix = make_matrix_with_spectrum(np.array([5.0, 2, 1])) + 1e6
    model = fit_whitening(
        table(spark, "vector array<double>", zip(matrix.tolist())).repartition(5), 3
    )
    assert np.allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1],
        rtol=1e-9,
        atol=0,
    )
