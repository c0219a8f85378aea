"""Tests comparing linear model queries with NumPy on a design matrix built by DuckDB."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ridgepole.models.linear import RegressionStats
from ridgepole.operators.moments import Moments
from ridgepole.queries import explanation, preparation_sql, training
from ridgepole.queries.common_sql import NUMERIC_FEATURES
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def data(awkward_dir):
    def load_table(sql: str) -> pd.DataFrame:
        return run_sql(sql, awkward_dir).to_pandas().set_index("order_id").sort_index()

    df = load_table(preparation_sql.BUILD_FEATURE_TABLE).join(
        load_table(preparation_sql.HOLDOUT_SPLIT)
    )
    vocabulary = run_sql(preparation_sql.ONE_HOT_VOCABULARY, awkward_dir)
    levels = vocabulary.drop_null().sort_by("indicator_no")
    indicators = df.indicators.str.get_dummies("|")[
        levels["indicator_name"].to_pylist()
    ]
    x = df[list(NUMERIC_FEATURES)].join(indicators).fillna(0).astype(float)
    return SimpleNamespace(
        x=x,
        y=np.log1p(df.sale_price.where(df.sale_price > 0)),
        price=df.sale_price,
        train=df.split_name == "train",
        test=df.split_name == "test",
        folds=[((df.fold != k) & df.fold.notna(), df.fold == k) for k in range(5)],
        places=load_table("FROM house_sales").neighborhood,
    )


def least_squares(x: pd.DataFrame, y: pd.Series, train: pd.Series):
    centered = x - x[train].mean()
    weights = np.linalg.lstsq(centered[train], y[train] - y[train].mean(), rcond=1e-12)[
        0
    ]
    return centered @ weights + y[train].mean(), weights


def standardize(x: pd.DataFrame, train: pd.Series) -> pd.DataFrame:
    return (x - x[train].mean()) / x[train].std(ddof=0).replace(0, np.inf)


def ridge(x: pd.DataFrame, y: pd.Series, train: pd.Series, alpha: float) -> pd.Series:
    z = standardize(x, train)
    z_train = z[train].to_numpy()
    rhs = z_train.T @ (y - y[train].mean())[train]
    weights = np.linalg.solve(z_train.T @ z_train + alpha * np.eye(z.shape[1]), rhs)
    return z @ weights + y[train].mean()


def lasso(x: pd.DataFrame, y: pd.Series, train: pd.Series, alpha: float) -> pd.Series:
    """Fit by coordinate descent, keeping the first of each set of perfectly correlated features."""
    is_redundant = np.tril(x[train].corr().abs() > 1 - 1e-12, -1).any(axis=1)
    z = standardize(x.loc[:, ~is_redundant], train)
    columns = z[train].to_numpy().T
    residual = (y - y[train].mean())[train].to_numpy().copy()
    weights = np.zeros(len(columns))
    for _ in range(300):
        for j, column in enumerate(columns):
            unpenalized_weight = weights[j] + column @ residual / len(residual)
            weight = np.sign(unpenalized_weight) * max(
                abs(unpenalized_weight) - alpha, 0
            )
            residual -= column * (weight - weights[j])
            weights[j] = weight
    return z @ weights + y[train].mean()


def rmse_per_fold(data, fit) -> list[float]:
    return [
        np.sqrt(((fit(train) - data.y)[val] ** 2).mean()) for train, val in data.folds
    ]


def metrics(predicted: pd.Series, actual: pd.Series) -> list[float]:
    error = predicted - actual
    r2 = 1 - (error**2).mean() / actual.var(ddof=0) if actual.nunique() > 1 else np.nan
    abs_error = error.abs()
    mape = 100 * (abs_error / actual).mean()
    return [len(error), np.sqrt((error**2).mean()), abs_error.mean(), mape, r2]


def test_merged_moments_match_pairwise_correlations():
    matrix = np.random.default_rng(0).normal(1e6, 1, (300, 4))
    matrix[:, 3] = 0.1
    matrix[:100, 0] = matrix[50:170, 1] = np.nan
    first, second, third = map(Moments.of, np.split(matrix, 3))
    merged = first.merge(second).merge(third)
    result = [[merged.correlation(i, j) for j in range(3)] for i in range(3)]
    assert_allclose(result, pd.DataFrame(matrix[:, :3]).corr(), atol=1e-8)
    assert merged.correlation(2, 3) is None


def test_collinear_features_get_minimum_norm_weights():
    base = np.arange(10.0)
    matrix = np.column_stack([base, 3 * base, np.full(10, 7.0), 10 * base + 1])
    model = RegressionStats.of(Moments.of(matrix), range(4)).least_squares()
    assert_allclose(model.weights, [1, 3, 0], atol=1e-12)


def test_baseline_predictions(spark, awkward_dir, data):
    result = (
        training.fit_linear_baseline(spark, awkward_dir).orderBy("order_id").toPandas()
    )
    expected = np.expm1(least_squares(data.x, data.y, data.train)[0])[data.test]
    assert list(result.order_id) == list(expected.index)
    assert_allclose(result.predicted_price, expected, 1e-7)


def test_baseline_errors_by_neighborhood(spark, awkward_dir, data):
    predicted = np.expm1(least_squares(data.x, data.y, data.train)[0])
    result = training.holdout_error_by_neighborhood(spark, awkward_dir).collect()
    assert sum(row.test_rows for row in result) == data.test.sum()
    for name, *scores in result:
        mask = data.test & (data.places.isna() if name is None else data.places == name)
        assert_allclose(
            np.array(scores, float), metrics(predicted[mask], data.price[mask]), 1e-6
        )


def test_baseline_cross_validation(spark, awkward_dir, data):
    result = (
        training.cross_validate_linear(spark, awkward_dir).orderBy("fold").toPandas()
    )
    expected = rmse_per_fold(
        data, lambda train: least_squares(data.x, data.y, train)[0]
    )
    assert_allclose(result.fold_rmse, expected, 1e-7)
    assert_allclose(result.cv_rmse, np.mean(expected), 1e-7)
    assert list(zip(result.fit_rows, result.held_rows)) == [
        (a.sum(), b.sum()) for a, b in data.folds
    ]


def test_log_target_ablation(spark, awkward_dir, data):
    predicted = {
        "raw": least_squares(data.x, data.price, data.train)[0],
        "log": np.expm1(least_squares(data.x, data.y, data.train)[0]),
    }
    expected = {
        s: metrics(p[data.test], data.price[data.test]) for s, p in predicted.items()
    }
    rmse_delta = expected["raw"][1] - expected["log"][1]
    for scale, *scores, log_helps in training.log_target_ablation(
        spark, awkward_dir
    ).collect():
        assert_allclose(scores, [*expected[scale], rmse_delta], 1e-6)
        assert log_helps == (rmse_delta > 0)


def test_ridge_search_and_refit(spark, awkward_dir, data):
    search = (
        training.ridge_alpha_search(spark, awkward_dir).orderBy("candidate").toPandas()
    )
    assert_allclose(search.alpha, 10 ** (-3 + 5 * np.arange(30) / 29))
    for _, alpha, cv_rmse, _ in search[::7].itertuples(index=False):
        fold_rmses = rmse_per_fold(
            data, lambda train, a=alpha: ridge(data.x, data.y, train, a)
        )
        assert cv_rmse == pytest.approx(np.mean(fold_rmses), 1e-7)
    (best_alpha,) = search.alpha[search.is_best]
    assert best_alpha == search.alpha[search.cv_rmse.idxmin()]

    result = training.fit_tuned_ridge(spark, awkward_dir).orderBy("order_id").toPandas()
    assert set(result.alpha) == {best_alpha}
    expected = np.expm1(ridge(data.x, data.y, data.train, best_alpha))[data.test]
    assert_allclose(result.predicted_price, expected, 1e-7)


def test_lasso_search_and_optimal_weights(spark, awkward_dir, data):
    search = (
        training.lasso_alpha_search(spark, awkward_dir).orderBy("candidate").toPandas()
    )
    fold_rmses = rmse_per_fold(
        data, lambda train: lasso(data.x, data.y, train, search.alpha[10])
    )
    assert search.cv_rmse[10] == pytest.approx(np.mean(fold_rmses), 1e-6)
    assert search.cv_rmse[25:].nunique() == 1

    result = (
        training.lasso_feature_selection(spark, awkward_dir)
        .toPandas()
        .set_index("predictor")
    )
    (alpha,) = set(result.alpha)
    assert [alpha] == list(search.alpha[search.is_best])
    z = standardize(data.x, data.train)[data.train]
    y = data.y[data.train]
    neg_grad = (z.T @ (y - y.mean() - z @ result.weight) / len(y))[result.index]
    assert 0 < result.selected.sum() < len(result)
    assert_allclose(
        neg_grad[result.selected], alpha * np.sign(result.weight[result.selected]), 1e-5
    )
    assert (neg_grad[~result.selected].abs() <= alpha * (1 + 1e-5)).all()


def test_linear_attributions(spark, awkward_dir, data):
    result = (
        explanation.linear_attributions(spark, awkward_dir)
        .toPandas()
        .set_index("predictor")
    )
    result = result.loc[data.x.columns]
    means = data.x[data.train].mean()
    weights = least_squares(data.x, data.y, data.train)[1]
    assert_allclose(result.weight, weights, atol=1e-9)
    assert_allclose(result.train_mean, means, atol=1e-9)
    expected_importance = ((data.x - means) * weights).abs().mean()
    assert_allclose(result.mean_abs_attribution, expected_importance, atol=1e-9)
    assert_allclose(result.base_value, data.y[data.train].mean())


def test_lasso_raises_on_non_convergence():
    stats = RegressionStats.of(
        Moments.of(np.random.default_rng(0).normal(size=(9, 4))), range(4)
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        stats.lasso([0.001], max_steps=2)
