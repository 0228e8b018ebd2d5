"""Lasso in covariance form against a plain numpy coordinate descent on the rows."""

from __future__ import annotations

import numpy as np
import pytest

from prosaic.operators import lasso as ls


def moments(x, y):
    return ls.Moments(x.T @ x, x.T @ y, x.sum(0), float(y @ y), float(y.sum()), float(len(y)))


def numpy_lasso(x, y, lam, sweeps=5000):
    """Gaussian lasso on population-sd-standardised columns, unpenalised intercept."""
    mu, sd = x.mean(0), x.std(0)
    z = (x - mu) / sd
    yc = y - y.mean()
    n = len(y)
    b = np.zeros(x.shape[1])
    for _ in range(sweeps):
        old = b.copy()
        for j in range(x.shape[1]):
            r = yc - z @ b + z[:, j] * b[j]
            rho = z[:, j] @ r / n
            b[j] = np.sign(rho) * max(abs(rho) - lam, 0.0) / (z[:, j] @ z[:, j] / n)
        if np.abs(b - old).max() < 1e-13:
            break
    coef = b / sd
    return y.mean() - mu @ coef, coef


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 6)) + 2.0
    y = x @ np.array([1.5, 0.0, -2.0, 0.0, 0.0, 0.5]) + rng.normal(size=400)
    return x, y


@pytest.mark.parametrize("lam", [0.01, 0.1, 0.5])
def test_path_matches_numpy_coordinate_descent(data, lam):
    x, y = data
    s = ls.standardise(moments(x, y))
    beta = ls.cd_path(s, np.array([lam]))[:, 0]
    b0, b = ls.to_original(s, beta)
    want0, want = numpy_lasso(x, y, lam)
    assert b == pytest.approx(want, abs=1e-6)
    assert b0 == pytest.approx(want0, abs=1e-6)


def test_lambda_max_gives_empty_model_and_path_grows(data):
    x, y = data
    s = ls.standardise(moments(x, y))
    lams = ls.lambda_sequence(s, 400, 6, nlambda=20)
    path = ls.cd_path(s, lams)
    nonzero = (path != 0).sum(0)
    assert nonzero[0] == 0
    assert nonzero[-1] >= 3


def test_cross_validation_picks_rules_in_order(data):
    x, y = data
    fold = np.arange(len(y)) % 10
    folds = {f: moments(x[fold == f], y[fold == f]) for f in range(10)}
    fit = ls.cv_lasso(folds, nlambda=30)
    assert fit.i_1se <= fit.i_min
    assert fit.cv_mean[fit.i_1se] <= fit.cv_mean[fit.i_min] + fit.cv_se[fit.i_min] + 1e-12
    b0, b = fit.coef("min")
    assert b[0] > 1.0 and b[2] < -1.5


def test_duplicate_columns_do_not_break_the_solver():
    rng = np.random.default_rng(1)
    x = rng.poisson(1.0, size=(200, 4)).astype(float)
    x = np.column_stack([x, x[:, 0]])
    y = 2 * x[:, 0] - x[:, 1] + rng.normal(size=200)
    s = ls.standardise(moments(x, y))
    path = ls.cd_path(s, ls.lambda_sequence(s, 200, 5, nlambda=15))
    assert np.all(np.isfinite(path))
    fitted = path[0, -1] + path[4, -1]
    assert fitted > 0


def test_ols_from_moments_matches_numpy(data):
    x, y = data
    res = ls.ols(moments(x, y))
    design = np.column_stack([np.ones(len(y)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert res["coef"] == pytest.approx(coef, abs=1e-9)


def test_path_with_nearly_as_many_features_as_rows():
    """Many features change sign together here; dropping them one at a time took twice the steps."""
    rng = np.random.default_rng(3)
    x = rng.poisson(0.3, size=(330, 300)) * 1.0
    y = (rng.random(330) < 0.3) * 1.0
    s = ls.standardise(moments(x, y))
    steps, solve = [], np.linalg.solve
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(np.linalg, "solve", lambda a, b: steps.append(1) or solve(a, b))
        lambdas = ls.lambda_sequence(s, 330, 300, 40, 0.01)
        betas = ls.cd_path(s, lambdas)
    for lam, b in zip(lambdas, betas.T):
        grad = s.cov @ b - s.cxy
        assert np.abs(grad).max() <= lam * (1 + 1e-6)
        assert grad[b != 0] == pytest.approx(-lam * np.sign(b[b != 0]), abs=1e-8)
    assert len(steps) < 240
