"""Cross-validated gaussian lasso in covariance form.

One distributed pass (``linalg.gram``) accumulates, per fold, the Gram
matrix of the augmented row [x, targets, 1].  Everything else is solved
from those (p+t+1)^2 numbers: the lambda path, exactly, by feature-sign
search on standardised features (population sd, unpenalised intercept);
each fold's path in its own Spark task; each fold's validation error from
the held-out fold's own moments (or from one clipped-prediction pass); the
minimum and one-standard-error lambdas; and the final coefficients.  The
rows are read once or twice, whatever the number of folds and lambdas.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prosaic.operators import linalg


@dataclass
class Moments:
    """Sufficient statistics of (X, y) for one set of rows."""
    xtx: np.ndarray
    xty: np.ndarray
    sx: np.ndarray
    yty: float
    sy: float
    n: float

    def __add__(self, o):
        return Moments(self.xtx + o.xtx, self.xty + o.xty, self.sx + o.sx, self.yty + o.yty,
                       self.sy + o.sy, self.n + o.n)

    def __sub__(self, o):
        return Moments(self.xtx - o.xtx, self.xty - o.xty, self.sx - o.sx, self.yty - o.yty,
                       self.sy - o.sy, self.n - o.n)

    def subset(self, cols: list[int]) -> "Moments":
        c = np.asarray(cols, dtype=int)
        return Moments(self.xtx[np.ix_(c, c)], self.xty[c], self.sx[c], self.yty, self.sy, self.n)


def moments_from_gram(a: np.ndarray, p: int, target: int) -> Moments:
    """Moments of features 0..p-1 and target column ``p + target``; last column is the 1."""
    t, one = p + target, a.shape[0] - 1
    return Moments(a[:p, :p].copy(), a[:p, t].copy(), a[:p, one].copy(), float(a[t, t]), float(a[t, one]),
                   float(a[one, one]))


def fold_grams(design: DataFrame, p: int, targets: list[str], fold: str = "fold",
               idx: str = "idx", val: str = "val") -> dict[int, np.ndarray]:
    """Per fold, Gram of [x (sparse idx/val, 0-based), targets..., 1]; one pass."""
    extra_idx = F.array(*[F.lit(p + i) for i in range(len(targets) + 1)])
    extra_val = F.array(*[F.col(t).cast("double") for t in targets], F.lit(1.0))
    aug = design.select(F.col(fold).alias("g"), F.concat(F.col(idx), extra_idx).alias("idx"),
                        F.concat(F.col(val).cast("array<double>"), extra_val).alias("val"))
    return linalg.gram(aug, p + len(targets) + 1, group="g", idx="idx", val="val")


@dataclass
class Standardised:
    mean: np.ndarray
    sd: np.ndarray
    ymean: float
    yvar: float
    cov: np.ndarray       # correlation-scale X'X
    cxy: np.ndarray       # cov(x_std, y)
    keep: np.ndarray      # features with sd > 0


def standardise(m: Moments) -> Standardised:
    n = max(m.n, 1.0)
    mean = m.sx / n
    var = np.clip(np.diag(m.xtx) / n - mean * mean, 0.0, None)
    sd = np.sqrt(var)
    keep = sd > 1e-12 * np.maximum(1.0, np.abs(mean))
    sds = np.where(keep, sd, 1.0)
    cov = (m.xtx / n - np.outer(mean, mean)) / np.outer(sds, sds)
    ymean = m.sy / n
    cxy = (m.xty / n - mean * ymean) / sds
    cov[~keep, :] = 0.0
    cov[:, ~keep] = 0.0
    cxy[~keep] = 0.0
    return Standardised(mean, sds, ymean, max(m.yty / n - ymean * ymean, 0.0), cov, cxy, keep)


def lambda_max(s: Standardised) -> float:
    return float(np.max(np.abs(s.cxy))) if s.cxy.size else 0.0


def _objective(cov: np.ndarray, cxy: np.ndarray, z: np.ndarray, lam: float) -> float:
    return float(0.5 * z @ cov @ z - cxy @ z + lam * np.abs(z).sum())


def feature_sign(cov: np.ndarray, cxy: np.ndarray, lam: float, beta: np.ndarray, keep: np.ndarray,
                 max_steps: int = 10000) -> np.ndarray:
    """Exact minimiser of 0.5 b'Cb - c'b + lam |b|_1 by feature-sign search.

    Active-set method (Lee, Battle, Raina and Ng, 2007): features whose
    gradient breaks |g_j| <= lam join the active set with the sign that
    lowers the objective; the quadratic on the active set with fixed signs
    is solved exactly; a line search back to the first sign change keeps
    every step a descent step and drops features that reach zero.  Warm
    started from ``beta`` (the previous lambda), a step costs one solve of
    the active block.
    """
    beta = beta.copy()
    p = cxy.size
    ridge = 1e-12 * max(float(np.max(np.diag(cov))) if p else 1.0, 1e-300)
    solved = not beta.any()
    for _ in range(max_steps):
        act = beta != 0.0
        grad = cov[:, act] @ beta[act] - cxy
        viol = keep & ~act & (np.abs(grad) > lam * (1 + 1e-9))
        if not viol.any() and solved:
            return beta
        idx = np.where(act | viol)[0]
        theta = np.where(beta[idx] != 0.0, np.sign(beta[idx]), -np.sign(grad[idx]))
        block, c = cov[np.ix_(idx, idx)], cxy[idx]
        block[np.diag_indices(idx.size)] += ridge
        for _inner in range(max_steps):
            x = beta[idx]
            target = np.linalg.solve(block, c - lam * theta)
            if np.all(np.sign(target) == theta):
                beta[idx] = target
                break
            z = _descend(block, c, lam, x, target, theta)
            beta[idx] = z
            stay = z != 0.0
            if not stay.any():
                break
            idx, c, block, theta = idx[stay], c[stay], block[np.ix_(stay, stay)], np.sign(z[stay])
        solved = True
    return beta


def _descend(block: np.ndarray, c: np.ndarray, lam: float, x: np.ndarray, target: np.ndarray,
             theta: np.ndarray) -> np.ndarray:
    """Best point of those where the way from ``x`` to ``target`` changes a sign, its end, and ``target`` without changed signs.

    The last one drops many features at once, where sign changes drop one each.
    """
    step = target - x
    flips = np.where((np.sign(target) != theta) & (step != 0.0))[0]
    at = -x[flips] / step[flips]
    flips, at = flips[(at > 0.0) & (at < 1.0)], at[(at > 0.0) & (at < 1.0)]
    ts = np.append(at, 1.0)
    bx, bs = block @ x, block @ step
    # |x + t step| is linear in t for features that keep their sign
    rest = np.ones(x.size, dtype=bool)
    rest[flips] = False
    side = np.where(x[rest] != 0.0, np.sign(x[rest]), np.sign(step[rest]))
    size = side @ x[rest] + ts * (side @ step[rest]) + np.abs(x[flips] + ts[:, None] * step[flips]).sum(axis=1)
    values = 0.5 * x @ bx - c @ x + ts * (step @ bx - c @ step) + 0.5 * ts * ts * (step @ bs) + lam * size
    best = int(np.argmin(values))
    cut = np.where(np.sign(target) == theta, target, 0.0)
    if _objective(block, c, cut, lam) < values[best]:
        return cut
    z = x + ts[best] * step
    if ts[best] < 1.0:
        z[np.abs(z) <= 1e-14 * max(1.0, float(np.abs(x).max()))] = 0.0
        z[flips[np.isclose(at, ts[best], rtol=1e-12, atol=0.0)]] = 0.0
    return z


def cd_path(s: Standardised, lambdas: np.ndarray, tol: float = 1e-7, max_iter: int = 300) -> np.ndarray:
    """Coefficients (standardised scale), one column per lambda, with warm starts.

    Each lambda is solved exactly by feature-sign search on the
    correlation-scale covariance, starting from the previous solution.
    """
    beta = np.zeros(s.cxy.size)
    out = np.zeros((s.cxy.size, len(lambdas)))
    for li, lam in enumerate(lambdas):
        beta = feature_sign(s.cov, s.cxy, float(lam), beta, s.keep)
        out[:, li] = beta
    return out


def to_original(s: Standardised, beta_std: np.ndarray) -> tuple[float, np.ndarray]:
    b = np.where(s.keep, beta_std / s.sd, 0.0)
    return float(s.ymean - s.mean @ b), b


def mse(m: Moments, b0: float, b: np.ndarray) -> float:
    """Mean squared error of y - b0 - x b over the rows summarised by ``m``."""
    sse = (m.yty - 2 * b0 * m.sy - 2 * b @ m.xty + m.n * b0 * b0 + 2 * b0 * (b @ m.sx) + b @ m.xtx @ b)
    return float(max(sse, 0.0) / max(m.n, 1.0))


@dataclass
class LassoFit:
    lambdas: np.ndarray
    cv_mean: np.ndarray
    cv_se: np.ndarray
    nonzero: np.ndarray
    i_min: int
    i_1se: int
    intercepts: np.ndarray
    coefs: np.ndarray                  # p x L, original scale
    extra: dict = field(default_factory=dict)

    def coef(self, rule: str = "1se") -> tuple[float, np.ndarray]:
        i = self.i_1se if rule == "1se" else self.i_min
        return float(self.intercepts[i]), self.coefs[:, i]


def lambda_sequence(s: Standardised, n: float, p: int, nlambda: int = 100, ratio: float | None = None) -> np.ndarray:
    lmax = lambda_max(s)
    if lmax <= 0:
        return np.array([0.0])
    ratio = ratio if ratio is not None else (1e-4 if n > p else 1e-2)
    return lmax * np.exp(np.linspace(0.0, np.log(ratio), nlambda))


def _truncate_path(s_all: Standardised, lambdas: np.ndarray, betas: np.ndarray, stop_dev: float) -> int:
    """Number of lambdas kept: stop when explained variance gains < stop_dev or exceeds 0.999."""
    prev = 0.0
    for li in range(len(lambdas)):
        b = betas[:, li]
        rss = s_all.yvar - 2 * s_all.cxy @ b + b @ s_all.cov @ b
        dev = 1.0 - rss / s_all.yvar if s_all.yvar > 0 else 0.0
        if li > 0 and (dev - prev < stop_dev * max(dev, 1e-12) or dev > 0.999):
            return li + 1
        prev = dev
    return len(lambdas)


def _path_of(train: Moments, lambdas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    s_tr = standardise(train)
    bf = cd_path(s_tr, lambdas)
    b0s, bs = zip(*[to_original(s_tr, bf[:, li]) for li in range(len(lambdas))])
    return np.asarray(b0s), np.column_stack(bs)


def fold_paths(trains: dict[int, Moments], lambdas: np.ndarray, spark=None) -> dict:
    """Coefficient path of every fold's training moments, (intercepts, p x L) per fold.

    With a session the folds are solved in parallel, one task per fold:
    the moments (folds x p^2 numbers, bounded by the feature limit) are
    broadcast and each task returns its fold's path.
    """
    if spark is None or len(trains) <= 1:
        return {f: _path_of(m, lambdas) for f, m in trains.items()}
    import pandas as pd
    from pyspark.sql import types as T

    sc = spark.sparkContext
    bc = sc.broadcast(trains)
    lam = np.asarray(lambdas, dtype=np.float64)

    def solve(batches):
        for pdf in batches:
            for f in pdf["fold"]:
                b0s, bs = _path_of(bc.value[int(f)], lam)
                yield pd.DataFrame({"fold": [int(f)], "b0": [b0s.tolist()], "b": [bs.ravel().tolist()]})

    schema = T.StructType([T.StructField("fold", T.IntegerType()),
                           T.StructField("b0", T.ArrayType(T.DoubleType())),
                           T.StructField("b", T.ArrayType(T.DoubleType()))])
    ids = spark.createDataFrame([(int(f),) for f in trains], "fold int").repartition(len(trains))
    rows = ids.mapInPandas(solve, schema).collect()
    bc.unpersist()
    p = next(iter(trains.values())).sx.size
    return {r["fold"]: (np.asarray(r["b0"]), np.asarray(r["b"]).reshape(p, len(lam))) for r in rows}


def cv_lasso(folds: dict[int, Moments], nlambda: int = 100, ratio: float | None = None,
             stop_dev: float = 1e-5, held_out_sse=None, spark=None) -> LassoFit:
    """Lasso path on all rows plus K-fold cross-validation from per-fold moments.

    The path stops early, as glmnet does, when the share of variance
    explained grows by less than ``stop_dev`` or exceeds 0.999.  Held-out
    squared errors come from the fold moments, or from ``held_out_sse``
    (a callable given the per-fold paths, returning per-fold sums of
    squared errors) when predictions need a data pass, e.g. clipping.
    """
    total = None
    for m in folds.values():
        total = m if total is None else total + m
    s_all = standardise(total)
    p = total.sx.size
    lambdas = lambda_sequence(s_all, total.n, p, nlambda, ratio)
    betas = cd_path(s_all, lambdas)
    keep_l = _truncate_path(s_all, lambdas, betas, stop_dev)
    lambdas, betas = lambdas[:keep_l], betas[:, :keep_l]
    intercepts, coefs = zip(*[to_original(s_all, betas[:, i]) for i in range(keep_l)])
    coefs = np.column_stack(coefs)
    trains = {f: total - held for f, held in sorted(folds.items()) if held.n > 0 and (total - held).n > 1}
    paths = fold_paths(trains, lambdas, spark)
    if held_out_sse is None:
        sse = {f: np.array([mse(folds[f], b0[li], b[:, li]) * folds[f].n for li in range(keep_l)])
               for f, (b0, b) in paths.items()}
    else:
        sse = held_out_sse(paths)
    fs = sorted(paths)
    w = np.asarray([folds[f].n for f in fs])
    errs = np.vstack([sse[f] / max(folds[f].n, 1.0) for f in fs])
    cv_mean = (errs * w[:, None]).sum(0) / w.sum()
    k = len(w)
    cv_se = np.sqrt(((errs - cv_mean) ** 2 * w[:, None]).sum(0) / w.sum() / max(k - 1, 1))
    best = cv_mean.min()
    i_min = int(np.where(cv_mean <= best)[0][0])
    i_1se = int(np.where(cv_mean <= best + cv_se[i_min])[0][0])
    nonzero = (np.abs(betas) > 0).sum(0)
    return LassoFit(lambdas, cv_mean, cv_se, nonzero, i_min, i_1se, np.asarray(intercepts), coefs)


def clipped_sse(design: DataFrame, lo: float, hi: float, fold: str = "fold", idx: str = "idx",
                val: str = "val", target: str = "y"):
    """Callable for ``cv_lasso``: per-fold squared errors of predictions clipped to [lo, hi].

    One pass over the design rows; the fold coefficient paths (folds x p x
    lambdas numbers) are broadcast, and each partition returns one vector of
    sums per fold.
    """
    import pandas as pd
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer
    from pyspark.sql import types as T

    def run(paths):
        sc = design.sparkSession.sparkContext
        bc = sc.broadcast(paths)

        def part(batches):
            acc = {}
            pth = bc.value
            for pdf in batches:
                for fv, sub in pdf.groupby("f"):
                    if fv not in pth:
                        continue
                    b0, b = pth[fv]
                    ys = sub["y"].to_numpy(dtype=np.float64)
                    start = 0
                    for block in linalg.dense_blocks(sub["idx"], sub["val"], b.shape[0]):
                        pred = b0[None, :] + block @ b
                        y = ys[start:start + block.shape[0], None]
                        start += block.shape[0]
                        err = ((np.clip(pred, lo, hi) - y) ** 2).sum(0)
                        acc[fv] = acc.get(fv, 0.0) + err
            for fv, e in acc.items():
                yield pd.DataFrame({"f": [int(fv)], "sse": [np.asarray(e, dtype=np.float64)]})

        schema = T.StructType([T.StructField("f", T.IntegerType()),
                               T.StructField("sse", T.ArrayType(T.DoubleType()))])
        rows = design.select(F.col(fold).cast("int").alias("f"), F.col(idx).alias("idx"),
                             F.col(val).cast("array<double>").alias("val"), F.col(target).cast("double").alias("y")) \
            .mapInPandas(part, schema).groupBy("f").agg(Summarizer.sum(array_to_vector("sse")).alias("s")).collect()
        bc.unpersist()
        return {r["f"]: r["s"].toArray() for r in rows}

    return run


def ols(m: Moments) -> dict:
    """OLS with intercept from moments: coefficients, classical standard errors, dof."""
    p = m.sx.size
    z = np.zeros((p + 1, p + 1))
    z[0, 0] = m.n
    z[0, 1:] = z[1:, 0] = m.sx
    z[1:, 1:] = m.xtx
    rhs = np.concatenate([[m.sy], m.xty])
    inv = np.linalg.pinv(z)
    coef = inv @ rhs
    sse = m.yty - 2 * coef @ rhs + coef @ z @ coef
    dof = m.n - (p + 1)
    sigma2 = max(sse, 0.0) / dof if dof > 0 else float("nan")
    se = np.sqrt(np.clip(np.diag(inv) * sigma2, 0.0, None))
    return {"coef": coef, "se": se, "dof": dof}
