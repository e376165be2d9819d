"""NumPy reference implementations of preprocessing and model fitting, used to validate the distributed versions."""

from collections import Counter
from datetime import datetime
from decimal import Decimal, localcontext

import numpy as np

from cardtrail.plans.settings import CUSTOMER, FEATURES, LABEL, TIME


def labelled(rows):
    return [row for row in rows if row[LABEL] is not None]


def labels(rows):
    return np.array([row[LABEL] for row in rows], dtype=float)


def fold(rows, number):
    """Return the labelled train and test rows for one of three expanding-window folds, split by customer."""
    first_seen = {}
    for row in rows:
        if row[CUSTOMER] is not None:
            first_seen[row[CUSTOMER]] = min(
                first_seen.get(row[CUSTOMER], datetime.max), row[TIME] or datetime.max
            )
    customers = sorted(
        first_seen, key=lambda customer: (first_seen[customer], customer)
    )
    test_size = len(customers) // 4
    test_start = len(customers) - (3 - number) * test_size
    splits = set(customers[:test_start]), set(
        customers[test_start : test_start + test_size]
    )
    return [
        [row for row in labelled(rows) if row[CUSTOMER] in split] for split in splits
    ]


def build_design_matrix(
    train,
    rows,
    features=FEATURES,
    degree=2,
    fill="median",
    percentiles=(25, 75),
    interaction_only=False,
):
    """Build the design matrix for ``rows``, imputing and scaling with statistics from ``train``."""

    def to_matrix(records, fill_values=np.nan):
        values = np.array(
            [[row[name] for name in features] for row in records], dtype=float
        )
        return np.where(np.isfinite(values), values, fill_values)

    def most_frequent(values):
        return Counter(sorted(values)).most_common(1)[0][0]

    statistic = {"median": np.median, "mean": np.mean, "most_frequent": most_frequent}[
        fill
    ]
    fill_values = [
        statistic(column[~np.isnan(column)]) for column in to_matrix(train).T
    ]
    median, low, high = np.percentile(
        to_matrix(train, fill_values), [50, *percentiles], axis=0
    )
    scaled = (
        (to_matrix(rows, fill_values) - median) / np.where(high > low, high - low, 1)
    ).T
    products = (
        [a * b for i, a in enumerate(scaled) for b in scaled[i + interaction_only :]]
        if degree == 2
        else []
    )
    return np.column_stack([np.ones(len(rows)), *scaled, *products])


def solve_ridge(x, y, penalty=0.0):
    """Solve ridge regression by least squares on the design matrix augmented with penalty rows."""
    l2_rows = np.sqrt(penalty * len(y)) * np.eye(x.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([x, l2_rows]), np.append(y, np.zeros(len(l2_rows))), rcond=None
    )[0]


def probability(margin):
    return np.exp(-np.logaddexp(0, -margin))


def log_loss(x, y, coefficients, penalty):
    margin = x @ coefficients
    return np.mean(np.logaddexp(0, margin) - y * margin) + penalty * np.sum(
        coefficients[1:] ** 2
    )


def logistic(x, y, penalty):
    """Fit logistic regression with damped Newton steps starting from zero.

    The iteration count is fixed so that the reference cannot have a faulty stopping criterion.
    """
    l2_matrix = 2 * penalty * np.diag(np.arange(x.shape[1]) > 0)
    coef = np.zeros(x.shape[1])
    for _ in range(60):
        p = probability(x @ coef)
        step = np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + l2_matrix,
            x.T @ (p - y) / len(y) + l2_matrix @ coef,
        )
        trials = (coef - step_size * step for step_size in (1, 0.3, 0.1, 0.01, 1e-4, 0))
        coef = min(trials, key=lambda trial: log_loss(x, y, trial, penalty))
    return coef


def precision_and_f1(y_pred, y_true):
    true_positives = np.sum(y_pred & (y_true == 1))
    return true_positives / max(y_pred.sum(), 1), 2 * true_positives / max(
        y_pred.sum() + y_true.sum(), 1
    )


def solve_ridge_high_precision(x, y, penalty=0.0):
    """Solve the ridge normal equations with 150-digit precision."""
    with localcontext(prec=150):
        x, l2_matrix = _to_decimals(x), _to_decimals(
            penalty * len(y) * np.diag(np.arange(x.shape[1]) > 0)
        )
        return _solve(x.T @ x + l2_matrix, x.T @ _to_decimals(y)).astype(float)


def lasso_lower_bound(x, y, coefficients, penalty):
    """Return a lower bound on MSE plus the L1 penalty, using the dual point implied by the coefficient signs."""
    with localcontext(prec=150):
        active = np.append(0, 1 + np.flatnonzero(coefficients[1:]))
        l1_grad = _to_decimals(np.sign(coefficients[active]) * (active > 0)) * (
            limit := Decimal(penalty) * len(y) / 2
        )
        x, y = _to_decimals(x), _to_decimals(y)
        residual = y - x[:, active] @ _solve(
            x[:, active].T @ x[:, active], x[:, active].T @ y - l1_grad
        )
        dual = residual * min(1, limit / np.abs(residual @ x).max())
        return float((2 * dual @ y - dual @ dual) / len(y))


def minimize_log_loss_high_precision(x, y, initial_coef, penalty):
    """Return the penalised log loss after a fixed number of damped Newton steps from ``initial_coef``.

    Outlier rows and all linear solves use 100-digit precision.
    """
    is_outlier = np.abs(x).max(axis=1) > 1e3
    sign = 2 * y[:, None] - 1
    with localcontext(prec=100):
        inliers, outliers, coef = (
            (sign * x)[~is_outlier],
            _to_decimals((sign * x)[is_outlier]),
            _to_decimals(initial_coef),
        )
        l2_matrix = _to_decimals(
            2 * penalty * len(y) * np.diag(np.arange(x.shape[1]) > 0)
        )

        def loss(w):
            outlier_loss = sum(
                max(-margin, 0) + (1 + (-min(abs(margin), Decimal(500))).exp()).ln()
                for margin in outliers @ w
            )
            return np.logaddexp(0, -inliers @ w.astype(float)).sum() + float(
                outlier_loss + w @ l2_matrix @ w / 2
            )

        for _ in range(120):
            inlier_err = probability(-inliers @ coef.astype(float))
            outlier_err = np.array(
                [
                    1 / (1 + min(margin, Decimal(500)).exp())
                    for margin in outliers @ coef
                ]
            )
            hessian = (
                _to_decimals((inliers.T * inlier_err * (1 - inlier_err)) @ inliers)
                + (outliers.T * outlier_err * (1 - outlier_err)) @ outliers
            )
            step = _solve(
                hessian + l2_matrix,
                _to_decimals(inlier_err @ inliers)
                + outlier_err @ outliers
                - l2_matrix @ coef,
            )
            max_loss = loss(coef) * (1 + 1e-14)
            coef = next(
                trial
                for trial in (coef + step / 4**k for k in range(200))
                if loss(trial) <= max_loss
            )
        return loss(coef) / len(y)


def _to_decimals(values):
    return np.vectorize(Decimal, otypes=[object])(np.asarray(values, float))


def _solve(matrix, rhs):
    """Solve a linear system by Gauss-Jordan elimination. A positive definite matrix needs no pivoting."""
    augmented = np.column_stack([matrix, rhs])
    for i in range(len(rhs)):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, -1]
