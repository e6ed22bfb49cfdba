"""Brute-force, single-machine reference implementations used to verify the library's results."""

import datetime
import hashlib
import math
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd

from scoreloom.sources.schemas import LOAN_NUMERIC_COLUMNS, LOAN_CATEGORICAL_COLUMNS
from tests.tables import to_matrix, read

NUMBERS = list(LOAN_NUMERIC_COLUMNS)
TEXTS = list(LOAN_CATEGORICAL_COLUMNS)


def shuffled_rank(keys) -> np.ndarray:
    return np.argsort(
        np.argsort([hashlib.md5(f"42:{key}".encode()).hexdigest() for key in keys])
    )


def is_held_out(keys, holdout_fraction=Fraction(1, 5)) -> np.ndarray:
    return shuffled_rank(keys) < math.ceil(holdout_fraction * len(keys))


def folds(keys, count=5) -> np.ndarray:
    fold_indices = np.array_split(np.arange(len(keys)), count)
    return np.repeat(np.arange(count), [len(indices) for indices in fold_indices])[
        shuffled_rank(keys)
    ]


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positives = (labels == 1).sum()
    return (ranks[labels == 1].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


def z_score(x: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = x if reference is None else reference
    return (x - _column_means(reference)) / (reference.std(axis=0) + 1e-8)


def standardise(x: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = x if reference is None else reference
    return (x - _column_means(reference)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), 1
    )


def _column_means(x: np.ndarray) -> np.ndarray:
    return np.where(np.ptp(x, axis=0) > 0, x.mean(axis=0), x[0])


def ridge(
    x: np.ndarray, y: np.ndarray, alpha: float, rank_cutoff=1e-9
) -> tuple[np.ndarray, float]:
    """Return ridge weights and intercept, fitted directly on the rows rather than on their moments."""
    augmented_x = np.vstack([x - x.mean(axis=0), math.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented_x, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=rank_cutoff
    )[0]
    return weights, y.mean() - x.mean(axis=0) @ weights


def mse(
    model: tuple[np.ndarray, float],
    x: np.ndarray,
    y: np.ndarray,
    bounds=(-np.inf, np.inf),
) -> float:
    return np.mean(np.square(np.clip(x @ model[0] + model[1], *bounds) - y))


def descend(
    x: np.ndarray, y: np.ndarray, rate: float, max_steps=1000
) -> list[tuple[float, np.ndarray, float]]:
    """Run gradient descent, returning the loss before each step and the weights and intercept after it."""
    weights = np.zeros(x.shape[1])
    intercept = 0.0
    history = []
    for step in range(max_steps):
        errors = x @ weights + intercept - y
        weights = weights - rate * 2 * errors @ x / len(y)
        intercept = intercept - rate * 2 * errors.mean()
        history.append((np.mean(errors**2), weights, intercept))
        if step >= 11 and abs(history[-1][0] - history[-2][0]) < 1e-4:
            break
    return history


def load_valid_risk_loans(data: str) -> pd.DataFrame:
    loans = read(data, "loan_applications")
    return loans[loans.risk_score.between(-100, 150, inclusive="neither")].reset_index(
        drop=True
    )


def load_labelled_loans(data: str) -> pd.DataFrame:
    loans = read(data, "loan_applications")
    return loans[loans.loan_approved.isin([0, 1])].reset_index(drop=True)


def impute_median(
    features: pd.DataFrame, reference: pd.DataFrame | None = None
) -> pd.DataFrame:
    return features.fillna(
        (features if reference is None else reference).median().fillna(0)
    )


def parse_day(text) -> datetime.date | None:
    try:
        return (
            datetime.date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def extract_date_parts(loans: pd.DataFrame) -> pd.DataFrame:
    dates = map(parse_day, loans.application_date)
    parts = [
        (
            (d.year, d.month, d.isocalendar().week, d.day, d.weekday())
            if d
            else (None,) * 5
        )
        for d in dates
    ]
    return pd.DataFrame(
        parts,
        loans.index,
        ["app_year", "app_month", "app_week", "app_day", "app_weekday"],
        float,
    )


def one_hot_encode(
    features: pd.DataFrame, is_training, n_dropped_levels=1
) -> pd.DataFrame:
    indicators = {}
    for name, column in features.items():
        for level in sorted(column[is_training].dropna().unique())[n_dropped_levels:]:
            indicators[f"{name}_{level}"] = (column == level).astype(float)
    return pd.DataFrame(indicators)


def rank_levels_by_frequency(column: pd.Series) -> list:
    counts = column.value_counts()
    return sorted(counts.index, key=lambda level: (-counts[level], level))


def group_rare_levels(
    column: pd.Series, training_column: pd.Series, other_label
) -> pd.Series:
    levels = rank_levels_by_frequency(training_column)
    return (
        column.where(column.isin(levels[:9]), other_label)
        if len(levels) > 10
        else column
    )


def rank_by_correlation(features: pd.DataFrame, target: pd.Series) -> list[str]:
    abs_correlations = {
        name: abs(column.corr(target)) if column.nunique() > 1 else -1
        for name, column in features.items()
    }
    return sorted(
        abs_correlations, key=lambda name: (-round(abs_correlations[name], 12), name)
    )


def expand_features(
    features: pd.DataFrame, log_columns: list[str], n_squared: int, n_interacting: int
) -> np.ndarray:
    interactions = [
        features[a] * features[b]
        for a, b in combinations(features.columns[:n_interacting], 2)
    ]
    return np.column_stack(
        [
            features,
            np.log1p(features[log_columns].clip(lower=0)),
            features.iloc[:, :n_squared] ** 2,
            *interactions,
        ]
    )


def union_with_requests(
    data: str, training_loans: pd.DataFrame
) -> tuple[pd.DataFrame, pd.Series]:
    parts = [
        training_loans.assign(dataset="train"),
        read(data, "loan_requests").assign(dataset="test"),
    ]
    loans = pd.concat(parts, ignore_index=True)
    return loans, loans.dataset == "train"


def build_candidate_features(data: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training and request rows, and their candidate features sorted by column name."""
    loans = load_valid_risk_loans(data)
    loans, is_training = union_with_requests(
        data,
        loans[loans.risk_score.between(*loans.risk_score.quantile([0.005, 0.995]))],
    )
    numeric = (
        loans[NUMBERS]
        .join(extract_date_parts(loans))
        .assign(
            credit_score_squared=loans.credit_score**2,
            credit_score_cubed=loans.credit_score**3,
            monthly_income_squared=loans.monthly_income**2,
            annual_income_squared=loans.annual_income**2,
            credit_x_income=loans.credit_score * loans.monthly_income,
            credit_x_debt_ratio=loans.credit_score * loans.total_debt_to_income_ratio,
            interest_x_loan=loans.interest_rate * loans.loan_amount,
            loan_to_annual_income=loans.loan_amount / (loans.annual_income + 1),
            payment_to_income=loans.monthly_loan_payment / (loans.monthly_income + 1),
        )
    )
    numeric = numeric.where(np.isfinite(numeric))
    numeric = impute_median(numeric, numeric[is_training])
    numeric = numeric.clip(
        numeric[is_training].quantile(0.01), numeric[is_training].quantile(0.99), axis=1
    )
    skewed = numeric.loc[
        :, (numeric[is_training].min() > 0) & (numeric[is_training].skew() > 1)
    ]
    parts = [
        numeric,
        np.log1p(skewed).add_suffix("_log"),
        one_hot_encode(loans[TEXTS].fillna("missing"), is_training),
    ]
    return loans, pd.concat(parts, axis=1).sort_index(axis=1)


def build_engineered_features(data: str) -> tuple[pd.DataFrame, np.ndarray]:
    loans, candidates = build_candidate_features(data)
    is_training = loans.dataset == "train"
    top_features = candidates[
        rank_by_correlation(candidates[is_training], loans.risk_score[is_training])[:70]
    ]
    positive_columns = [
        name for name in top_features if top_features[name][is_training].min() > 0
    ]
    return loans, expand_features(
        top_features,
        [
            n
            for n in positive_columns
            if not n.endswith("_log") and f"{n}_log" not in top_features
        ],
        25,
        12,
    )


def load_valid_windows(data: str) -> tuple[pd.DataFrame, np.ndarray]:
    windows = read(data, "sensor_windows")
    has_valid_vector = [
        vector is not None and len(vector) == 561 and np.isfinite(vector).all()
        for vector in windows.features
    ]
    windows = windows[has_valid_vector].sort_values("window_id", ignore_index=True)
    return windows, to_matrix(windows.features)


def compute_pca(x: np.ndarray, variance_threshold=0.9) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores on the leading principal components and the variance of every component, using SVD."""
    scaled = standardise(x)
    _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
    variances = singular_values**2 / (len(x) - 1)
    components = components[
        : np.argmax(variances.cumsum() >= variance_threshold * variances.sum()) + 1
    ]
    return (
        scaled
        @ np.array(
            [
                component * np.sign(component[np.abs(component).argmax()])
                for component in components
            ]
        ).T,
        variances,
    )


def within_cluster_sum_of_squares(x: np.ndarray, labels) -> float:
    return float(
        np.square(
            x - pd.DataFrame(x).groupby(np.asarray(labels)).transform("mean").to_numpy()
        ).sum()
    )


def kmeans_inertia(x: np.ndarray, k: int, n_init=30) -> float:
    rng = np.random.default_rng(1)
    best_inertia = np.inf
    for _ in range(n_init):
        centers = x[rng.choice(len(x), k, replace=False)]
        for _ in range(30):
            labels = (np.square(centers).sum(axis=1) - 2 * x @ centers.T).argmin(axis=1)
            centers = np.array(
                [x[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_inertia = min(best_inertia, within_cluster_sum_of_squares(x, labels))
    return best_inertia


def ward_labels(x: np.ndarray, k: int) -> np.ndarray:
    """Cluster individual rows with exact Ward linkage, using the Lance-Williams update."""
    squared_norms = np.square(x).sum(axis=1)
    cost = squared_norms[:, None] + squared_norms - 2 * x @ x.T
    sizes = np.ones(len(x))
    labels = np.arange(len(x))
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(x) - k):
        a, b = np.unravel_index(cost.argmin(), cost.shape)
        weighted_cost = (
            (sizes[a] + sizes) * cost[a]
            + (sizes[b] + sizes) * cost[b]
            - sizes * cost[a, b]
        )
        cost[a] = cost[:, a] = weighted_cost / (sizes[a] + sizes[b] + sizes)
        cost[b] = cost[:, b] = np.inf
        sizes[a], labels[labels == b] = sizes[a] + sizes[b], a
    return labels


def dbscan(
    keys: np.ndarray, x: np.ndarray, radius: float, min_points: int
) -> pd.DataFrame:
    with np.errstate(over="ignore"):
        neighbours = [
            np.flatnonzero(np.square(x - point).sum(axis=1) <= radius * radius)
            for point in x
        ]
    neighbour_counts = np.array([len(indices) for indices in neighbours])
    is_core = neighbour_counts >= min_points
    cluster_ids = np.full(len(x), -1)
    for start in np.argsort(keys):
        stack = [start] if is_core[start] else []
        while stack:
            point = stack.pop()
            if cluster_ids[point] == -1:
                cluster_ids[point] = keys[start]
                stack.extend(neighbours[point] if is_core[point] else ())
    role = np.where(is_core, "core", np.where(cluster_ids == -1, "noise", "border"))
    return pd.DataFrame(
        {
            "point_id": keys,
            "n_neighbours": neighbour_counts,
            "role": role,
            "cluster_id": cluster_ids,
        }
    )


def tree(
    x, y, node=1, depth=99, min_split=2, min_leaf=1, veto=False, regression=False
) -> dict:
    """Fit a greedy decision tree and return its nodes by id. String columns are categorical and require a 0/1 ``y``."""
    values, counts = np.unique(y, return_counts=True)
    nodes = {
        node: {"n_rows": len(y), "mean": y.mean(), "majority": values[counts.argmax()]}
    }
    if depth == 0 or len(y) < min_split or len(values) == 1:
        return nodes
    target = pd.DataFrame(
        y - y.mean() if regression else y[:, None] == values, dtype=float
    )
    candidate_splits = []
    for name, column in x.items():
        groups = target.groupby(column.to_numpy())
        sums, sizes = groups.sum(), groups.size()
        order = (
            (sums.iloc[:, -1] / sizes).sort_values(kind="stable").index
            if column.dtype == object
            else sums.index
        )
        left_sums = sums.loc[order].cumsum().to_numpy()[:-1]
        n_left = sizes[order].cumsum().to_numpy()[:-1]
        split_scores = np.square(left_sums).sum(axis=1) / n_left
        split_scores += np.square(target.sum().to_numpy() - left_sums).sum(axis=1) / (
            len(y) - n_left
        )
        meets_min_leaf = np.minimum(n_left, len(y) - n_left) >= min_leaf
        candidate_splits += [
            (split_scores[i] / len(y), meets_min_leaf[i], name, order, i)
            for i in np.flatnonzero(meets_min_leaf | veto)
        ]
    score_cutoff = max((split[0] for split in candidate_splits), default=0) - 1e-12 * (
        y.var() if regression else 1
    )
    _, meets_min_leaf, name, order, split_index = next(
        (split for split in candidate_splits if split[0] >= score_cutoff), [None] * 5
    )
    if not meets_min_leaf:
        return nodes
    if x[name].dtype == object:
        nodes[node] |= {
            "feature": name,
            "left_levels": sorted(order[: split_index + 1]),
        }
    else:
        nodes[node] |= {
            "feature": name,
            "threshold": (order[split_index] + order[split_index + 1]) / 2,
        }
    goes_left = x[name].isin(order[: split_index + 1]).to_numpy()
    for child, mask in enumerate((goes_left, ~goes_left), 2 * node):
        nodes |= tree(
            x[mask], y[mask], child, depth - 1, min_split, min_leaf, veto, regression
        )
    return nodes


def residual_boosting(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, n_rounds=150, rate=0.1, depth=3
) -> np.ndarray:
    """Predict probabilities for ``x_test`` with boosted regression trees that evaluate every midpoint as a split."""
    base_log_odds = np.log(y.mean() / (1 - y.mean()))
    log_odds = np.full(len(x), base_log_odds)
    test_log_odds = np.full(len(x_test), base_log_odds)

    def grow_tree(residuals, sorted_indices, test_indices, remaining_depth):
        values = np.take_along_axis(x.T, sorted_indices, axis=1)
        sums = residuals[sorted_indices].cumsum(axis=1)
        is_valid_split = values[:, 1:] > values[:, :-1]
        n_left = np.arange(1, sorted_indices.shape[1])
        if not remaining_depth or not is_valid_split.any():
            log_odds[sorted_indices[0]] += rate * residuals[sorted_indices[0]].mean()
            test_log_odds[test_indices] += rate * residuals[sorted_indices[0]].mean()
            return
        split_scores = (
            sums[:, :-1] ** 2 / n_left
            + (sums[:, -1:] - sums[:, :-1]) ** 2 / n_left[::-1]
        )
        feature, split_index = np.unravel_index(
            np.where(is_valid_split, split_scores, -1).argmax(), is_valid_split.shape
        )
        threshold = values[feature, split_index : split_index + 2].mean()
        for compare in (np.less_equal, np.greater):
            child_indices = sorted_indices[
                compare(x[:, feature], threshold)[sorted_indices]
            ].reshape(len(sorted_indices), -1)
            grow_tree(
                residuals,
                child_indices,
                test_indices[compare(x_test[test_indices, feature], threshold)],
                remaining_depth - 1,
            )

    root_indices = np.argsort(x.T)
    for _ in range(n_rounds):
        grow_tree(
            y - 1 / (1 + np.exp(-log_odds)), root_indices, np.arange(len(x_test)), depth
        )
    return 1 / (1 + np.exp(-test_log_odds))


def find_leaf_ids(nodes: dict, x: pd.DataFrame, threshold_goes_left=True) -> list[int]:
    leaf_ids = []
    for row in x.to_dict("records"):
        node_id = 1
        while "feature" in (node := nodes[node_id]):
            value = row[node["feature"]]
            if "left_levels" in node:
                goes_left = value in node["left_levels"]
            else:
                goes_left = value < node["threshold"] or (
                    threshold_goes_left and value == node["threshold"]
                )
            node_id = 2 * node_id + (not goes_left)
        leaf_ids.append(node_id)
    return leaf_ids


def tree_predictions(
    nodes: dict, x: pd.DataFrame, threshold_goes_left=True
) -> np.ndarray:
    return np.array(
        [
            nodes[leaf]["majority"]
            for leaf in find_leaf_ids(nodes, x, threshold_goes_left)
        ]
    )
