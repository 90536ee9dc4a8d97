"""Brute-force, single-process reference implementations used to validate the distributed models."""

import math
from collections import Counter

import numpy as np
import pandas as pd

NUMERIC_FEATURES = [
    "age",
    "total_spend",
    "items_purchased",
    "discount_applied",
    "average_rating",
    "days_since_last_purchase",
]
CATEGORICAL_FEATURES = ["gender", "city", "membership_type", "satisfaction_level"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
SATISFACTION_LEVELS = ["Satisfied", "Neutral", "Unsatisfied"]
TIER_RANKS = {"Bronze": 0, "Silver": 1, "Gold": 2}


def filter_valid_rows(df: pd.DataFrame, features=FEATURES) -> pd.DataFrame:
    is_finite = np.isfinite(df[["total_spend", "average_rating"]]).all(axis=1)
    return df[is_finite].dropna(subset=features).reset_index(drop=True)


def scale_features(
    train_df: pd.DataFrame, df: pd.DataFrame, features=FEATURES
) -> np.ndarray:
    """Encode and scale the features of ``df`` using the category indices and standard deviations of ``train_df``."""

    def encode_feature(source_df: pd.DataFrame, name: str) -> np.ndarray:
        if name not in CATEGORICAL_FEATURES:
            return source_df[name].to_numpy(float)
        counts = Counter(train_df[name])
        categories = sorted(counts, key=lambda value: (-counts[value], value))
        return np.array(
            [
                categories.index(value) if value in counts else len(categories)
                for value in source_df[name]
            ],
            float,
        )

    return np.column_stack(
        [
            encode_feature(df, name) / encode_feature(train_df, name).std(ddof=1)
            for name in features
        ]
    )


def segment_points(df: pd.DataFrame) -> np.ndarray:
    """Return the unscaled clustering features (tier rank, spend, items) for rows where all three are finite."""
    points = np.column_stack(
        [df.membership_type.map(TIER_RANKS), df.total_spend, df.items_purchased]
    )
    return points[np.isfinite(points).all(axis=1)]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(
        (left[:, None, axis] - right[None, :, axis]) ** 2
        for axis in range(left.shape[1])
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise squared distances."""
    scores = np.zeros(len(points))
    for i, distances in enumerate(squared_distances(points, points)):
        same_cluster = labels == labels[i]
        if same_cluster.sum() > 1:
            a = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                distances[labels == cluster].mean()
                for cluster in np.unique(labels[~same_cluster])
            )
            scores[i] = 0 if a == b else (b - a) / max(a, b)
    return scores


def principal_axes(points: np.ndarray) -> np.ndarray:
    axes = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[2][:2]
    return np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes])


def softmax(points: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return class probabilities. Each row of ``coefficients`` holds a class's weights followed by its intercept."""
    logits = points @ coefficients[:, :-1].T + coefficients[:, -1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def max_likelihood_probabilities(
    train_df: pd.DataFrame, df: pd.DataFrame
) -> np.ndarray:
    """Fit a maximum-likelihood softmax regression by Newton's method and predict satisfaction probabilities for ``df``."""
    points = scale_features(train_df, train_df, FEATURES[:-1])
    design_matrix = np.column_stack([points, np.ones(len(points))])
    one_hot_labels = np.column_stack(
        [train_df.satisfaction_level == level for level in SATISFACTION_LEVELS]
    )
    coefficients = np.zeros((len(SATISFACTION_LEVELS), design_matrix.shape[1]))
    for _ in range(25):
        probs = softmax(points, coefficients)
        jacobian = probs[:, :, None] * (
            np.eye(len(SATISFACTION_LEVELS)) - probs[:, None, :]
        )
        hessian = np.einsum(
            "nab,ni,nj->aibj", jacobian, design_matrix, design_matrix
        ).reshape(coefficients.size, coefficients.size)
        gradient = (probs - one_hot_labels).T @ design_matrix
        coefficients -= np.linalg.lstsq(hessian, gradient.ravel(), rcond=1e-12)[
            0
        ].reshape(coefficients.shape)
    return softmax(scale_features(train_df, df, FEATURES[:-1]), coefficients)


def average_path_length(size: int) -> float:
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def forest_scores(
    train_points: np.ndarray, points: np.ndarray, num_trees: int = 200
) -> np.ndarray:
    """Compute anomaly scores with a recursively built isolation forest that uses its own random generator."""
    rng = np.random.default_rng(7)
    sample_size = min(256, len(train_points))
    path_lengths = np.zeros(len(points))

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_axes):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        axis = rng.choice(splittable_axes)
        split_value = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        grow_tree(
            sample[sample[:, axis] <= split_value],
            indices[points[indices, axis] <= split_value],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, axis] > split_value],
            indices[points[indices, axis] > split_value],
            depth + 1,
        )

    for _ in range(num_trees):
        grow_tree(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / num_trees / average_path_length(sample_size))


def score_from_node_table(nodes_df: pd.DataFrame, points: np.ndarray) -> np.ndarray:
    """Compute anomaly scores by traversing the trees in ``nodes_df``, one point and one node at a time."""
    nodes_by_id = {(node.tree_id, node.node_id): node for node in nodes_df.itertuples()}

    def path_length(tree_id: int, point: np.ndarray) -> float:
        node, depth = nodes_by_id[tree_id, 1], 0
        while node.feature is not None:
            goes_right = point[FEATURES.index(node.feature)] > node.split_value
            node = nodes_by_id[tree_id, 2 * node.node_id + goes_right]
            depth = depth + 1
        return depth + average_path_length(node.node_size)

    tree_ids = nodes_df.tree_id.unique()
    mean_path_lengths = np.array(
        [
            np.mean([path_length(tree_id, point) for tree_id in tree_ids])
            for point in points
        ]
    )
    return 2 ** (-mean_path_lengths / average_path_length(nodes_df.node_size.max()))
