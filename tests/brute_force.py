"""Reference implementations for results that cannot be expressed in SQL."""

import base64
import json
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd


def classify_message(data: str) -> tuple[str, int | None]:
    """Validate a message with the standard library parsers; return its status and timestamp in epoch microseconds."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    if not re.fullmatch(
        r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", data
    ):
        return "undecodable", None
    try:
        payload = json.loads(
            base64.b64decode(data).decode(), parse_constant=reject_constant
        )
    except UnicodeDecodeError:
        return "undecodable", None
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return "not_object", None
    if not payload.get("timestamp") or not payload.get("event_type"):
        return "missing_field", None
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    )
    try:
        event_time = datetime.fromisoformat(
            re.fullmatch(timestamp_pattern, payload["timestamp"], re.ASCII)[0]
        )
    except (TypeError, ValueError):
        return "bad_timestamp", None
    since_epoch = event_time.replace(tzinfo=event_time.tzinfo or UTC) - datetime(
        1970, 1, 1, tzinfo=UTC
    )
    return "accepted", since_epoch // timedelta(microseconds=1)


def compute_pagerank(
    nodes: Sequence[str], edge_weights: Mapping[tuple[str, str], int]
) -> dict[str, float]:
    """Compute PageRank from the dense transition matrix, with a damping factor of 0.85."""
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edge_weights.items():
        adjacency[node_index[source], node_index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    ranks = np.full(len(nodes), 1 / len(nodes))
    for _ in range(200):
        ranks = ranks @ transitions
    return dict(zip(nodes, ranks))


def compute_conversion_probability(
    transitions: Mapping[tuple[str | None, str | None, bool], int],
    without: str | None = None,
) -> float:
    """Compute the conversion probability from transition counts keyed by ``(source, target, converted)``.

    None marks both the start and the end of a path.
    """
    outgoing_counts = Counter()
    for (source, _, _), count in transitions.items():
        outgoing_counts[source] += count
    probs = Counter()
    for _ in range(2000):
        previous_probs, probs = probs, Counter()
        for (source, target, converted), count in transitions.items():
            target_prob = (
                converted
                if target is None
                else 0 if target == without else previous_probs[target]
            )
            probs[source] += count / outgoing_counts[source] * target_prob
    return probs[None]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive example scores above a negative one, with ties counting half."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def compute_best_k_means_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 60
) -> float:
    """Return the lowest sum of squared distances across random restarts of Lloyd's algorithm."""
    points, weights = np.unique(points, axis=0, return_counts=True)
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_restarts):
        centers = points[rng.choice(len(points), num_clusters, replace=False)]
        for _ in range(40):
            squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
            for cluster in np.unique(labels := squared_distances.argmin(axis=1)):
                centers[cluster] = np.average(
                    points[labels == cluster],
                    axis=0,
                    weights=weights[labels == cluster],
                )
        costs.append(weights @ squared_distances.min(axis=1))
    return min(costs)
