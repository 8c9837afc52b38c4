"""Exchange clustering and smoothing for class-based n-gram models.

All functions operate on count tables whose size is fixed by the settings.

See Brown et al., "Class-based n-gram models of natural language", 1992, and Martin, Liermann and
Ney, "Algorithms for bigram and trigram word clustering", 1998.
"""

import numpy as np

CONCENTRATIONS = 4.0 ** np.arange(9)


def run_exchange_clustering(
    bigrams: np.ndarray, movable: int, classes: int
) -> np.ndarray:
    """Reassign each word to the class that maximizes the bigram likelihood, until convergence.

    ``bigrams[v, w]`` counts ``w`` after ``v``. The first ``movable`` words are clustered into class
    IDs below ``classes``; each remaining word gets a singleton class. Returns each word's class.
    """
    num_fixed = len(bigrams) - movable
    total_classes = classes + num_fixed
    assignments = np.concatenate(
        [np.arange(movable) % classes, classes + np.arange(num_fixed)]
    )
    class_bigrams = count_class_bigrams(bigrams, assignments, total_classes)
    while run_exchange_pass(bigrams, assignments, class_bigrams, movable, classes):
        pass
    return assignments


def run_exchange_pass(
    bigrams: np.ndarray,
    assignments: np.ndarray,
    class_bigrams: np.ndarray,
    movable: int,
    classes: int,
) -> bool:
    """Run one pass over the movable words and return whether any changed class.

    ``assignments`` and ``class_bigrams`` are updated in place.
    """
    moved, total_classes = False, len(class_bigrams)
    for word in range(movable):
        old_class = assignments[word]
        self_count = bigrams[word, word]
        left_counts = np.bincount(assignments, bigrams[:, word], total_classes)
        right_counts = np.bincount(assignments, bigrams[word], total_classes)
        left_counts[old_class] -= self_count
        right_counts[old_class] -= self_count
        _update_class_counts(
            class_bigrams, old_class, -left_counts, -right_counts, -self_count
        )
        gains = _compute_move_gains(
            class_bigrams, left_counts, right_counts, self_count
        )[:classes]
        # Require an improvement larger than the rounding error to guarantee convergence.
        if gains.max() > gains[old_class] + 1e-9 * class_bigrams.sum():
            assignments[word], moved = gains.argmax(), True
        _update_class_counts(
            class_bigrams, assignments[word], left_counts, right_counts, self_count
        )
    return moved


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the bigram log-likelihood."""
    return (
        _n_log_n_delta(0, class_bigrams).sum()
        - 2 * _n_log_n_delta(0, class_bigrams.sum(axis=1)).sum()
    )


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, total_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts by class."""
    membership = np.eye(total_classes)[assignments]
    return membership.T @ bigrams @ membership


def compute_context_gains(class_bigrams: np.ndarray, classes: int) -> np.ndarray:
    """Compute the exchange gain per context word, for a word that is rare relative to its class.

    Rows are the left-context classes followed by the right-context classes; columns are the target
    classes. Counts are smoothed towards independence to keep all gains finite.
    """
    class_probs = (class_bigrams.sum(axis=1) + 1) / (
        class_bigrams.sum() + len(class_bigrams)
    )
    context_counts = (class_bigrams[:, :classes], class_bigrams.T[:, :classes])
    smoothed = (
        counts + len(class_bigrams) * class_probs[:, None] for counts in context_counts
    )
    return np.vstack([np.log(counts / counts.sum(axis=0)) for counts in smoothed])


def compute_smoothed_transitions(counts: np.ndarray) -> np.ndarray:
    """Compute the probability of the class on the last axis given the classes on the other axes.

    Each n-gram order uses the next lower order as its Dirichlet prior (MacKay and Peto, 1995), with
    the concentration that maximizes the leave-one-out likelihood.
    """
    if counts.ndim == 1:
        return counts / counts.sum()
    prior = compute_smoothed_transitions(counts.sum(axis=0))
    totals = counts.sum(axis=-1, keepdims=True)

    def leave_one_out_log_likelihood(concentration: float) -> float:
        smoothed_counts = np.maximum(counts - 1, 0) + concentration * prior
        probs = smoothed_counts / (np.maximum(totals - 1, 0) + concentration)
        return counts[counts > 0] @ np.log(probs[counts > 0])

    best_concentration = max(CONCENTRATIONS, key=leave_one_out_log_likelihood)
    return (counts + best_concentration * prior) / (totals + best_concentration)


def _update_class_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, class_id] += left_counts
    class_bigrams[class_id] += right_counts
    class_bigrams[class_id, class_id] += self_count


def _compute_move_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Compute the change in log-likelihood from adding an unassigned word to each class."""
    diagonal = class_bigrams.diagonal()
    class_totals = class_bigrams.sum(axis=1) + left_counts
    row_gains = _n_log_n_delta(
        class_bigrams[:, right_counts > 0], right_counts[right_counts > 0]
    ).sum(axis=1)
    column_gains = _n_log_n_delta(
        class_bigrams.T[:, left_counts > 0], left_counts[left_counts > 0]
    ).sum(axis=1)
    diagonal_correction = (
        _n_log_n_delta(diagonal, left_counts + right_counts + self_count)
        - _n_log_n_delta(diagonal, left_counts)
        - _n_log_n_delta(diagonal, right_counts)
    )
    return (
        row_gains
        + column_gains
        + diagonal_correction
        - 2 * _n_log_n_delta(class_totals, right_counts.sum() + self_count)
    )


def _n_log_n_delta(
    counts: np.ndarray | float, increment: np.ndarray | float
) -> np.ndarray:
    """Return the change in ``n log n`` when ``increment`` is added to ``counts``."""
    new_counts = counts + increment
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
