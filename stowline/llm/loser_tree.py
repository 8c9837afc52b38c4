"""K-way merge of sorted runs using a loser tree (Knuth, "Sorting and searching", 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs, breaking ties in favour of the earlier run. Items must not be None.

    Each internal node stores the loser of its comparison. After the winning run advances, only
    its leaf-to-root path is recomputed, which takes log k comparisons for k runs.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def precedes(i: int, j: int) -> bool:
        if heads[i] is None or heads[j] is None:
            return heads[j] is None
        return heads[i] < heads[j] if i > j else not heads[j] < heads[i]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in reversed(range(1, num_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
