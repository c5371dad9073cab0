"""Brute-force reference implementations for verifying the optimized jobs."""

from collections.abc import Iterable


def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for char_b, diagonal, above in zip(b, previous_row, previous_row[1:]):
            row.append(min(diagonal + (char_a != char_b), above + 1, row[-1] + 1))
        previous_row = row
    return previous_row[-1]


def components(groups: Iterable[Iterable]) -> list[set]:
    """Return the connected components formed by merging groups that share a member."""
    disjoint_sets = []
    for group in map(set, groups):
        merged = group.union(*[other for other in disjoint_sets if other & group])
        disjoint_sets = [other for other in disjoint_sets if not other & group] + [
            merged
        ]
    return disjoint_sets
