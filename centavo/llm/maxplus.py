"""Sparse matrix multiplication and maximum-weight path search over the max-plus semiring."""

import math
from collections import defaultdict
from collections.abc import Hashable, Sequence

State = Hashable

# Transition weights keyed by (source, destination) state. Missing entries are negative infinity.
Matrix = dict[tuple[State, State], float]


def multiply(
    left: Matrix, right: Matrix
) -> tuple[Matrix, dict[tuple[State, State], State]]:
    """Return the max-plus product and each entry's backpointer (its best intermediate state)."""
    successors = defaultdict(list)
    for (mid, dst), weight in right.items():
        successors[mid].append((dst, weight))
    product, backpointers = {}, {}
    for (src, mid), weight in left.items():
        for dst, next_weight in successors[mid]:
            if weight + next_weight > product.get((src, dst), -math.inf):
                product[src, dst], backpointers[src, dst] = weight + next_weight, mid
    return product, backpointers


def find_best_path(matrices: Sequence[Matrix]) -> list[State]:
    """Return the states on the maximum-weight path through the matrices, including both endpoints.

    The product is associative, so adjacent matrices are multiplied in a tree reduction. The path
    is then reconstructed top-down from each level's backpointers.
    """
    levels = []
    while len(matrices) > 1:
        products, level_backpointers = zip(
            *map(multiply, matrices[0::2], matrices[1::2])
        )
        levels.append(level_backpointers)
        matrices = [*products, *matrices[2 * len(products) :]]
    if not matrices[0]:
        raise ValueError("no path leads through the matrices")

    states = list(max(matrices[0], key=matrices[0].get))
    for level_backpointers in reversed(levels):
        expanded_states = []
        for i, backpointers in enumerate(level_backpointers):
            expanded_states += [states[i], backpointers[states[i], states[i + 1]]]
        states = expanded_states + states[len(level_backpointers) :]
    return states
