"""Merkle multiproofs for many leaves of one tree (Aumasson and Endignoux, "Octopus", CT-RSA 2018).

A node is identified by its level (0 for leaves) and its index within that level. Each *sibling
group* of ``arity`` consecutive nodes (the last may be smaller) is hashed into one parent node.
"""

import hashlib
from collections.abc import Collection, Iterator, Mapping

type Node = tuple[int, int]
# The concatenated digests of a node's left siblings and of its right siblings.
type Step = tuple[str, str]


def required_proof_nodes(
    positions: Collection[int], n_leaves: int, arity: int
) -> Iterator[Node]:
    """Yield the minimal set of nodes needed to compute the root from leaves at ``positions``."""
    known = {(0, position) for position in positions}
    for level, parent, siblings in _iter_sibling_groups(positions, n_leaves, arity):
        yield from ((level, index) for index in siblings if (level, index) not in known)
        known.add((level + 1, parent))


def expand_multiproof(
    leaves: Mapping[int, str],
    proof_nodes: Mapping[Node, str],
    n_leaves: int,
    arity: int,
) -> tuple[str, dict[int, tuple[Step, ...]]]:
    """Return the root digest and each leaf's proof, given the :func:`required_proof_nodes`.

    Each interior node and proof step is computed once, regardless of how many leaves share it.
    """
    groups = list(_iter_sibling_groups(leaves, n_leaves, arity))
    digests = {
        **proof_nodes,
        **{(0, position): leaf for position, leaf in leaves.items()},
    }
    root = (0, 0)
    for level, parent, siblings in groups:
        root = (level + 1, parent)
        children = "".join(digests[level, index] for index in siblings)
        digests[root] = hashlib.sha256(children.encode()).hexdigest()

    steps: dict[Node, tuple[Step, ...]] = {root: ()}
    for level, parent, siblings in reversed(groups):
        children = [digests[level, index] for index in siblings]
        parent_steps = steps[level + 1, parent]
        for offset, index in enumerate(siblings):
            steps[level, index] = (
                "".join(children[:offset]),
                "".join(children[offset + 1 :]),
            ), *parent_steps
    return digests[root], {position: steps[0, position] for position in leaves}


def _iter_sibling_groups(
    positions: Collection[int], n_leaves: int, arity: int
) -> Iterator[tuple[int, int, range]]:
    """Yield ``(level, parent, indexes)`` per sibling group on the leaf-to-root paths, bottom-up."""
    level, width = 0, n_leaves
    while width > 1:
        positions = sorted({index // arity for index in positions})
        for parent in positions:
            yield level, parent, range(parent * arity, min(width, (parent + 1) * arity))
        level, width = level + 1, -(-width // arity)
