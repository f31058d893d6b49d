"""Vantage-point trees over 64-bit fingerprints under the Hamming distance.

``VantageShards`` cuts all fingerprints of a table into shards that tasks search on their own; ``VantageTree`` and
``chained_groups`` work on the fingerprints of one task.
"""

from __future__ import annotations

import numpy as np

# Points below which a branch is scanned instead of split.
LEAF_POINTS = 512
# Query-point pairs compared at once; bounds the memory of one comparison.
PAIRS_AT_ONCE = 1 << 17


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Differing bits between each pair of broadcast fingerprints."""
    return np.bitwise_count(left ^ right)


class VantageShards:
    """Upper levels of vantage-point trees, whose branches are shards with overlapping borders.

    The bits are cut into parts, so many that fingerprints within the radius differ by at most one bit in some part.  Each
    part has its own tree.  All nodes of a level share one vantage point and the median distance to it; nearer fingerprints
    go to the first branch, the others to the second.  By the triangle inequality a neighbour's distance differs by at most
    one, so a fingerprint visits a shard across a border only if it lies that close to it.
    """

    def __init__(self, sample: np.ndarray, radius: int, levels: int):
        parts = radius // 2 + 1
        cuts = [64 * at // parts for at in range(parts + 1)]
        self.parts = []
        for low, high in zip(cuts, cuts[1:]):
            bits = np.uint64(1) << np.arange(low, high, dtype=np.uint64)
            inside = sample & np.bitwise_or.reduce(bits)
            vantages = [(vantage, int(np.median(distances(inside, vantage)))) for vantage in inside[:levels]]
            self.parts.append((bits, vantages))

    def places(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every shard that a point must be compared in: position of the point, shard, and whether it is its home there."""
        found = []
        for number, (bits, vantages) in enumerate(self.parts):
            # A point and all points one bit away.
            around = (points & np.bitwise_or.reduce(bits))[:, None] ^ np.append(np.uint64(0), bits)
            shards = np.zeros(around.shape, dtype=np.int64)
            for vantage, middle in vantages:
                shards = 2 * shards + (distances(around, vantage) > middle)
            home = shards[:, 0].copy()
            # Of two points one bit apart, the one with an odd number of bits visits the other.
            even = np.bitwise_count(around[:, 0]) % 2 == 0
            shards[even] = home[even, None]
            shards.sort(axis=1)
            first = np.ones(shards.shape, dtype=bool)
            first[:, 1:] = shards[:, 1:] != shards[:, :-1]
            at = np.nonzero(first)[0]
            visited = shards[first]
            found.append((at, visited * len(self.parts) + number, visited == home[at]))
        return tuple(map(np.concatenate, zip(*found)))


class VantageTree:
    """Finds and removes the fingerprints within a radius of others.

    Each inner node keeps a vantage point and the median distance of its points to it: nearer points lie in one branch,
    the others in the second.  By the triangle inequality a branch can hold a point within ``radius`` of a query only
    if the query's own distance to the vantage point is within ``radius`` of the branch's range.
    """

    def __init__(self, points: np.ndarray, radius: int):
        self.points, self.radius = points, radius
        self.alive = np.ones(len(points), dtype=bool)
        self.root = self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF_POINTS:
            return [members]
        vantage = self.points[members[0]]
        away = distances(self.points[members], vantage)
        middle = int(np.median(away))
        inner = away <= middle
        if inner.all():  # more than half lie at the largest distance
            middle -= 1
            inner = away <= middle
        if not inner.any():
            return [members]
        return vantage, middle, self._build(members[inner]), self._build(members[~inner])

    def take_near(self, queries: np.ndarray) -> np.ndarray:
        """Positions of all remaining points within the radius of any query; they are removed from the tree."""
        found, stack = [], [(self.root, queries)]
        while stack:
            node, asked = stack.pop()
            if not len(asked):
                continue
            if len(node) == 1:
                members = node[0] = node[0][self.alive[node[0]]]
                step = max(1, PAIRS_AT_ONCE // max(1, len(members)))
                for at in range(0, len(asked), step):
                    if not len(members):
                        break
                    near = (distances(asked[at : at + step, None], self.points[members]) <= self.radius).any(axis=0)
                    found.append(members[near])
                    members = members[~near]
                node[0] = members
                continue
            vantage, middle, inner, outer = node
            away = distances(asked, vantage).astype(np.int64)
            stack.append((inner, asked[away - self.radius <= middle]))
            stack.append((outer, asked[away + self.radius > middle]))
        taken = np.concatenate(found) if found else np.empty(0, dtype=np.int64)
        self.alive[taken] = False
        return taken


def chained_groups(points: np.ndarray, radius: int) -> list[np.ndarray]:
    """Positions of the distinct points of each group of two or more that steps of at most ``radius`` connect.

    A group grows from one point: all points near its newest members join it and leave the tree, so no pair within a
    dense group is compared twice.
    """
    if len(points) <= LEAF_POINTS:
        near = distances(points[:, None], points) <= radius
        if near.sum() == len(points):
            return []
        candidates = np.flatnonzero(near.sum(axis=1) > 1)
    else:
        candidates = np.arange(len(points))
    points = points[candidates]
    tree, groups = VantageTree(points, radius), []
    for start in range(len(points)):
        if not tree.alive[start]:
            continue
        group = [np.array([start])]
        tree.alive[start] = False
        while len(group[-1]):
            group.append(tree.take_near(points[group[-1]]))
        if len(members := np.concatenate(group)) > 1:
            groups.append(candidates[members])
    return groups


def shard_groups(points: np.ndarray, home: np.ndarray, radius: int) -> list[np.ndarray]:
    """Groups as ``chained_groups`` finds them, from the points of a shard near one that is at home there."""
    near = np.zeros(len(points), dtype=bool)
    homes = np.flatnonzero(home)
    step = max(1, PAIRS_AT_ONCE // max(1, len(points)))
    for at in range(0, len(homes), step):
        some = homes[at : at + step]
        close = distances(points[some, None], points) <= radius
        close[np.arange(len(some)), some] = False
        near |= close.any(axis=0)
        near[some] |= close.any(axis=1)
    candidates = np.flatnonzero(near)
    return [candidates[group] for group in chained_groups(points[candidates], radius)]
