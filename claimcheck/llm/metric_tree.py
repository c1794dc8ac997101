"""Balls over points, built middle-out around anchors, to assign many points to their nearest entries at once."""

from __future__ import annotations

import numpy as np

LEAF = 128  # most points of a ball that is not divided
SLACK = 1e-3  # far above the rounding error of a distance, so that no tie is decided by it


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each point of ``a`` from each of ``b``."""
    apart = (a[:, None, :] - b).astype(float, copy=False)
    return np.sqrt(np.einsum("ijk,ijk->ij", apart, apart))


def anchored(points: np.ndarray, n: int) -> np.ndarray:
    """Divide points among at most ``n`` anchors and return each one's anchor.

    Every new anchor is the point farthest from its own one. It takes over the points nearer to
    it; those nearer to their anchor than half the way to the new one need no look.
    """
    owner, pivots = np.zeros(len(points), np.int64), points[:1]
    far = distances(points, pivots)[:, 0]
    while len(pivots) < n and far.max() > 0:
        new = points[far.argmax()][None]
        open_ = np.flatnonzero(far > distances(pivots, new)[owner, 0] / 2)
        near = distances(points[open_], new)[:, 0]
        won = near < far[open_]
        owner[open_[won]], far[open_[won]] = len(pivots), near[won]
        pivots = np.concatenate([pivots, new])
    return owner


class BallTree:
    """A tree of balls over whole-number points (the rows of a matrix); equal points are held once.

    Points are first divided among anchors, about the square root of their number. Below, the
    points of each anchor are divided again; above, the two balls with the smallest common ball are
    joined until one is left. Every ball keeps the sum and the number of its points, which lie side
    by side in ``points``.
    """

    def __init__(self, points: np.ndarray):
        distinct, place, weight = np.unique(points, axis=0, return_inverse=True, return_counts=True)
        balls: list[tuple] = []  # centre, radius, left and right ball, points of an undivided ball
        self._divide(distinct.astype(float), np.arange(len(distinct)), balls)
        centre, radius, left, right, rows = zip(*balls)
        self.centre, self.radius, self.left, self.right = np.array(centre), np.array(radius), np.array(left), np.array(right)
        size = [len(r) for r in rows]
        for ball, (a, b) in enumerate(zip(left, right)):  # parts come before the balls they make up
            size[ball] += size[a] + size[b] if a >= 0 else 0
        start, order = [0] * len(balls), np.zeros(len(distinct), np.int64)
        for ball in reversed(range(len(balls))):
            if left[ball] >= 0:
                start[left[ball]], start[right[ball]] = start[ball], start[ball] + size[left[ball]]
            order[start[ball]:start[ball] + len(rows[ball])] = rows[ball]
        self.start, self.stop = np.array(start), np.array(start) + size
        self.points, self.weight = distinct[order], weight[order]
        self.place = np.argsort(order)[place.ravel()]  # of each given point among ``points``
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points * self.weight[:, None], 0)])
        counts = np.append(0, np.cumsum(self.weight))
        self.sum, self.count = sums[self.stop] - sums[self.start], counts[self.stop] - counts[self.start]

    def _divide(self, points: np.ndarray, rows: np.ndarray, balls: list[tuple]) -> int:
        """Add the balls over some of the points; returns the number of the one that holds all."""
        own = points[rows]
        if len(rows) <= LEAF:
            centre = own.mean(0)
            balls.append((centre, distances(own, centre[None]).max(), -1, -1, rows))
            return len(balls) - 1
        owner = anchored(own, int(len(rows) ** 0.5))
        part = np.array([self._divide(points, rows[owner == a], balls) for a in range(owner.max() + 1)])
        centre, radius = np.array([balls[b][0] for b in part]), np.array([balls[b][1] for b in part])

        def common(i: int | slice) -> np.ndarray:
            """Radius of the smallest ball around each ball and ball ``i``."""
            apart = distances(centre, centre[i].reshape(-1, centre.shape[1]))
            return np.maximum(np.maximum(radius[:, None], radius[i]), (apart + radius[:, None] + radius[i]) / 2)

        cost = common(slice(None))
        np.fill_diagonal(cost, np.inf)
        for _ in range(len(part) - 1):
            a, b = np.unravel_index(cost.argmin(), cost.shape)
            around, apart = cost[a, b], np.linalg.norm(centre[b] - centre[a])
            if apart > 0:
                centre[a] += (centre[b] - centre[a]) * (around - radius[a]) / apart
            radius[a] = around
            balls.append((centre[a].copy(), around, part[a], part[b], rows[:0]))
            part[a] = len(balls) - 1
            gone = np.isinf(cost[a])
            cost[a] = cost[:, a] = np.where(gone, np.inf, common(a)[:, 0])
            cost[b] = cost[:, b] = np.inf
        return len(balls) - 1

    def nearest(self, entries: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Assign all points to their nearest entries, ties to the first one.

        Returns the balls that one entry owns as a whole with that entry, and the other points with theirs.
        A ball takes over the entries that can be nearest in the ball around it, and drops those
        that are too far from its centre; once one is left, its points need no look.
        """
        ball, near = np.array([len(self.left) - 1]), np.ones((1, len(entries)), bool)
        owned, single = [], []
        while len(ball):
            apart = np.where(near, distances(self.centre[ball], entries), np.inf)
            near = apart <= apart.min(1, keepdims=True) + 2 * self.radius[ball, None] + SLACK
            sure = near.sum(1) == 1
            owned.append((ball[sure], near[sure].argmax(1)))
            ball, near = ball[~sure], near[~sure]
            leaf = self.left[ball] < 0
            single.append(self._points(ball[leaf], near[leaf], entries))
            ball, near = np.concatenate([self.left[ball[~leaf]], self.right[ball[~leaf]]]), np.tile(near[~leaf], (2, 1))
        return tuple(map(np.concatenate, zip(*owned))), tuple(map(np.concatenate, zip(*single)))

    def _points(self, ball: np.ndarray, near: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The points of undivided balls, each with the nearest of its ball's entries."""
        size = self.stop[ball] - self.start[ball]
        which = np.repeat(np.arange(len(ball)), size)
        point = np.arange(len(which)) + np.repeat(self.start[ball] - (np.cumsum(size) - size), size)
        number = near.sum(1)
        entry, first = np.nonzero(near)[1], np.cumsum(number) - number
        tries = number[which]  # for each point, the entries of its ball
        begin = np.cumsum(tries) - tries
        entry = entry[np.arange(int(tries.sum())) + np.repeat(first[which] - begin, tries)]
        apart = ((self.points[np.repeat(point, tries)] - entries[entry]) ** 2).sum(1)
        if not len(point):
            return point, entry
        return point, np.minimum.reduceat(apart * len(entries) + entry, begin) % len(entries)

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per entry, the sum and the number of the points nearest to it."""
        (ball, owner), (point, entry) = self.nearest(entries)
        total, count = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        np.add.at(total, owner, self.sum[ball])
        np.add.at(count, owner, self.count[ball])
        np.add.at(total, entry, self.points[point] * self.weight[point, None])
        np.add.at(count, entry, self.weight[point])
        return total, count

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each given point, in their order, and its squared distance."""
        (ball, owner), (point, entry) = self.nearest(entries)
        code = np.zeros(len(self.points), np.int64)
        size = (self.stop - self.start)[ball]
        code[np.arange(int(size.sum())) + np.repeat(self.start[ball] - (np.cumsum(size) - size), size)] = np.repeat(owner, size)
        code[point] = entry
        return code[self.place], ((self.points - entries[code]) ** 2).sum(1)[self.place]
