"""A vocabulary as a minimal acyclic transducer: it accepts the terms and gives each its place in their order.

States stand for sets of possible endings, and equal sets share one state, so
common beginnings and endings are stored once.  Every arc knows how many terms
come before those that take it; their sum along a term's path is its ordinal.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Transducer(NamedTuple):
    """Arcs sorted by ``state * 256 + byte``, with their target and the terms they skip; ``final`` marks accepting states."""

    arcs: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    final: np.ndarray

    @classmethod
    def build(cls, terms: Sequence[bytes]) -> Transducer:
        """From distinct terms in ascending order; the last state is the start."""
        known: dict[tuple, int] = {}  # state by (accepting, arcs)
        path: list[tuple[bytes, list]] = []  # (byte that leads here, arcs) of the newest term's states
        root: list = []
        ends = set()  # depths of the path's states that accept
        before = b""

        def close(depth: int) -> None:
            """Fix the path's states below ``depth``: no later term can change them."""
            while len(path) > depth:
                byte, arcs = path.pop()
                state = (len(path) + 1 in ends, tuple(arcs))
                ends.discard(len(path) + 1)
                (path[-1][1] if path else root).append((byte, known.setdefault(state, len(known))))

        for term in terms:
            shared = 0
            for a, b in zip(before, term):
                if a != b:
                    break
                shared += 1
            close(shared)
            path.extend((byte, []) for byte in term[shared:])
            ends.add(len(term))
            before = term
        close(0)
        states = [*known, (0 in ends, tuple(root))]  # a state follows all that it leads to
        sizes, arcs, targets, skips = [], [], [], []
        for number, (accepts, out) in enumerate(states):
            size = int(accepts)
            for byte, target in out:
                arcs.append(number * 256 + byte)
                targets.append(target)
                skips.append(size)
                size += sizes[target]
            sizes.append(size)
        return cls(np.array(arcs, np.int64), np.array(targets, np.int32), np.array(skips, np.int64), np.array([s[0] for s in states]))

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ordinal of each word ``data[start:end]``, or -1 where it is no term; all words advance together."""
        out = np.full(len(starts), -1, dtype=np.int64)
        if not len(self.arcs):
            return out
        live = np.arange(len(starts))
        state = np.full(len(starts), len(self.final) - 1, dtype=np.int64)
        total = np.zeros(len(starts), dtype=np.int64)
        at = starts.copy()
        while len(live):
            done = at == ends[live]
            accepted = done & self.final[state]
            out[live[accepted]] = total[accepted]
            live, state, total, at = (x[~done] for x in (live, state, total, at))
            wanted = state * 256 + data[at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            arc, live = arc[found], live[found]
            state, total, at = self.targets[arc].astype(np.int64), total[found] + self.skips[arc], at[found] + 1
        return out
