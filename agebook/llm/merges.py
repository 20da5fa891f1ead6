"""Byte-pair merges as a rule on neighbouring tokens.

A sequence of tokens is what the merges make of a text exactly if each pair of
neighbours is: if no merge joins symbols across their border before the
symbols there have gone into the tokens. So a text's tokens follow from left
to right, each position having one possible last token.
"""

from __future__ import annotations

#: Remembered verdicts on neighbours.
KEPT_PAIRS = 1_000_000

NEVER = float("inf")


def made_at(rank: int, ready: float) -> float:
    """When a merge happens whose two sides are there from ``ready`` on.

    Merges go by rank. One whose sides come later than its turn follows at
    once, before all that is still to come.
    """
    return rank if rank > ready else ready + 1e-7 * (rank + 1)


class Neighbours:
    """Which tokens may stand side by side.

    ``born``: by token id, when its merge happens, -1 for single symbols. ``halves``: the two tokens that it is merged from. ``ranks``: the
    rank of each merge, by ``left << 32 | right``.
    """

    def __init__(self, born: list[float], halves: dict[int, tuple[int, int]], ranks: dict[int, int]):
        self.born, self.halves, self.ranks = born, halves, ranks
        self.known: dict[int, bool] = {}

    def allowed(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        if (found := self.known.get(pair)) is None:
            if len(self.known) > KEPT_PAIRS:
                self.known.clear()
            found = self.known[pair] = self.holds(left, right)
        return found

    def holds(self, left: int, right: int, joined: bool = False) -> bool:
        """Undoes both tokens' merges at the border, latest first, looking for an
        earlier merge across it. ``joined``: the two are to be merged in the end.

        Of equal merges the one further left goes first.
        """
        born, ranks = self.born, self.ranks
        left_until = right_until = NEVER
        while True:
            rank = ranks.get(left << 32 | right)
            if rank is not None and not joined:
                time = made_at(rank, max(born[left], born[right]))
                if time < left_until and time <= right_until:
                    return False
            joined = False
            if born[left] > born[right]:
                left_until, left = born[left], self.halves[left][1]
            elif born[right] >= 0:
                right_until, right = born[right], self.halves[right][0]
            else:
                return True
