"""A bounded memory for the encodings of pieces of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: Pieces in a generation.
GENERATION = 100_000


class Remembered(dict):
    """What is known of the pieces in use. Once a generation is full, only what is asked for again moves to the next.

    So frequent pieces stay, rare ones go, and no more than two generations and
    the pieces of one call are held.
    """

    def __init__(self, size: int = GENERATION):
        super().__init__()
        self._size, self._before = size, {}

    def learn(self, pieces: Iterable[str], find: Callable[[list[str]], Iterable]) -> None:
        """Make sure that all ``pieces`` are known; ``find`` gives what is new, in order."""
        if len(self) > self._size:
            self._before = dict(self)
            self.clear()
        before, new = self._before, []
        for piece in pieces:
            if piece not in self:
                if piece in before:
                    self[piece] = before[piece]
                else:
                    new.append(piece)
        self.update(zip(new, find(new)))
