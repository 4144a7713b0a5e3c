"""Results for words that are worked out once for each distinct word."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import islice

import numpy as np


class WordTable:
    """The distinct words seen so far with a result for each; it starts anew once their text exceeds ``most_bytes``."""

    def __init__(self, work: Callable[[list[bytes]], np.ndarray], most_bytes: int = 12_000_000):
        self.work, self.most_bytes = work, most_bytes
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.results = self.work([])
        self.held = 0

    def look_up(self, texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
        """The numbers of each text's words, and the results by number.  Words end at ASCII white space."""
        if self.held > self.most_bytes:
            self.clear()
        known = len(self.numbers)
        words = [np.fromiter(map(self.numbers.__getitem__, text.split()), np.int32) for text in texts]
        new = [*islice(self.numbers, known, None)]
        self.held += sum(map(len, new))
        self.results = np.concatenate([self.results, self.work(new)])
        return words, self.results
