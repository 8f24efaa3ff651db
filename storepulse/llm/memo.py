"""A bounded memory of results for inputs that come up again and again."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Memo(dict):
    """Maps an input to ``compute(input)``, computed when first asked for.

    Texts repeat most of their words, so work done per distinct word is small.
    After ``most`` entries the memory starts anew, and inputs of more than
    ``longest`` characters are not remembered, which bounds it.
    """

    longest = 30

    def __init__(self, compute: Callable[[Any], Any], most: int = 300_000) -> None:
        super().__init__()
        self.compute = compute
        self.most = most

    def __missing__(self, key: str) -> Any:
        if len(key) > self.longest:
            return self.compute(key)
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value
