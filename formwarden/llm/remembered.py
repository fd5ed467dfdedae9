"""A bounded memory of a function's results."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Results of a function by argument. When full it forgets all and starts again.

    longest: texts beyond this length are worked out each time."""

    def __init__(self, function: Callable, limit: int = 300_000, longest: int | None = None):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        if self.longest is not None and len(key) > self.longest:
            return self.function(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value
