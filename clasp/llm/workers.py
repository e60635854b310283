"""What a Python worker keeps between tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable


def once_per_worker(make: Callable) -> Callable:
    """``make``, called once in each process for the same arguments.

    The package's functions travel with every task, and a cache among their variables would start
    empty each time.  So the values are kept in the process itself.
    """
    name = f"{make.__module__}.{make.__qualname__}"

    def kept(*args):
        values = sys.__dict__.setdefault("_clasp_kept_values", {})
        if (name, args) not in values:
            values[name, args] = make(*args)
        return values[name, args]

    return kept
