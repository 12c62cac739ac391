"""What a Python worker remembers from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def keep_one(key: Hashable, make: Callable[[], Any]) -> Any:
    """This worker's object for ``key``, made on first use.

    A worker holds one such object at a time: the next job's takes the place
    of the last one's, so the memory of successive jobs does not add up.
    Spark ships functions defined inside others by value, module variables
    included; only through this module do tasks meet the same object.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Free what an earlier job left in this worker, for tasks that need the memory and keep nothing."""
    _kept.clear()
