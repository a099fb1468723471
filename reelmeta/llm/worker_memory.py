"""What a Python worker keeps from one task to the next.

Spark gives a worker tasks of many jobs, one after another. It keeps a single model
or memo at a time, and work that needs none but much memory lets it go first."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def keep(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` made for ``key`` in this worker; anything else is let go."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def release() -> None:
    """Free what earlier tasks left behind."""
    _kept.clear()
