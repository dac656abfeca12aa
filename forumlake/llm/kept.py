"""What a Python worker keeps from task to task.

Spark's Python workers outlive a task and serve whatever runs next. Tokenizers
with the words they remember are worth keeping for the next task of the same
kind, but would pile up if each operator kept its own for good.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

_KEPT: dict[Any, Any] = {}


def forget() -> None:
    """Drop what was kept, before another operator fills this worker's memory."""
    if _KEPT:
        _KEPT.clear()
        # Tokenizers and their caches refer to each other.
        gc.collect()


def keep(key: Any, make: Callable[[], Any]) -> Any:
    """The object of this key, made anew if another one was kept last."""
    if key not in _KEPT:
        forget()
        _KEPT[key] = make()
    return _KEPT[key]
