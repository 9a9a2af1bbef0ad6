"""What worker processes remember: a bounded memory for values computed again
and again, such as the token ids of frequent words, and the objects that hold
such memories from one task to the next."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark import TaskContext

_kept: dict[tuple[Callable, Any], list] = {}  # value and the last task that used it


def forget_unused() -> None:
    """Drop all that a worker process keeps and the current task hasn't used."""
    context = TaskContext.get()
    task = context.taskAttemptId() if context else None
    for key in [k for k, (_, user) in _kept.items() if user != task]:
        del _kept[key]


def kept_in_worker(make: Callable[..., Any]) -> Callable[..., Any]:
    """Let a worker process keep what ``make`` returns for its arguments, so that
    it outlives a task. Whenever something new is made, all that the current task
    hasn't used is dropped: operators that run one after the other never fill the
    memory together, while several in one task keep theirs."""

    @wraps(make)
    def find(*key: Any) -> Any:
        context = TaskContext.get()
        task = context.taskAttemptId() if context else None
        if (make, key) not in _kept:
            forget_unused()
            _kept[make, key] = [make(*key), task]
        entry = _kept[make, key]
        entry[1] = task
        return entry[0]

    return find


class Memory(dict):
    """Computes a missing value with :meth:`make` and keeps it. When ``most``
    values have gathered, those not asked for since the last such moment are
    forgotten, so that frequent ones stay."""

    def __init__(self, most: int):
        super().__init__()
        self.half, self.older = most // 2, {}

    def make(self, key: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found
