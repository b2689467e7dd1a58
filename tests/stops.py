"""Fault injection helpers that simulate an application crash at a chosen write."""

import threading
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    def __init__(self):
        super().__init__("stopped on purpose")


@contextmanager
def stopped_at(owner, method: str, when=lambda *args: True, *, after: bool = False):
    """Inject a failure just before, or just ``after``, the first call matching ``when``; expect the block to raise."""
    original = getattr(owner, method)
    fail_once = threading.Semaphore()

    def inject_failure(*args, **kwargs):
        if not (when(*args) and fail_once.acquire(blocking=False)):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def is_table_named(name: str):
    """Return a :func:`stopped_at` predicate matching calls on a ``KeyedTable`` whose path ends with ``name``."""
    return lambda table, *args: table.path.endswith(name)
