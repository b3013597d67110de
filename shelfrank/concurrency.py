"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from contextvars import copy_context
from functools import cached_property
from threading import Lock
from typing import Any
from weakref import WeakValueDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

_path_locks = WeakValueDictionary()
_path_locks_guard = Lock()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run ``actions`` in a thread pool and return their results in input order.

    One action can use the executors that another leaves idle between stages. Each thread inherits
    the caller's job group and scheduler pool, so cancelling the caller cancels every action.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_path_lock(path: str) -> AbstractContextManager:
    """Return the lock that serializes access to ``path`` across all jobs in this process."""
    with _path_locks_guard:
        return _path_locks.setdefault(path, Lock())


class locked_cached_property(cached_property):
    """A thread-safe cached property, computed only once even under concurrent access."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
