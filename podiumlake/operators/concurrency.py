"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_dag(
    spark: SparkSession,
    dependencies: Mapping[Item, Iterable[Item]],
    action: Callable[[Item, dict[Item, Result]], Result],
) -> dict[Item, Result]:
    """Run ``action`` on each item as soon as its dependencies finish. Items must be in topological order.

    Actions inherit the caller's job group. If one fails, actions that do not depend on it still complete
    before the exception is raised, which reduces the work needed on a rerun.
    """
    futures: dict[Item, Future[Result]] = {}

    def run_item(item: Item) -> Result:
        return action(
            item,
            {
                dependency: futures[dependency].result()
                for dependency in dependencies[item]
            },
        )

    with ThreadPoolExecutor(max(len(dependencies), 1)) as pool:
        for item in dependencies:
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_item), item
            )
    return {item: future.result() for item, future in futures.items()}


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``action`` concurrently on a small number of items and return the results keyed by item."""
    return run_dag(spark, dict.fromkeys(items, ()), lambda item, _: action(item))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run a small number of actions concurrently and return their results in order."""
    return list(
        map_concurrently(
            spark, range(len(actions)), lambda index: actions[index]()
        ).values()
    )


def memoize(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``action`` on the first call and caches the result."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
