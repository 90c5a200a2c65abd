"""Running independent Spark jobs of one application side by side.

Jobs submitted from different driver threads run concurrently on the cluster,
so a step made of many small independent writes (eleven reports, seven tables)
keeps executors busy instead of waiting on one job at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: Sequence[Callable[[], T]], max_parallel: int = 4) -> list[T]:
    """Run ``tasks`` (each submits its own Spark jobs) with up to ``max_parallel``
    at a time; results come back in task order and the first failure is raised."""
    if max_parallel <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
