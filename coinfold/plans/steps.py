"""Runs of several steps that go on where a stopped one ended."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from coinfold.sinks.store import TableStore

Step = tuple[str, Callable[[], object]]


def run_steps(store: TableStore, job: str, steps: Sequence[Step]) -> int:
    """Run the named ``steps`` in order and return the number of this run of ``job``.

    Each finished step leaves a mark in the store. If the last run did not
    finish all of them, this call continues it and passes over the finished
    steps; else it starts a new run. A step must read what earlier ones left
    in the store, not in memory, and give the same tables when repeated, as
    it may have been stopped just before its mark.
    """
    number = max(map(int, store.folders(f"{store.root}/_runs/{job}")), default=1)
    if steps and store.is_marked(f"_runs/{job}/{number}/{steps[-1][0]}"):
        number += 1
    for name, step in steps:
        mark = f"_runs/{job}/{number}/{name}"
        if not store.is_marked(mark):
            step()
            store.mark(mark)
    return number
