from __future__ import annotations

import time

import pytest

from larder.session import new_work_dir, run_concurrently


def test_concurrent_jobs_return_each_result_under_its_name(spark):
    actions = {f"range{n}": (lambda n=n: spark.range(n * 1000).count()) for n in range(1, 7)}
    assert run_concurrently(actions, max_workers=3) == {f"range{n}": n * 1000
                                                       for n in range(1, 7)}


def test_concurrent_jobs_raise_the_first_failure(spark):
    def broken():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError, match="made-up failure"):
        run_concurrently({"ok": lambda: spark.range(10).count(), "broken": broken})


def test_actions_queued_behind_a_failure_do_not_start(spark):
    started = []

    def broken():
        raise ValueError("made-up failure for the test")

    def later(n):
        started.append(n)
        time.sleep(0.2)
        return n

    actions = {"broken": broken, **{f"later{n}": (lambda n=n: later(n)) for n in range(50)}}
    with pytest.raises(ValueError):
        run_concurrently(actions, max_workers=1)
    # The single worker may pick up the next action before the cancellation; no more.
    assert len(started) <= 2


def test_concurrent_writes_land_in_their_own_folders(spark):
    root = new_work_dir(spark, "concurrent-writes")
    paths = {n: f"{root}/part{n}" for n in range(4)}
    run_concurrently({n: (lambda n=n: spark.range(n + 1).write.parquet(paths[n]))
                      for n in paths})
    assert [spark.read.parquet(paths[n]).count() for n in range(4)] == [1, 2, 3, 4]


def test_no_actions_give_no_results():
    assert run_concurrently({}) == {}
