"""Attempt times and error signatures against plain Python. All attempts are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from stageflow.operators import attempts as at

START = dt.datetime(2025, 3, 1)


def _made_up():
    rng = random.Random(2)
    attempts, times = [], []
    for job in range(6):
        for task in range(8):
            for n in rng.sample(range(12), rng.randint(1, 4)):
                name = f"attempt_{job}_{task}_{n}"
                attempts += [(f"job{job}", f"name{rng.randint(0, 3)}", name)] * rng.randint(1, 2)
                if job != 5 and rng.random() < 0.9:
                    a = START + dt.timedelta(milliseconds=rng.randint(0, 40) * 250)
                    b = a + dt.timedelta(milliseconds=rng.randint(-1, 12) * 250)
                    times.append((name, a, None if rng.random() < 0.1 else b))
    return [*attempts, ("job0", "name0", "unnumbered")], times


def test_timeline_and_delays(spark):
    attempts, times = _made_up()
    a = spark.createDataFrame(attempts, "job_id string, job_name string, attempt_id string")
    t = spark.createDataFrame(times, "attempt_id string, started_at timestamp_ntz, finished_at timestamp_ntz")
    known = {n: (s, e) for n, s, e in times if e is not None and e >= s}
    run = {n: (e - s).total_seconds() for n, (s, e) in known.items()}

    tasks: dict = {}
    for name in {x[2] for x in attempts} - {"unnumbered"}:
        task, number = name.rsplit("_", 1)
        tasks.setdefault(task, []).append((int(number), name))
    got = {r.task_id: tuple(r)[1:] for r in at.task_retry_delays(a, t).collect()}
    assert set(got) == set(tasks)
    for task, rows in tasks.items():
        rows = [n for _, n in sorted(rows)]
        runs = [run[n] for n in rows if n in run]
        waits = [(known[y][0] - known[x][1]).total_seconds() for x, y in zip(rows, rows[1:])
                 if x in known and y in known]
        assert got[task] == (len(rows), sum(runs) if runs else None, run.get(rows[-1]),
                             max(waits) if waits else None)

    timeline = {r.job_id: r for r in at.load_job_timeline(a, t).collect()}
    for job in {x[0] for x in attempts}:
        own = {x[2] for x in attempts if x[0] == job}
        spans = [known[n] for n in own if n in known]
        r = timeline[job]
        assert r.job_name == min(x[1] for x in attempts if x[0] == job)
        assert (r.n_attempts, r.n_timed, r.busy_sec) == (len(own), len(spans), sum(run.get(n, 0) for n in own))
        final = {n for rows in tasks.values() for n in [max(rows)[1]]} | {"unnumbered"}
        assert r.retried_sec == sum(run.get(n, 0) for n in own - final)
        assert r.peak_running == max([0, *(sum(s <= x < e for s, e in spans) for x, _ in spans)])
        if spans:
            assert r.elapsed_sec == (max(e for _, e in spans) - min(s for s, _ in spans)).total_seconds()
        else:
            assert (r.first_start, r.last_finish, r.elapsed_sec) == (None, None, None)
