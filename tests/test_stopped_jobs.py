"""Archiving and the nightly run, stopped after every step and started again."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import DAY0, raw_rows
from tracewise.operators.ingest import conform_traces
from tracewise.plans import nightly
from tracewise.sources import archive as archiving
from tracewise.sources import trace_table as T
from tracewise.sources.journal import Journal

DAY = dt.timedelta(days=1)


class Stopped(Exception):
    """Raised by the tests in place of a lost driver."""


def rows_on(spark, places, **more):
    rows = [{"trace_id": i, "ts": DAY0 + d * DAY, "ingested_at": DAY0 + (d + late) * DAY, **more} for i, d, late in places]
    return conform_traces(raw_rows(spark, rows), "2025-03-01", keep_version=True)


def contents(df):
    return sorted(map(str, df.collect()))


def stop_at(monkeypatch, module, name, call):
    """Make the given call of a function raise instead of doing its work."""
    real, calls = getattr(module, name), []

    def run(*args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, run)


@pytest.mark.parametrize("stop", [None, ("merge_into", 1), ("_clear_archived", 1), ("overwrite_days", 1), ("_drop_returned", 1)])
def test_archive_old_days(spark, tmp_path, monkeypatch, stop):
    hot, cold = f"{tmp_path}/hot", f"{tmp_path}/cold"
    T.write_trace_table(rows_on(spark, [(1, 0, 0), (2, 1, 0), (3, 5, 0), (4, 7, 0), (5, 8, 0)]), hot)
    before = contents(T.read_trace_table(spark, hot))
    if stop:
        with monkeypatch.context() as patch:
            stop_at(patch, archiving, *stop)
            with pytest.raises(Stopped):
                archiving.archive_old_days(spark, hot, cold, 3)
        assert contents(archiving.read_tiers(spark, hot, cold)) == before
    day = lambda n: (DAY0 + n * DAY).date()
    expected = [(day(0), "cold", 1), (day(1), "cold", 1), (day(5), "cold", 1), (day(7), "hot", 1), (day(8), "hot", 1)]
    for _ in range(2):
        assert [tuple(r) for r in archiving.archive_old_days(spark, hot, cold, 3).collect()] == expected
        assert contents(archiving.read_tiers(spark, hot, cold)) == before
        assert {r.trace_id for r in T.read_trace_table(spark, hot).collect()} == {4, 5}

    late = rows_on(spark, [(1, 0, 6), (6, 0, 6), (2, 8, 1)], latency_ms=9.0)  # a correction, a new trace, and one that moved to a hot day
    T.merge_into(spark, hot, late)
    expected = [(day(0), "cold", 2), (day(5), "cold", 1), (day(7), "hot", 1), (day(8), "hot", 2)]
    assert [tuple(r) for r in archiving.archive_old_days(spark, hot, cold, 3).collect()] == expected
    both = {r.trace_id: r.latency_ms for r in archiving.read_tiers(spark, hot, cold).collect()}
    assert both == {1: 9.0, 2: 9.0, 6: 9.0, 3: 100.0, 4: 100.0, 5: 100.0}


def test_nightly_refresh_goes_on_after_every_stop(spark, data_dir, tmp_path, monkeypatch):
    root = f"{data_dir}/sf0.001"
    expected = nightly.nightly_refresh_job(spark, root, f"{tmp_path}/straight")
    table = contents(T.read_trace_table(spark, f"{tmp_path}/straight/traces"))
    rows = contents(expected)
    assert rows and len(rows) == len({r["date"] for r in expected.collect()})
    folder, real = f"{tmp_path}/stopped", Journal._finish
    nightly.store_state(spark, root, folder)

    def finish_and_stop(self, mark):  # the step's work is done but not in the journal yet
        if mark not in seen:
            seen.append(mark)
            raise Stopped
        real(self, mark)

    seen = []
    monkeypatch.setattr(Journal, "_finish", finish_and_stop)
    monkeypatch.setattr(nightly, "fit_detector", None)
    monkeypatch.setattr(nightly.D, "fit_frozen_text_model", None)
    stops = 0
    while True:
        try:
            got = nightly.refresh(spark, root, folder, "first-night")
            break
        except Stopped:
            stops += 1
    assert stops == 4 and contents(T.read_trace_table(spark, f"{folder}/traces")) == table
    assert [r.rsplit("psi", 1)[0] for r in contents(got)] == [r.rsplit("psi", 1)[0] for r in rows]
    assert contents(nightly.refresh(spark, root, folder, "first-night")) == contents(got)
    assert {r["date"] for r in got.collect()} <= {r["date"] for r in T.read_trace_table(spark, f"{folder}/traces").select("date").distinct().collect()}
