"""The full run's exported files: headers, ISO dates, row counts and reload."""

from __future__ import annotations

import glob

from tracewise.plans import headline


def test_export_and_reload(spark, data_dir):
    folder, head = headline.run_headline(spark, f"{data_dir}/sf0.001", n=500, per_day=20)
    assert head.count() == 1
    manifest = {r.artifact: (r.format, r.rows) for r in headline.export_manifest(spark, folder).collect()}
    assert set(manifest) == set(headline.CSV_ARTIFACTS + headline.JSON_ARTIFACTS)
    assert all(rows == 1 for fmt, rows in manifest.values() if fmt == "json")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    first = sorted(glob.glob(f"{local}/by_day/part-*.csv"))[0]
    with open(first, encoding="utf-8") as fh:
        header, line = fh.readline().strip(), fh.readline().strip()
    assert header.startswith("date,traces,")
    day = line.split(",")[0]
    assert len(day) == 10 and day[4] == "-" and day[7] == "-"
    loaded = headline.load_results(spark, folder)
    assert loaded["by_day"].schema["date"].dataType.typeName() == "date"
    assert loaded["by_day"].count() == manifest["by_day"][1]
