"""Hourly rows after late files arrive, against a summary of the whole archive.  The records are made up for the tests."""

import os

import pytest

from anemo.operators import summary
from anemo.plans import corrections
from anemo.sources import archive
from test_archive import record


def put(root, path, *records):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w") as out:
        out.write("\n".join(records))


def rec(n, at, temp=10.0, device="ws-0", rain=100.0):
    return record(n, at, at, temp, 80, 1013.0, 18.4, 1.1, rain, device=device)


def same_as_whole(spark, root, store):
    held = corrections.corrected_hours(spark, store).drop("revisions")
    whole = summary.hourly_summary(archive.read_archive(spark, root, line_numbers=False))
    return held.count() == whole.count() > 0 and held.exceptAll(whole).count() == 0


def test_late_files_correct_the_hours_they_touch(spark, tmp_dir, monkeypatch):
    root, store = f"{tmp_dir}/my archive+1", f"{tmp_dir}/store"
    put(root, "2018/07/12/01/0 a.json", rec(1, "01:10:00"), rec(2, "01:20:00", 12.0, rain=101.0), "", "{cut off")
    put(root, "2018/07/12/02/0_b.json", rec(3, "02:10:00"), rec(4, "02:11:00", device="ws-1"))
    put(root, "2018/07/12/02/1_blank.json", "\n")
    assert corrections.correct_hours(spark, root, store) == 3 and same_as_whole(spark, root, store)

    read = []
    monkeypatch.setattr(corrections, "parts_of_hours", lambda parts, hours, f=corrections.parts_of_hours: read.append(f(parts, hours)) or read[-1])
    put(root, "2018/07/12/03/0_c.json", rec(5, "01:50:00", 30.0, rain=104.0), rec(5, "01:50:00", 30.0, rain=104.0))
    assert corrections.correct_hours(spark, root, store, "2018/07/12/03") == 1 and same_as_whole(spark, root, store)
    # Hour folders of the parts that the run read: only the late record's own.
    files = {r[0] for r in read[0].select("_metadata.file_path").distinct().collect()}
    assert files and all("hour=2018071202/" in f for f in files)
    assert {(r.deviceID, r.enq_utctime.hour): r.revisions for r in corrections.corrected_hours(spark, store).collect()} == {("ws-0", 2): 2, ("ws-0", 3): 1, ("ws-1", 3): 1}

    runs = os.listdir(f"{store}/hours")
    assert corrections.correct_hours(spark, root, store) == 0 and os.listdir(f"{store}/hours") == runs


def test_a_broken_off_run_is_finished_by_the_next(spark, tmp_dir, monkeypatch):
    root, store = f"{tmp_dir}/archive", f"{tmp_dir}/store"
    put(root, "2018/07/12/01/0_a.json", rec(1, "01:10:00"))

    def fail(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(corrections, "merge_hours", fail)
        with pytest.raises(RuntimeError):
            corrections.correct_hours(spark, root, store)
    assert corrections.corrected_hours(spark, store).count() == 0
    assert corrections.correct_hours(spark, root, store) == 0 and same_as_whole(spark, root, store)
    assert corrections.correct_hours(spark, root, f"{tmp_dir}/other", "2017") == 0
