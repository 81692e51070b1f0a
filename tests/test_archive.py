"""Archive parsing and hourly summaries on one hand-worked hour."""

import json
import os
from datetime import datetime, timezone

import pytest

from anemo.operators import quality, summary
from anemo.plans import jobs
from anemo.schemas import ARCHIVE_LINE
from anemo.sources import archive

FOLDER = "rawdata/2018/07/12/01"
# Device ws-0, folder hour 01: (marker, local read time, enqueue time, temp, hum, pres, gust, wind, rain).
HOUR = [
    (98, "10:59:58", "01:00:01", 10.2, 80, 1013.0, 18.4, 1.1, 100.2),
    (99, "11:00:46", "01:00:47", 10.0, 82, 1012.8, 22.0, 3.6, 100.5),
    (100, "11:01:34", "01:01:35", 10.5, 81, 1013.1, 14.8, 2.5, 101.1),
]


def record(marker, local, enq, temp, hum, pres, gust, wind, rain, device="ws-0", spelling="MessageID",
           day="12"):
    rec = {"deviceId": device, "rec_time": f"2018-07-{day}T{local}.000000", "hum_out": hum, "temp_out": temp,
           "hum_in": 45, "temp_in": 19.5, "abs_pres": pres, "wind_gust": gust, "wind_avg": wind, "wind_dir": 8,
           "wind_pos": "N", "rain_total": rain, "EventEnqueuedUtcTime": f"2018-07-12T{enq}.000000Z",
           "IoTHub": {spelling: f"message_{marker}", "ConnectionDeviceId": device}}
    return json.dumps(rec, separators=(",", ":"))


def lines(spark, recs, path=f"{FOLDER}/0_a.json"):
    return spark.createDataFrame([(path, i + 1, r) for i, r in enumerate(recs)], ARCHIVE_LINE)


def hourly(spark, recs, join=False):
    recs_df = archive.parse_records(lines(spark, recs))
    out = summary.marker_join(recs_df) if join else summary.hourly_summary(recs_df)
    return sorted((tuple(r) for r in out.collect()), key=str)


EXPECTED = ("ws-0", datetime(2018, 7, 12, 12), datetime(2018, 7, 12, 2), 0.9, 10.0, 10.5, 22.0, 2.4, 80, 82,
            1012.8, 1013.1)


def plain(row):
    return tuple(float(v) if v.__class__.__name__ == "Decimal" else v for v in row)


def test_one_hour_both_ways(spark):
    recs = [record(*h) for h in HOUR]
    assert [plain(r) for r in hourly(spark, recs)] == [EXPECTED]
    assert [plain(r) for r in hourly(spark, recs, join=True)] == [EXPECTED]


def test_text_order_of_markers_moves_the_local_label(spark):
    recs = [record(m, *h[1:]) for m, h in zip([99, 100, 101], HOUR)]
    assert hourly(spark, recs)[0][1] == datetime(2018, 7, 12, 12)
    assert hourly(spark, recs, join=True)[0][1] == datetime(2018, 7, 12, 11)


def test_second_device_vanishes_from_marker_join(spark):
    recs = [record(*h) for h in HOUR] + [record(5, "11:30:00", "01:30:00", 9.0, 70, 1010.0, 5.0, 1.0, 3.0,
                                                device="ws-1")]
    assert len(hourly(spark, recs)) == 2
    assert [r[0] for r in hourly(spark, recs, join=True)] == ["ws-0"]


def test_restarted_counter_repeats_rows_in_marker_join(spark):
    recs = [record(m, *h[1:]) for m, h in zip([1, 0, 1], HOUR)]
    assert len(hourly(spark, recs)) == 1
    assert sorted(r[1].hour for r in hourly(spark, recs, join=True)) == [11, 12]


def test_counter_reset_and_half_up_mean(spark):
    reset = [record(*h) for h in HOUR[:2]] + [record(*HOUR[2][:-1], 0.0)]
    assert float(hourly(spark, reset)[0][3]) == 100.5
    assert float(hourly(spark, [record(*h) for h in HOUR[:2]])[0][7]) == 2.4


def test_record_details(spark):
    recs = [
        record(*HOUR[0], spelling="MessageId"),
        record(*HOUR[1]).replace("01:00:47.000000Z", "01:00:47.8250667Z"),
        "",
        "   ",
        record(*HOUR[2])[:40],
        '{"heartbeat": true}',
        '{"deviceId":"ws-0","rec_time":"not a time","hum_out":null,"IoTHub":{"MessageID":"m7","ConnectionDeviceId":"ws-0"}}',
    ]
    df = lines(spark, recs)
    got = sorted((tuple(r) for r in archive.parse_records(df).select(
        "line_no", "message_id", "seq", "rec_time", "enqueued_at", "hum_out").collect()))
    assert [g[:3] for g in got] == [(1, "message_98", 98), (2, "message_99", 99), (7, "m7", None)]
    assert got[1][4].microsecond == 825066
    assert got[2][3] is None and got[2][5] is None
    bad = sorted((r.line_no, r.reason) for r in archive.bad_lines(df).collect())
    assert bad == [(3, "blank"), (4, "blank"), (5, "malformed"), (6, "not_reading")]


@pytest.mark.parametrize(
    "now,folder",
    [(datetime(2018, 7, 12, 2, 5), "2018/07/12/01"), (datetime(2018, 7, 12, 0, 5), "2018/07/11/23"),
     (datetime(2018, 8, 1, 0, 5), "2018/07/31/23"), (datetime(2019, 1, 1, 0, 5), "2018/12/31/23")],
)
def test_previous_hour_rolls_back_together(now, folder):
    h = archive.previous_hour(now.replace(tzinfo=timezone.utc))
    assert h.strftime("%Y/%m/%d/%H") == folder
    assert archive.hour_glob("/r", h).startswith("/r/{" + folder[:4] + ",year=" + folder[:4] + "}")


def write_files(root, files):
    for rel, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as fh:
            fh.write(content)


def test_read_hour_lists_only_that_folder(spark, tmp_dir):
    recs = [record(*h) for h in HOUR]
    write_files(tmp_dir, {
        "rawdata/2018/07/12/01/0_a.json": recs[0] + "\n" + recs[1] + "\n",
        "rawdata/2018/07/12/01/1_b.json": recs[2] + "\n\n",
        "rawdata/2018/07/12/02/0_c.json": recs[0] + "\n",
        "rawdata/year=2018/month=07/day=12/hour=03/0_d.json": recs[1] + "\n",
    })
    hour = datetime(2018, 7, 12, 1, tzinfo=timezone.utc)
    df = archive.read_hour(spark, f"{tmp_dir}/rawdata", hour)
    assert df.count() == 3
    assert all("/2018/07/12/01/" in f for f in df.inputFiles())
    assert archive.read_hour(spark, f"{tmp_dir}/rawdata", hour.replace(hour=3)).count() == 1
    assert archive.read_hour(spark, f"{tmp_dir}/rawdata", hour.replace(hour=9)).count() == 0
    everything = archive.read_archive(spark, tmp_dir)
    keys = sorted((r.source_file, r.line_no) for r in everything.collect())
    assert keys == [("rawdata/2018/07/12/01/0_a.json", 1), ("rawdata/2018/07/12/01/0_a.json", 2),
                    ("rawdata/2018/07/12/01/1_b.json", 1), ("rawdata/2018/07/12/02/0_c.json", 1),
                    ("rawdata/year=2018/month=07/day=12/hour=03/0_d.json", 1)]
    lines_back = archive.read_archive_lines(spark, tmp_dir)
    assert sorted((r.path, r.line_no) for r in lines_back.where("line = ''").collect()) == [
        ("rawdata/2018/07/12/01/1_b.json", 2)]


def test_line_numbers_across_file_blocks(spark, tmp_dir):
    recs = [record(i, "10:00:00", "01:00:00", 10.0, 80, 1013.0, 1.0, 1.0, 1.0) for i in range(3000)]
    write_files(tmp_dir, {"rawdata/2018/07/12/01/0_big.json": "\n".join(recs) + "\n"})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = archive.read_archive(spark, tmp_dir)
        got = sorted((r.line_no, r.seq) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, i) for i in range(3000)]


def test_marker_join_per_file_scope(spark):
    recs = [record(*h) for h in HOUR]
    split = spark.createDataFrame(
        [(f"{FOLDER}/0_a.json", 1, recs[0]), (f"{FOLDER}/1_b.json", 1, recs[1]), (f"{FOLDER}/1_b.json", 2, recs[2])],
        ARCHIVE_LINE)
    parsed = archive.parse_records(split)
    per_folder = [plain(tuple(r)) for r in summary.marker_join(parsed, "folder").collect()]
    assert per_folder == [EXPECTED]
    per_file = sorted(plain(tuple(r)) for r in summary.marker_join(parsed, "file").collect())
    # File 0_a holds marker 98 alone; in file 1_b text order makes 99 the
    # greatest marker of the device, its local hour and its enqueue hour.
    assert per_file == [
        ("ws-0", datetime(2018, 7, 12, 11), datetime(2018, 7, 12, 2), 0.0, 10.2, 10.2, 18.4, 1.1, 80, 80,
         1013.0, 1013.0),
        ("ws-0", datetime(2018, 7, 12, 12), datetime(2018, 7, 12, 2), 0.6, 10.0, 10.5, 22.0, 3.1, 81, 82,
         1012.8, 1013.1),
    ]


def archive_folder(spark, tmp_dir):
    """Two files in one hour folder, the second with a repeated record and a cut-off line."""
    folder = os.path.join(tmp_dir, FOLDER)
    os.makedirs(folder)
    recs = [record(*r) for r in HOUR]
    for name, texts in {"0_a.json": recs, "1_b.json": [recs[0], '{"deviceId": "ws-0","rec_ti']}.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join(texts) + "\n")
    return os.path.join(tmp_dir, "rawdata")


def test_hourly_job_appends_what_it_returns(spark, tmp_dir):
    root, serving = archive_folder(spark, tmp_dir), os.path.join(tmp_dir, "serving")
    now = datetime(2018, 7, 12, 2, 10, tzinfo=timezone.utc)
    rows = jobs.hourly_summary_job(spark, root, now, serving).collect()
    assert len(rows) == 1 and spark.read.parquet(serving).collect() == rows
    jobs.hourly_summary_job(spark, root, now, serving)
    assert spark.read.parquet(serving).collect() == rows * 2


def test_hour_is_read_in_one_scan_and_one_shuffle(spark, tmp_dir):
    root = archive_folder(spark, tmp_dir)
    hour = summary.hourly_summary(archive.read_hour(spark, root, datetime(2018, 7, 12, 1, tzinfo=timezone.utc)))
    plan = hour._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1 and "Join" not in plan


def test_backfill_of_single_files_gives_partial_rows(spark, tmp_dir):
    appended = []
    jobs.backfill_files_job(spark, archive_folder(spark, tmp_dir), lambda rows: appended.extend(rows.collect()))
    assert sorted(r.temp_max for r in appended) == [10.2, 10.5]


def test_compaction_merges_formats_and_files(spark, tmp_dir):
    new, old = record(*HOUR[0], spelling="MessageId"), record(*HOUR[0])
    late = lines(spark, [old, "{"], path="rawdata/2018/07/12/04/0_c.json")
    texts = lines(spark, [new, record(*HOUR[1])]).unionByName(late)
    runs = [[os.path.join(tmp_dir, f"{kind}{n}") for kind in ("table", "bad")] for n in range(2)]
    first, second = (sorted(jobs.compact_archive(spark, texts, *paths).collect()) for paths in runs)
    assert first == second
    assert [(r.hour_start, r.seq, r.copies) for r in first] == [
        (datetime(2018, 7, 12, 1), 98, 2), (datetime(2018, 7, 12, 1), 99, 1)]
    bad = spark.read.parquet(runs[0][1]).collect()
    assert [(r.path, r.line_no, r.reason) for r in bad] == [("rawdata/2018/07/12/04/0_c.json", 2, "malformed")]


def test_files_keep_their_names_and_texts_stay_in_place(spark, tmp_dir):
    folder = f"{tmp_dir}/my root/2018/07/12/01"
    os.makedirs(folder)
    for name in ("m 1+é%20.json", "b.json"):
        with open(f"{folder}/{name}", "w") as out:
            out.write("\n".join(["", record(*HOUR[0]), record(*HOUR[1])]))
    read = archive.read_archive(spark, f"{tmp_dir}/my root")
    assert sorted((r.source_file, r.line_no) for r in read.collect()) == [(f"2018/07/12/01/{n}", k) for n in ("b.json", "m 1+é%20.json") for k in (2, 3)]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_devices_without_enqueue_times_miss_every_hour(spark):
    undated = json.dumps({"rec_time": "2018-07-12T01:00:00", "IoTHub": {"ConnectionDeviceId": "ws-9"}})
    late = record(7, "03:10:00", "03:10:00", 1.0, 80, 1013.0, 1.0, 1.0, 1.0)
    missing = quality.missing_hours(archive.parse_records(lines(spark, [undated, record(*HOUR[0]), late]))).collect()
    assert sorted((r.device_id, r.hour_start.hour) for r in missing) == [("ws-0", 2), ("ws-9", 1), ("ws-9", 2), ("ws-9", 3)]
