"""The feed stream on made-up arrival files: redeliveries, late lines, rejects, customers."""

from __future__ import annotations

import datetime as dt
import os
import time

from tillroll import schemas
from tillroll.sources import layers
from tillroll.streaming import feed_stream as fs

T = dt.datetime

# Made-up deliveries in three arrival files.  m1 is delivered again in file 3; m3
# arrives 5 days after its invoice day (late); m4 has a zero price (rejected); m5 is a
# known customer; m6 has an unreadable date.
FILES = [
    [
        (1, "m1", T(2024, 5, 1, 10, 5), "1", "A", None, 2, "2024-05-01 10:00:00", 1.5, 7, "Netherlands"),
        (2, "m2", T(2024, 5, 1, 11, 0), "2", "B", None, 1, "2024-05-01 10:30:00", 4.0, 8, "France"),
    ],
    [
        (3, "m3", T(2024, 5, 6, 9, 0), "3", "C", None, 3, "2024-05-01 09:00:00", 1.0, 9, "Spain"),
        (4, "m4", T(2024, 5, 2, 9, 0), "4", "D", None, 1, "2024-05-02 08:00:00", 0.0, 7, "Netherlands"),
        (5, "m5", T(2024, 5, 2, 9, 5), "5", "E", None, 2, "2024-05-02 09:00:00", 2.0, 1, "Ireland"),
    ],
    [
        (6, "m1", T(2024, 5, 3, 12, 0), "1", "A", None, 2, "2024-05-01 10:00:00", 1.5, 7, "Netherlands"),
        (7, "m6", T(2024, 5, 3, 12, 1), "6", "F", None, 1, "NaT", 3.0, 10, "Belgium"),
    ],
]


def _land(spark, landing):
    for rows in FILES:
        spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.01)


def test_stream_outputs(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing)
    existing = spark.createDataFrame([(1, "Ireland")], schemas.DIM_CUSTOMER)
    job = fs.FeedStreamJob(spark, fs.FeedStreamPaths(str(tmp_path / "out"), landing), existing)
    fs.run_to_end(job, fs.read_feed_stream(spark, landing))

    messages = {r.msg_id: (r.delivery_id, r.received_at) for r in job.read("messages").collect()}
    assert messages == {
        "m1": (1, T(2024, 5, 1, 10, 5)),
        "m2": (2, T(2024, 5, 1, 11, 0)),
        "m3": (3, T(2024, 5, 6, 9, 0)),
        "m4": (4, T(2024, 5, 2, 9, 0)),
        "m5": (5, T(2024, 5, 2, 9, 5)),
        "m6": (7, T(2024, 5, 3, 12, 1)),
    }
    assert [tuple(r) for r in job.read("rejected").collect()] == [("m4", "4", 1, 0.0, "price not positive")]
    assert [tuple(r) for r in job.read("late").collect()] == [("m3", dt.date(2024, 5, 1), T(2024, 5, 6, 9, 0), 3.0)]
    gold = {r.invoice_date: tuple(r)[1:] for r in job.read("gold").collect()}
    assert gold == {dt.date(2024, 5, 1): (7.0, 3, 2.75, 2), dt.date(2024, 5, 2): (4.0, 2, 2.0, 1)}
    customers = {r.customer_id: r.country for r in job.read("new_customers").collect()}
    assert customers == {7: "Netherlands", 8: "France", 9: "Spain", 10: "Belgium"}
    assert layers.exists(spark, job.paths.checkpoint)


def test_state_holds_no_line_text(spark):
    kept = fs.first_arrivals(spark.createDataFrame([], schemas.FEED))
    assert kept.columns == ["msg_id", "first", "_first_batch", "_last_batch"]
    assert kept.schema["first"].dataType.fieldNames() == ["received_at", "delivery_id"]


def test_state_is_kept_on_disk(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing)
    job = fs.FeedStreamJob(spark, fs.FeedStreamPaths(str(tmp_path / "out"), landing))
    (query,) = job.start(fs.read_feed_stream(spark, landing))
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == 6
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert all(spark.conf.get(k, None) is None for k in fs.STATE_STORE)


def test_restart_lands_nothing_twice(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing)
    job = fs.FeedStreamJob(spark, fs.FeedStreamPaths(str(tmp_path / "out"), landing))
    fs.run_to_end(job, fs.read_feed_stream(spark, landing))
    first = sorted(tuple(r) for r in job.read("messages").collect())
    # A restart over the same files finds nothing new in the checkpoint.
    fs.run_to_end(job, fs.read_feed_stream(spark, landing))
    assert sorted(tuple(r) for r in job.read("messages").collect()) == first


# Made-up deliveries for the day-bounded recompute.  The second file brings an on-time
# line for 30 April (the previous month) and a line for 2 May; 1 May lies inside its
# time range but receives nothing.
EARLY = [
    (1, "a1", T(2024, 4, 29, 10, 5), "11", "A", None, 2, "2024-04-29 10:00:00", 1.5, 7, "Netherlands"),
    (2, "a2", T(2024, 4, 30, 10, 5), "12", "B", None, 1, "2024-04-30 10:00:00", 4.0, 8, "France"),
    (3, "a3", T(2024, 5, 1, 10, 5), "13", "C", None, 3, "2024-05-01 10:00:00", 2.0, 9, "Spain"),
]
LATER = [
    (4, "a4", T(2024, 5, 2, 8, 0), "14", "D", None, 2, "2024-04-30 18:00:00", 3.0, 9, "Spain"),
    (5, "a5", T(2024, 5, 2, 9, 5), "15", "E", None, 1, "2024-05-02 09:00:00", 5.0, 7, "Netherlands"),
]


def test_later_batch_rewrites_only_the_days_it_touches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    job = fs.FeedStreamJob(spark, fs.FeedStreamPaths(str(tmp_path / "out"), landing))
    spark.createDataFrame(EARLY, schemas.FEED).coalesce(1).write.mode("append").parquet(landing)
    fs.run_to_end(job, fs.read_feed_stream(spark, landing))
    gold_dir = tmp_path / "out" / "gold"

    def files(day):
        return sorted(os.listdir(gold_dir / f"invoice_date={day}"))

    before = {d: files(d) for d in ("2024-04-29", "2024-04-30", "2024-05-01")}
    time.sleep(0.01)
    spark.createDataFrame(LATER, schemas.FEED).coalesce(1).write.mode("append").parquet(landing)
    fs.run_to_end(job, fs.read_feed_stream(spark, landing))

    assert files("2024-04-29") == before["2024-04-29"]
    assert files("2024-05-01") == before["2024-05-01"]
    assert files("2024-04-30") != before["2024-04-30"]
    gold = {r.invoice_date: tuple(r)[1:] for r in job.read("gold").collect()}
    assert gold == {
        dt.date(2024, 4, 29): (3.0, 2, 1.5, 1),
        dt.date(2024, 4, 30): (10.0, 3, 3.5, 2),
        dt.date(2024, 5, 1): (6.0, 3, 2.0, 1),
        dt.date(2024, 5, 2): (5.0, 1, 5.0, 1),
    }


def test_a_batch_lists_only_its_own_folders(spark, tmp_path, monkeypatch):
    landing = str(tmp_path / "landing")
    _land(spark, landing)
    # A line of another month, so that its folder is there to be left alone.
    june = (8, "m8", T(2024, 6, 3, 12, 0), "8", "A", None, 1, "2024-06-03 10:00:00", 1.0, 7, "Netherlands")
    spark.createDataFrame([june], schemas.FEED).coalesce(1).write.mode("append").parquet(landing)
    listed, written = [], fs.FeedStreamJob.written

    def noted(job, name, schema, *folders):
        df = written(job, name, schema, *folders)
        listed.append((name, {part for file in df.inputFiles() for part in file.split("/") if "=" in part}))
        return df

    monkeypatch.setattr(fs.FeedStreamJob, "written", noted)
    job = fs.FeedStreamJob(spark, fs.FeedStreamPaths(str(tmp_path / "out"), landing))
    fs.run_to_end(job, fs.read_feed_stream(spark, landing))
    assert [parts for name, parts in listed if name == "messages"] == [{f"epoch={k}"} for k in range(4)]
    assert [parts for name, parts in listed if name == "arrivals"] == [{f"epoch={k}"} for k in range(4)]
    last = [parts for name, parts in listed if name == "lines"][-1]
    assert last == {"month=2024-06-01", "epoch=3"}
    assert job.read("gold").count() == 3


def test_a_batch_works_out_its_customers_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    rows = [(7, (T(2024, 5, 1), "Spain"), T(2024, 5, 1), T(2024, 5, 1)), (8, (T(2024, 5, 1), "France"), T(2024, 5, 1), T(2024, 5, 1))]
    schema = "customer_id bigint, first struct<received_at timestamp_ntz, country string>, _first_batch timestamp, _last_batch timestamp"
    arrivals = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted), schema)
    existing = spark.createDataFrame([(7, "Spain")], schemas.DIM_CUSTOMER)
    job = fs.FeedStreamJob(spark, fs.FeedStreamPaths(str(tmp_path / "out"), str(tmp_path / "landing")), existing)
    job.process_customers(arrivals, 0)
    assert [tuple(r) for r in job.read("new_customers").collect()] == [(8, "France")]
    assert seen.value == len(rows)


def test_odd_deliveries_and_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    noon = T(2024, 5, 1, 12, 0)
    # Made-up deliveries: one stored twice, two without a message id (one message, so the first counts), then a
    # batch that only repeats a message and one without a valid line.
    files = [
        [(1, "m1", noon, "1", "A", None, 2, "2024-05-01 10:00:00", 1.5, 7, "Spain")] * 2
        + [(k, None, noon, str(k), "B", None, 1, "2024-05-01 11:00:00", 4.0, None, None) for k in (2, 3)],
        [(4, "m1", T(2024, 5, 1, 13, 0), "1", "A", None, 2, "2024-05-01 10:00:00", 1.5, 7, "Spain")],
        [(5, "m5", None, None, None, None, None, None, None, None, None)],
    ]
    for rows in files:
        spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.01)
    job = fs.FeedStreamJob(spark, fs.FeedStreamPaths(str(tmp_path / "out"), landing))
    fs.run_to_end(job, fs.read_feed_stream(spark, landing))
    messages = {(r.msg_id, r.delivery_id, r.received_at, r.invoice) for r in job.read("messages").collect()}
    assert messages == {("m1", 1, noon, "1"), (None, 2, noon, "2"), ("m5", 5, None, None)}
    assert job.read("messages").count() == 3
    assert [tuple(r) for r in job.read("gold").collect()] == [(dt.date(2024, 5, 1), 7.0, 3, 2.75, 1)]


def test_a_batch_reads_each_of_its_tables_once(spark, tmp_path, monkeypatch):
    landing = str(tmp_path / "landing")
    spark.createDataFrame(FILES[0], schemas.FEED).coalesce(1).write.parquet(landing)
    read, lines, written = [], [], fs.FeedStreamJob.written
    delivered = fs.FeedStreamJob._delivered_lines
    monkeypatch.setattr(fs.FeedStreamJob, "written", lambda job, name, *a: read.append(name) or written(job, name, *a))
    monkeypatch.setattr(fs.FeedStreamJob, "_delivered_lines", lambda *a: lines.append(delivered(*a)) or lines[-1])
    job = fs.FeedStreamJob(spark, fs.FeedStreamPaths(str(tmp_path / "out"), landing))
    fs.run_to_end(job, fs.read_feed_stream(spark, landing))
    assert read == ["arrivals", "messages", "lines"]
    # The lines of the batch are shuffled once.
    assert lines[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
