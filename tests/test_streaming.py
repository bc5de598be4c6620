"""Structured Streaming jobs replayed from files, against the batch plans of the same jobs."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickstream.plans import jobs
from tickstream.plans.intake import decoded_lines, decoded_records
from tickstream.plans.snapshots import parse_lines, read_snapshot_store
from tickstream.sources.streams import kafka_options, read_landing, read_record_files
from tickstream.streaming.jobs import (
    late_records,
    read_landed_ticks,
    result_files,
    start_event_results,
    start_landing,
    start_program,
    top_picks,
)

NOW = {"availableNow": True}

DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)
RECORD_TYPE = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def message(symbol, minute, close, second=0):
    t = (DAY + timedelta(minutes=minute, seconds=second)).strftime("%Y-%m-%d %H:%M:%S")
    return json.dumps(
        {"symbol": symbol, "count": 1, "timestamp": t,
         "priceData": {"total": 0.0, "open": close, "high": close, "low": close, "close": close, "volume": -close}}
    )


# Batches of (symbol, event minute, close), each arriving in its own 5-minute interval.
# The out-of-order bar of the third batch is still on time. The fourth batch comes right after
# the one that moved the watermark past minute 10, so its bar of minute 3 is too late for both
# its windows. The last batch only moves the watermark on.
BATCHES = [
    (2, [("A", 1, 10.0), ("B", 2, 50.0)]),
    (7, [("A", 6, 20.0)]),
    (12, [("A", 4, 30.0), ("A", 21, 40.0)]),
    (22, [("A", 22, 60.0), ("A", 3, 999.0)]),
    (27, [("B", 23, 70.0)]),
    (62, [("Z", 60, 0.0)]),
]


def write_batches(folder, batches, extra=None):
    """One Parquet file of broker records per batch, modification times in batch order."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for i, (arrive, bars) in enumerate(batches):
        rows = []
        for symbol, minute, close in bars:
            rows.append(
                {
                    "key": symbol.encode(),
                    "value": message(symbol, minute, close).encode(),
                    "topic": "px.bars.live",
                    "partition": 0,
                    "offset": offset,
                    "timestamp": DAY + timedelta(minutes=arrive),
                    "timestampType": 1,
                }
            )
            offset += 1
        for v in (extra or {}).get(i, []):
            rows.append({"key": None, "value": v, "topic": "px.bars.live", "partition": 0, "offset": offset,
                         "timestamp": DAY + timedelta(minutes=arrive), "timestampType": 1})
            offset += 1
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=RECORD_TYPE), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def lines_by_window(spark, path):
    back = parse_lines(read_snapshot_store(spark, path)).collect()
    return {(int(r.folder), r.symbol): r.value for r in back}


def millis(minute):
    return int((DAY + timedelta(minutes=minute)).timestamp() * 1000)


def test_kafka_options():
    opts = kafka_options(["b1:9092", "b2:9092"], ["px.bars.live", "px.bars.replay"])
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "px.bars.live,px.bars.replay",
        "startingOffsets": "latest",
    }


def test_event_time_windows_close_once_without_late_records(spark, tmp_path):
    """Results and live top picks over a feed with copies, stopped and started again half-way."""
    src, ticks, out, picks = (str(tmp_path / n) for n in ("src", "ticks", "out", "picks"))
    closed = []

    def sma(result, batch_id):
        closed.extend(result.collect())
        result_files("sma", out)(result, batch_id)

    def run():
        start_landing(read_record_files(spark, src, files_per_batch=1), ticks, str(tmp_path / "q"), str(tmp_path / "c0")).awaitTermination()
        feed = read_landed_ticks(spark, ticks, files_per_batch=1)
        start_event_results("sma", feed, sma, str(tmp_path / "c1"), trigger=NOW).awaitTermination()
        start_event_results("volume", feed, top_picks("volume", picks), str(tmp_path / "c2"), trigger=NOW).awaitTermination()

    write_batches(src, BATCHES[:4])
    # The first two records come again in a file of their own.
    first = pq.read_table(f"{src}/batch-000.parquet")
    pq.write_table(pa.concat_tables([first, first]), f"{src}/batch-000b.parquet")
    os.utime(f"{src}/batch-000b.parquet", (1_700_000_005, 1_700_000_005))
    run()
    before = len(closed)
    assert before
    write_batches(src, BATCHES)
    run()
    expected = {
        (5, "A"): 20.0, (5, "B"): 50.0, (10, "A"): 20.0, (10, "B"): 50.0, (15, "A"): 20.0,
        (25, "A"): 50.0, (25, "B"): 70.0, (30, "A"): 50.0, (30, "B"): 70.0,
    }
    expected = {(millis(m), symbol): v for (m, symbol), v in expected.items()}
    assert {(int(r.window_end.timestamp() * 1000), r.symbol): r.sma_close for r in closed} == expected
    assert len(closed) == len(expected)
    assert lines_by_window(spark, out) == expected

    got = spark.read.parquet(picks).orderBy("window_end").collect()
    assert [(int(r.window_end.timestamp() * 1000), r.symbol, r.total_volume) for r in got] == [
        (millis(5), "B", 50.0), (millis(10), "A", 20.0), (millis(25), "A", 100.0),
    ]

    table = spark.read.parquet(ticks)
    assert table.count() == sum(len(bars) for _, bars in BATCHES)
    results = spark.createDataFrame(closed)
    assert sorted((r.window_end.minute, r.symbol, r.late) for r in late_records(table, results).collect()) == [(5, "A", 1), (10, "A", 1)]


def test_arrival_time_program_matches_batch_plan(spark, tmp_path):
    src = str(tmp_path / "src")
    # Made-up malformed records for the quarantine.
    bad = {1: [b"{", None], 3: [b'{"symbol":"A","priceData":"x"}']}
    write_batches(src, BATCHES, extra=bad)
    out, qpath, ck = str(tmp_path / "out"), str(tmp_path / "quarantine"), str(tmp_path / "ck")
    prog = start_program("profit", read_record_files(spark, src, files_per_batch=1), out, qpath, ck,
                         trigger={"availableNow": True})
    assert prog.awaitTermination(120)
    got = lines_by_window(spark, out)
    batch = jobs.profit_job(decoded_records(spark.read.parquet(src)))
    want = {(int(r.window_end.timestamp() * 1000), r.symbol): r.profit for r in batch.collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(v) for k, v in want.items())
    rejects = spark.read.parquet(qpath).select("reject_reason").collect()
    assert sorted(r.reject_reason for r in rejects) == ["no_price_data", "not_json", "null_value"]
    assert start_program("Profit", read_record_files(spark, src), out, qpath, ck) is None


def test_landing_lands_each_record_once(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batches(src, BATCHES[:3], extra={0: [b"not json"]})
    table, qpath, ck = str(tmp_path / "ticks"), str(tmp_path / "q"), str(tmp_path / "ck")
    for _ in range(2):
        prog = start_landing(read_record_files(spark, src), table, qpath, ck)
        assert prog.awaitTermination(120)
    landed = spark.read.parquet(table)
    assert landed.count() == 5
    assert landed.select("offset").distinct().count() == 5
    assert spark.read.parquet(qpath).count() == 1


def test_lagging_partitions_lose_nothing(spark, tmp_path, data_dir):
    """Stored records, one partition a batch, so each batch starts days before the last ended."""
    src, table, qpath = (str(tmp_path / n) for n in ("src", "ticks", "q"))
    records = spark.read.parquet(f"{data_dir}/sf0.001/tick_messages.parquet").where("topic = 'px.bars.live'")
    parts = [r[0] for r in records.select("partition").distinct().orderBy("partition").collect()]
    for part in parts:
        # Two copies of every record: the second comes in a batch of its own.
        for _ in range(2 if part == parts[0] else 1):
            records.where(F.col("partition") == part).coalesce(1).write.mode("append").parquet(src)
    stored = decoded_records(records).cache()
    prog = start_landing(read_record_files(spark, src, files_per_batch=1), table, qpath, str(tmp_path / "ck1"))
    assert prog.awaitTermination(300)
    assert spark.read.parquet(table).count() == stored.where("reject_reason is null").count()
    assert spark.read.parquet(qpath).count() == stored.where("reject_reason is not null").count()
    out = str(tmp_path / "out")
    prog = start_program("volume", read_record_files(spark, src, files_per_batch=1), out, f"{qpath}2",
                         str(tmp_path / "ck2"), trigger={"availableNow": True})
    assert prog.awaitTermination(300)
    got = lines_by_window(spark, out)
    want = {(int(r.window_end.timestamp() * 1000), r.symbol): r.total_volume for r in jobs.volume_job(stored).collect()}
    assert len(got) == len(want)
    assert sum(got.values()) == pytest.approx(sum(want.values()))


def test_landed_files_volume_job(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, (arrive, bars) in enumerate(BATCHES[:4]):
        path = landing / f"drop-{i}.jsonl"
        body = "\r\n".join(message(s, m, c) for s, m, c in bars) + "\r\n\n   \n(A,{})\n"
        path.write_text(body)
        t = (DAY + timedelta(minutes=arrive)).timestamp()
        os.utime(path, (t, t))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    lines = read_landing(spark, str(landing), files_per_batch=1)
    assert start_program("volume", lines, out, str(tmp_path / "q"), ck, trigger=NOW).awaitTermination(120)
    got = lines_by_window(spark, out)
    files = spark.read.text(str(landing), wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        "value",
    ).select("path", "modified", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    lines = files.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "modified")
    assert lines.select("path", "line_no").distinct().count() == lines.count()
    batch = jobs.volume_job(decoded_lines(lines)).collect()
    want = {(int(r.window_end.timestamp() * 1000), r.symbol): r.total_volume for r in batch}
    latest = max(k[0] for k in want)
    closed = {k: v for k, v in want.items() if k[0] < latest}
    assert closed and {k: got[k] for k in closed} == pytest.approx(closed)


def test_file_program_quarantines_and_reads_each_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def drop(i, arrive, bars):
        path = landing / f"drop-{i}.jsonl"
        # Made-up landed file: CRLF lines, a blank line and a console line that must be quarantined.
        path.write_text("\r\n".join(message(s, m, c) for s, m, c in bars) + "\r\n\n(A,{})\n")
        t = (DAY + timedelta(minutes=arrive)).timestamp()
        os.utime(path, (t, t))

    out, qpath, ck = str(tmp_path / "out"), str(tmp_path / "q"), str(tmp_path / "ck")
    for i, (arrive, bars) in enumerate(BATCHES[:2]):
        drop(i, arrive, bars)
    for upto in (2, 4):
        for i in range(2, upto):
            drop(i, *BATCHES[i])
        prog = start_program("sma", read_landing(spark, str(landing), 1), out, qpath, ck,
                                  trigger={"availableNow": True})
        assert prog.awaitTermination(120)
    quarantined = spark.read.parquet(qpath)
    assert quarantined.count() == 4
    assert {r.reject_reason for r in quarantined.collect()} == {"not_json"}
    got = lines_by_window(spark, out)
    assert got[(millis(5), "A")] == 10.0 and got[(millis(10), "A")] == 15.0


def test_unknown_program_does_nothing(spark, tmp_path):
    from tickstream.streaming.jobs import run

    assert run(spark, "SMA", "nowhere:9092", "px.bars.live", 5, 10, 5, str(tmp_path / "o"),
               str(tmp_path / "q"), str(tmp_path / "c")) is None
    assert not any(tmp_path.iterdir())


def test_starting_offsets_from_saved_progress(spark):
    from tickstream.plans.progress import kafka_starting_offsets

    rows = [
        ("sma", "px.bars.live", 0, 1, 0, 10, "2024-01-01 00:05:00"),
        ("sma", "px.bars.live", 0, 2, 10, 25, "2024-01-01 00:10:00"),
        ("sma", "px.bars.live", 0, 2, 10, 25, "2024-01-01 00:10:00"),
        ("sma", "px.bars.live", 0, 3, 25, 40, None),
        ("sma", "px.bars.replay", 1, 3, 7, 9, None),
        ("profit", "px.bars.live", 0, 9, 0, 99, "2024-01-01 00:10:00"),
    ]
    offsets = spark.createDataFrame(
        rows, "query_name string, topic string, partition int, batch_id long, start_offset long, end_offset long, c string"
    ).withColumn("committed_at", F.to_timestamp("c")).drop("c")
    assert json.loads(kafka_starting_offsets(offsets, "sma")) == {"px.bars.live": {"0": 25}}


def test_replay_rewrites_only_its_windows(spark, tmp_path):
    from tickstream.plans.snapshots import write_snapshots

    src = str(tmp_path / "src")
    write_batches(src, BATCHES)
    records = spark.read.parquet(src)
    path = str(tmp_path / "profit")
    write_snapshots(jobs.profit_job(decoded_records(records)), path, "profit")
    before = {f: os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path) if f.isdigit()}
    start, end = DAY + timedelta(minutes=10), DAY + timedelta(minutes=20)
    rows = jobs.replay_to_folders(records, start, end, path).collect()
    replayed = {str(int(r.window_end.timestamp() * 1000)) for r in rows}
    assert replayed and replayed < set(before)
    for f, mtime in before.items():
        changed = os.path.getmtime(os.path.join(path, f)) != mtime
        assert changed == (f in replayed)
    assert lines_by_window(spark, path) == {
        (int(r.window_end.timestamp() * 1000), r.symbol): r.profit
        for r in jobs.profit_job(decoded_records(records)).collect()
    }


def test_event_time_landing_quarantines_bad_timestamps(spark, tmp_path):
    src = str(tmp_path / "src")
    # Made-up record whose timestamp cannot be parsed.
    no_time = message("A", 3, 1.0).replace("2024-01-01 00:03:00", "not a time").encode()
    write_batches(src, BATCHES[:2], extra={1: [no_time, b"{"]})
    table, qpath, ck = (str(tmp_path / n) for n in ("ticks", "q", "ck"))
    assert start_landing(read_record_files(spark, src), table, qpath, ck, event_time=True).awaitTermination(120)
    rows = {r.reject_reason: bytes(r.raw_value) for r in spark.read.parquet(qpath).collect()}
    assert rows == {"bad_timestamp": no_time, "not_json": b"{"}


def test_each_record_is_decoded_once(spark, tmp_path):
    """One program's ticks, quarantine and results come from one decode of every batch."""
    src = str(tmp_path / "src")
    write_batches(src, BATCHES, extra={0: [b"{"]})
    read = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(value):
        read.add(1)
        return value

    source = read_record_files(spark, src, files_per_batch=2).withColumn("value", counted("value"))
    out, qpath, ck = (str(tmp_path / n) for n in ("out", "q", "ck"))
    assert start_program("profit", source, out, qpath, ck, trigger=NOW).awaitTermination(120)
    assert read.value == 1 + sum(len(bars) for _, bars in BATCHES)
    assert lines_by_window(spark, out)


def test_bars_do_not_depend_on_order_batches_or_a_restart(spark, tmp_path):
    from tickstream.streaming.bars import current_bars, latest_bars, start_bars

    # The second batch corrects a bar of the first one, and the third brings an older record late.
    batches = [(7, [("A", 1, 10.0), ("B", 1, 5.0)]), (12, [("A", 1, 11.0)]), (3, [("A", 1, 9.0), ("A", 70, 1.0)])]
    src = str(tmp_path / "src")
    write_batches(src, batches)
    names = sorted(os.listdir(src))
    records = spark.read.parquet(src).withColumn("arrival_ts", F.col("timestamp"))
    want = {(r.symbol, r.ts.minute): (r.close, r.records) for r in latest_bars(decoded_records(records)).collect()}
    assert want == {("A", 1): (11.0, 3), ("B", 1): (5.0, 1), ("A", 10): (1.0, 1)}
    for order in ((0, 1, 2), (2, 1, 0), (1, 2, 0, 1)):
        feed, folder = str(tmp_path / f"feed{order}"), str(tmp_path / f"bars{order}")
        os.mkdir(feed)
        for place, i in enumerate(order):
            # Each batch in a run of its own; in the last order one comes twice.
            pq.write_table(pq.read_table(f"{src}/{names[i]}"), f"{feed}/{place}.parquet")
            assert start_bars(read_record_files(spark, feed), folder).awaitTermination(120)
        assert {(r.symbol, r.ts.minute): (r.close, r.records) for r in current_bars(spark, folder).collect()} == want


def test_recovered_lines_leave_the_quarantine_once(spark, tmp_path):
    from tickstream.streaming.recovery import quarantined, recover_console_lines

    good = message("A", 1, 2.0)
    # Made-up console lines: good ones, one without a label, one with a broken body; and other rejects.
    extra = [f"(A,{good})".encode(), f" (,{good}) \n".encode(), b"(A,{)", b"{", None, b"\xc1(A,{})"]
    src = str(tmp_path / "src")
    write_batches(src, BATCHES[:2], extra={0: extra})
    ticks, rejects = str(tmp_path / "ticks"), str(tmp_path / "q")
    assert start_landing(read_record_files(spark, src), ticks, rejects, str(tmp_path / "ck")).awaitTermination(120)
    assert quarantined(spark, rejects).count() == 6
    assert [r.close for r in recover_console_lines(spark, ticks, rejects).collect()] == [2.0, 2.0]
    for _ in range(2):
        assert quarantined(spark, rejects).count() == 4
        landed = spark.read.parquet(ticks)
        assert landed.count() == landed.select("offset").distinct().count() == 5
        assert recover_console_lines(spark, ticks, rejects).isEmpty()


def test_restart_drill_cuts_a_large_feed_into_many_files(spark, tmp_path, monkeypatch):
    from tickstream import queries

    # Made-up messages.
    rows = spark.range(400).selectExpr(
        "binary(null) key", """binary('{"symbol":"AB","timestamp":"2025-06-03 00:00:00"}') value""", "'px.bars.live' topic",
        "0 partition", "id offset", "timestamp_seconds(id) timestamp", "0 timestampType",
    )
    rows.write.parquet(f"{tmp_path}/tick_messages.parquet")
    monkeypatch.setattr(queries, "FEED_FILE_ROWS", 20)
    monkeypatch.setattr(queries, "run_dir", lambda *_: f"{tmp_path}/run")
    landed = queries.land_ticks_restart(spark, str(tmp_path)).count() + spark.read.parquet(f"{tmp_path}/run/quarantine/day=*").count()
    assert landed == 400
    assert len(list((tmp_path / "run/feed").glob("*.parquet"))) == 24
