"""Message decoding and encoding against the plain-Python statement of the rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import message_rules
from tickstream.functions.messages import decode_records, encode_ticks
from tickstream.plans.intake import decoded_lines, file_intake_report, strict_ticks

# Made up for the test: no count or total, a quoted number, an exponent, a negative volume, a leap day.
GOOD = '{"priceData":{"low":0.5,"high":4,"volume":-7.0,"close":"2.25","open":1e0},"timestamp":"2024-02-29 23:59:58","symbol":"Q1"}'

# Made-up messages for the test, one per rule, including malformed ones on purpose.
MESSAGES = [
    GOOD,
    None,
    "",
    "   ",
    '{"symbol":"A","priceData":{"close":1',
    "null",
    "[1, 2]",
    '"text"',
    "(Q1," + GOOD + ")",
    '{"symbol":"A"}',
    '{"symbol":"A","priceData":null}',
    '{"symbol":"A","priceData":"{\\"close\\":1}"}',
    '{"symbol":"A","priceData":[1]}',
    '{"symbol":"A","count":"one","priceData":{}}',
    '{"symbol":"A","count":1.5,"priceData":{}}',
    '{"symbol":"A","count":-2,"priceData":{}}',
    '{"symbol":"A","count":true,"priceData":{}}',
    '{"symbol":"A","count":null,"priceData":{}}',
    '{"symbol":"A","count":0,"priceData":{"close":0}}',
    '{"symbol":"A","count":3,"priceData":{"close":30.0}}',
    '{"symbol":"A","priceData":{"close":"NaN"}}',
    '{"symbol":"A","priceData":{"close":NaN}}',
    '{"symbol":"A","priceData":{"open":-Infinity}}',
    '{"symbol":"A","priceData":{"close":"Infinity"}}',
    '{"symbol":"A","priceData":{"close":"n/a"}}',
    '{"symbol":"A","priceData":{"close":"1,5"}}',
    '{"symbol":"A","priceData":{"close":""}}',
    '{"symbol":"A","priceData":{"close":true}}',
    '{"symbol":"A","priceData":{"close":{"v":1}}}',
    '{"symbol":"A","priceData":{"close":1e400}}',
    '{"symbol":"A","priceData":{"close":"1.5","volume":"-2"}}',
    '{"symbol":"A","priceData":{"close":null,"open":null}}',
    '{"symbol":null,"priceData":{"close":1}}',
    '{"priceData":{"close":1}}',
    '{"symbol":" q 1 ","priceData":{"close":1}}',
    '{"symbol":"\uff21","priceData":{"close":1}}',
    '{"symbol":"A","venue":"x","seq":5,"priceData":{"close":1,"vwap":2}}',
    '{"symbol":"A","timestamp":"2025-06-03T12:49:00Z","priceData":{"close":1}}',
    '{"symbol":"A","timestamp":1748822400,"priceData":{"close":1}}',
    '{"symbol":"A","timestamp":"x","priceData":{"close":1}}',
    '{"symbol":"A","timestamp":"2025-06-31 00:00:00","priceData":{"close":1}}',
    '{ "count": 2, "priceData": {"total":1.0,"close":2,"high":3,"low":1,"open":2,"volume":4}, "symbol": "B", "timestamp": "2025-06-03 13:26:00" }  ',
    '\t{"symbol":"A","priceData":{}}\n',
    GOOD + "}",
    GOOD + " " + GOOD,
    GOOD + ", " + GOOD,
    GOOD + "] x",
    GOOD + " // {}",
    "12 abc",
    "[1] x",
    "12",
    '{"symbol":"A","symbol":"B","priceData":{"close":1,"close":2}}',
]


def _records(spark, values):
    rows = [
        ("px.bars.live", 0, i, None if v is None else bytearray(v.encode("utf-8")))
        for i, v in enumerate(values)
    ]
    rows.append(("px.bars.live", 0, len(rows), bytearray(b"\xc1\xeb\xae\xdf")))  # bytes that are not UTF-8
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def _check_against_rules(rows):
    for r in rows:
        want = message_rules.decode(None if r.value is None else bytes(r.value))
        got = {k: r[k] for k in want}
        if got["ts"] is not None:
            got["ts"] = got["ts"].replace(tzinfo=None)
        if want["ts"] is not None:
            want["ts"] = want["ts"].replace(tzinfo=None)
        for k, w in want.items():
            g = got[k]
            if isinstance(w, float):
                assert g == pytest.approx(w, rel=1e-12), (r.value, k, g, w)
            else:
                assert g == w, (r.value, k, g, w)


def test_decode_follows_rules(spark):
    rows = decode_records(_records(spark, MESSAGES)).collect()
    _check_against_rules(rows)
    reasons = {r.offset: r.reject_reason for r in rows}
    assert reasons[0] is None
    assert reasons[1] == "null_value"
    assert reasons[len(MESSAGES)] == "not_json"


def test_decode_follows_rules_on_odd_table(spark, data_dir):
    import os

    folder = os.path.join(data_dir, "..", "odd") if not os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    df = spark.read.parquet(f"{folder}/tick_messages.parquet").select("topic", "partition", "offset", "value")
    _check_against_rules(decode_records(df).collect())


def test_absent_fields_have_defaults_and_volume_no_sign(spark):
    r = decode_records(_records(spark, [GOOD])).where("offset = 0").first()
    assert (r.symbol, r["count"], r.total) == ("Q1", 1, 0.0)
    assert (r.open, r.high, r.low, r.close, r.volume) == (1.0, 4.0, 0.5, 2.25, 7.0)
    assert r.ts.replace(tzinfo=None).isoformat() == "2024-02-29T23:59:58"


def test_strict_decode_fails_on_a_bad_message(spark):
    from tickstream.plans.intake import decoded_records

    recs = _records(spark, [GOOD, "{"]).withColumn("timestamp", F.current_timestamp())
    with pytest.raises(Exception, match="malformed message"):
        strict_ticks(decoded_records(recs)).count()
    good = _records(spark, [GOOD]).where("offset = 0").withColumn("timestamp", F.current_timestamp())
    assert strict_ticks(decoded_records(good)).count() == 1


def test_text_lines(spark):
    # Made-up landed lines: CRLF ends, a byte-order mark, blank lines, a console line.
    lines = [
        ("f1", 1, "\ufeff" + GOOD + "\r"),
        ("f1", 2, "   "),
        ("f1", 3, "\t\r"),
        ("f1", 4, ""),
        ("f1", 5, "(Q1," + GOOD + ")"),
        ("f1", 6, "\ufffd\ufffd\ufffd"),
        ("f1", 7, GOOD + "   "),
    ]
    df = spark.createDataFrame(lines, "path string, line_no int, line string").withColumn(
        "modified", F.to_timestamp(F.lit("2025-06-02 10:00:00"))
    )
    out = {r.line_no: r.reject_reason for r in decoded_lines(df).collect()}
    assert out == {1: None, 5: "not_json", 6: "not_json", 7: None}
    rep = file_intake_report(df).first()
    assert (rep.lines, rep.skipped, rep.accepted, rep.rejected) == (7, 3, 2, 2)


def test_encode_then_decode_gives_normalized_tick(spark):
    ticks = spark.createDataFrame(
        [
            ("Q1", "2024-02-29 23:59:58.750", 3, None, 0.5, 1.5, -0.25, 1e-7, -6.125),
            (None, "2025-06-02 01:34:00", None, 0.0, None, 1e-4, 1e7, 0.1, None),
        ],
        "symbol string, t string, count int, total double, open double, high double, low double, close double, volume double",
    ).withColumn("ts", F.to_timestamp("t")).drop("t")
    enc = encode_ticks(ticks).select("message").collect()
    msgs = [r.message for r in enc]
    for m in msgs:
        json.loads(m)
    back = decode_records(_records(spark, msgs)).where("offset < 2").orderBy("offset").collect()
    assert (back[0].symbol, back[0]["count"], back[0].volume, back[0].total) == ("Q1", 3, 6.125, 0.0)
    assert back[0].ts.replace(tzinfo=None).isoformat() == "2024-02-29T23:59:58"
    assert back[1].symbol is None and back[1]["count"] == 1 and back[1].high == 1e-4 and back[1].low == 1e7


def test_bad_timestamp_is_rejected_on_event_time_only(spark):
    from tickstream.plans import analytics, jobs
    from tickstream.plans.intake import accepted, decoded_records, reject_summary

    msgs = [GOOD, GOOD.replace("2024-02-29 23:59:58", "x")]
    recs = _records(spark, msgs).where("offset < 2").withColumn(
        "timestamp", F.to_timestamp(F.lit("2025-06-02 09:00:00"))
    )
    decoded = decoded_records(recs)
    summary = {(r.topic, r.reject_reason): r.records for r in reject_summary(decoded).collect()}
    assert summary == {("px.bars.live", "bad_timestamp"): 1}
    arrival = jobs.sma_job(decoded).collect()
    assert sorted(r.n for r in arrival) == [2, 2]
    event = analytics.sma(accepted(decoded)).collect()
    assert sorted(r.n for r in event) == [1, 1]


def test_encode_law_on_stored_ticks(spark, data_dir):
    from tickstream.operators.totals import normalize_ticks
    from tickstream.plans.intake import decoded_records

    ticks = spark.read.parquet(f"{data_dir}/sf0.01/ticks.parquet").where("ts is not null")
    # Number the rows once and keep them, so both sides see the same ids.
    base = encode_ticks(ticks)
    numbered = base.rdd.zipWithIndex().map(lambda r: (*r[0], r[1]))
    enc = spark.createDataFrame(numbered, base.schema.add("id", "long")).cache()
    recs = enc.select(
        F.lit("px.bars.live").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.col("ts").alias("timestamp"),
        F.col("message").cast("binary").alias("value"),
    )
    back = decoded_records(recs).select("offset", "symbol", "ts", "count", "total", "open", "high", "low", "close", "volume", "reject_reason")
    want = normalize_ticks(enc).select(
        F.col("id").alias("offset"),
        "symbol",
        F.timestamp_seconds(F.unix_seconds("ts")).alias("ts"),
        "count", "total", "open", "high", "low", "close", "volume",
    )
    assert back.where("reject_reason is not null").count() == 0
    cols = ["symbol", "ts", "count", "total", "open", "high", "low", "close", "volume"]
    joined = back.alias("b").join(want.alias("w"), "offset")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"w.{c}"))
    assert joined.count() == want.count() == back.count()
    assert joined.where(~same).count() == 0


def _random_message(rnd):
    """One made-up message: right, slightly wrong or broken, in many shapes."""
    def number():
        return rnd.choice([
            round(rnd.uniform(-1e4, 1e4), rnd.randint(0, 8)), rnd.randint(-10**6, 10**6), 0, -0.0,
            float("nan"), float("inf"), float("-inf"), 1e-7, 1e300, 10**25,
            str(round(rnd.uniform(0, 100), 5)), "+1.5", "1.", ".5", "1e5", "1e400", " 1.5", "1,5",
            "", "NaN", "Infinity", "n/a", "0x10", True, False, None, {"v": 1}, [1],
        ])

    doc = {}
    if rnd.random() < 0.95:
        doc["symbol"] = rnd.choice(["BTC", "eth", " LTC ", "X Y", "ＡＢ", "", None, 7])
    if rnd.random() < 0.7:
        doc["count"] = rnd.choice([1, 1, 0, 2, 5, -2, 1.5, 2.0, "one", "2", True, None, 2**31, 2**40, 10**20])
    if rnd.random() < 0.9:
        doc["timestamp"] = rnd.choice([
            "2025-06-03 12:49:00", "2025-06-03T12:49:00Z", "2025-02-29 00:00:00", "2025-06-03 24:00:00",
            "x", "", 1748822400, None, "2025-06-03 12:49:00.5",
        ])
    shape = rnd.random()
    if shape < 0.85:
        doc["priceData"] = {f: number() for f in ("total", "open", "high", "low", "close", "volume") if rnd.random() < 0.85}
        if rnd.random() < 0.2:
            doc["priceData"]["vwap"] = number()
    elif shape < 0.9:
        doc["priceData"] = rnd.choice(["{}", None, [1, 2], 5])
    if rnd.random() < 0.2:
        doc["note"] = "z" * rnd.randint(0, 3000)
    text = json.dumps(doc, separators=rnd.choice([(",", ":"), (", ", ": ")]))
    r = rnd.random()
    if r < 0.03:
        text = text[: rnd.randint(0, len(text))]
    elif r < 0.05:
        text = "(BTC," + text + ")"
    elif r < 0.07:
        text = "[" + text + "]"
    elif r < 0.09:
        text = text + rnd.choice(["  ", "\n", " x", "\t"])
    elif r < 0.1:
        text = "\ufeff" + text
    return text


def test_decode_random_messages_follow_rules(spark):
    import random

    rnd = random.Random(20240101)
    messages = [_random_message(rnd) for _ in range(3000)]
    _check_against_rules(decode_records(_records(spark, messages)).collect())
