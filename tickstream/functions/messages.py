"""Decoding and encoding of bar messages.

A bar message is one JSON object::

    {"symbol": "KELP", "count": 1, "timestamp": "2025-06-02 08:15:00",
     "priceData": {"total": 0.0, "open": 12.5, "high": 13.25, "low": 12.0,
                   "close": 13.0, "volume": -420.5}}

``decode_messages`` turns a text column of such messages into typed tick columns and
a ``reject_reason``. The checks run in a fixed order and the first failing one names
the reason, so every bad record is kept and explained instead of failing the job.
Everything is a built-in expression (the JSON is parsed once into a VARIANT, whose
exact value types tell an integer from a decimal and a number from a string), so the
decode runs inside whole-stage code generation with no Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column names of a decoded tick, in output order.
TICK_COLUMNS = ("symbol", "ts", "count", "total", "open", "high", "low", "close", "volume")
TICK_SCHEMA = (
    "symbol string, ts timestamp, count int, total double, open double, high double, low double, "
    "close double, volume double"
)
# Numeric fields of the priceData object.
PRICE_FIELDS = ("total", "open", "high", "low", "close", "volume")

# Reject reasons, listed in the order in which the checks apply.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_PRICE_DATA = "no_price_data"
BAD_COUNT = "bad_count"
BAD_NUMBER = "bad_number"
# Given by event-time jobs to an accepted message whose timestamp does not parse.
BAD_TIMESTAMP = "bad_timestamp"

# Text form of the message timestamp, always read as UTC.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A finite decimal number written as a JSON string, such as "0.01021837" or "-1.5e3".
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Bare NaN, Infinity and -Infinity tokens in value position. They are numbers to many
# producers but not JSON; quoting them lets the document parse, so the field is then
# reported as a bad number instead of the whole message as not JSON.
_NON_FINITE_TOKEN = r"([:\[,][ \t\r\n]*)(-?Infinity|NaN)(?=[ \t\r\n]*[,}\]])"
# Put behind a message in a JSON array: it is there after parsing only if the message is
# one whole document, since Spark's parser ignores text after the first document.
_END_MARK = "end of message"
# Shapes the document and its priceData object are cast to.
_MESSAGE_SHAPE = "struct<symbol string, count variant, timestamp string, priceData variant>"
_PRICE_SHAPE = "struct<" + ", ".join(f"{f} string" for f in PRICE_FIELDS) + ">"

_INT_MAX = 2147483647
_INF = float("inf")


def _finite(x: Column) -> Column:
    return (~F.isnan(x)) & (F.abs(x) < F.lit(_INF))


def _type_of(v: Column) -> Column:
    """Type name of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, OBJECT<...>, VOID..."""
    return F.schema_of_variant(v)


def _price_value(text: Column) -> Column:
    """Value of one priceData field given as text: 0.0 when absent or null, NULL when bad.

    A field is read as the text of its JSON value: a number gives its digits, a
    string its content, a boolean, object or array its JSON. Both a finite number and
    a string holding a finite decimal number pass the same decimal pattern; anything
    else, NaN and Infinity included, gives NULL.
    """
    return F.when(text.isNull(), F.lit(0.0)).when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def parse_message_time(text: Column) -> Column:
    """Message timestamp text 'yyyy-MM-dd HH:mm:ss' read as UTC; NULL when it does not match.

    The explicit zone makes the result independent of the session time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(MESSAGE_TIME_FORMAT + " Z"))


def _parse_with_mark(text: Column) -> Column:
    """A JSON array of the text's document and the end mark; NULL if it does not parse."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END_MARK}"]')))


def decode_messages(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the tick columns and ``reject_reason`` decoded from the JSON in ``text_col``.

    Reasons, first failing check wins: ``null_value`` (no text), ``not_json`` (not
    UTF-8 or not a JSON document), ``not_object``, ``no_price_data`` (priceData absent,
    null or not an object), ``bad_count`` (present, not null and not a JSON integer of 0
    or more), ``bad_number`` (a price or volume that is not absent, null, a finite number
    or a string holding a finite decimal number).

    Accepted rows: symbol as written (NULL if absent), count 1 when absent or null,
    prices and volume 0.0 when absent or null, volume made absolute, ``ts`` from the
    timestamp text as UTC or NULL. Unknown fields are ignored. Rejected rows keep only
    ``reject_reason``; their tick columns are NULL. The input columns are kept apart
    from ``text_col``'s helpers, which are dropped.
    """
    # A key may repeat in a JSON object; the last one counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text_col)
    # A column of its own, since two steps read it: so a good message is parsed once.
    quoted = F.regexp_replace(text, _NON_FINITE_TOKEN, '$1"$2"')
    parsed = F.when(F.is_valid_utf8(text), F.coalesce(_parse_with_mark(text), _parse_with_mark(quoted)))
    staged = df.withColumn("_marked", parsed)
    whole = F.try_variant_get("_marked", "$[1]", "string") == _END_MARK
    staged = staged.withColumn("_doc", F.when(whole, F.try_variant_get("_marked", "$[0]", "variant")))
    doc = F.col("_doc")
    # One cast of the document to the message shape, and one of priceData to its six
    # fields as text: each is NULL when that part is not a JSON object.
    staged = staged.withColumn("_top", F.try_variant_get(doc, "$", _MESSAGE_SHAPE))
    staged = staged.withColumn("_pd", F.try_variant_get(F.col("_top.priceData"), "$", _PRICE_SHAPE))
    cnt = F.col("_top.count")
    cnt_value = F.try_variant_get(cnt, "$", "bigint")
    count_ok = (
        cnt.isNull()
        | F.is_variant_null(cnt)
        | ((_type_of(cnt) == "BIGINT") & cnt_value.between(0, _INT_MAX))
    )
    staged = staged.withColumns(
        {
            "_count_ok": count_ok,
            "_count": cnt_value,
            **{f"_v_{f}": _price_value(F.col(f"_pd.{f}")) for f in PRICE_FIELDS},
        }
    )
    numbers_ok = F.lit(True)
    for f in PRICE_FIELDS:
        v = F.col(f"_v_{f}")
        numbers_ok = numbers_ok & v.isNotNull() & _finite(v)

    top = F.col("_top")
    reason = (
        F.when(text.isNull(), F.lit(NULL_VALUE))
        .when(doc.isNull(), F.lit(NOT_JSON))
        .when(top.isNull(), F.lit(NOT_OBJECT))
        .when(F.col("_pd").isNull(), F.lit(NO_PRICE_DATA))
        .when(~F.col("_count_ok"), F.lit(BAD_COUNT))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
    )
    staged = staged.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(accepted, c)

    # The fields leave the parse through a generator: filters and projections of later steps
    # stay above it, so each text is parsed once and the generated code stays small.
    fields = F.struct(
        F.col("reject_reason"),
        keep(F.col("_top.symbol")).alias("symbol"),
        keep(parse_message_time(F.col("_top.timestamp"))).alias("ts"),
        keep(F.coalesce(F.col("_count").cast("int"), F.lit(1))).alias("count"),
        *[keep(F.abs(F.col(f"_v_{f}")) if f == "volume" else F.col(f"_v_{f}")).alias(f) for f in PRICE_FIELDS],
    )
    return staged.select(*df.columns, F.inline(F.array(fields)))


def decode_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """``decode_messages`` over binary record values (broker records)."""
    return decode_messages(
        records.withColumn("_text", F.col(value_col).cast("string")), "_text"
    ).drop("_text")


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Render ticks as message JSON text in a ``message`` column.

    The normalized tick (count 1 when null, prices 0.0 when null, absolute volume) is
    written with the timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, fraction dropped; a
    NULL symbol is written as JSON null. Decoding the text gives the tick back with
    ``ts`` cut to the second.
    """
    from tickstream.functions.timefmt import utc_seconds_text

    price = F.struct(
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.col("close"), F.lit(0.0)).alias("close"),
        F.coalesce(F.col("high"), F.lit(0.0)).alias("high"),
        F.coalesce(F.col("low"), F.lit(0.0)).alias("low"),
        F.coalesce(F.col("open"), F.lit(0.0)).alias("open"),
        F.abs(F.coalesce(F.col("volume"), F.lit(0.0))).alias("volume"),
    )
    body = F.struct(
        F.col("symbol").alias("symbol"),
        F.coalesce(F.col("count"), F.lit(1)).alias("count"),
        utc_seconds_text(F.col("ts")).alias("timestamp"),
        price.alias("priceData"),
    )
    return ticks.withColumn("message", F.to_json(body, {"ignoreNullFields": "false"}))
