"""A plain-Python statement of the message decoding rules, used as a test oracle.

It decodes one message at a time with the standard ``json`` module, so it is slow but
obviously right; the tests compare the Spark decoder with it row by row.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

PRICE_FIELDS = ("total", "open", "high", "low", "close", "volume")
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _number(v):
    if v is None:
        return 0.0
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and DECIMAL_TEXT.fullmatch(v):
        x = float(v)
    else:
        return None
    return x if math.isfinite(x) else None


def _time(v):
    if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
        return None
    try:
        return datetime.strptime(v, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def decode(value: bytes | str | None) -> dict:
    """Tick fields and reject_reason of one message."""
    out = {k: None for k in ("symbol", "ts", "count", *PRICE_FIELDS)}
    if value is None:
        return {**out, "reject_reason": "null_value"}
    try:
        text = value.decode("utf-8") if isinstance(value, (bytes, bytearray)) else value
        doc = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return {**out, "reject_reason": "not_json"}
    if not isinstance(doc, dict):
        return {**out, "reject_reason": "not_object"}
    pd = doc.get("priceData")
    if not isinstance(pd, dict):
        return {**out, "reject_reason": "no_price_data"}
    count = doc.get("count")
    if count is not None and (type(count) is not int or count < 0 or count > 2**31 - 1):
        return {**out, "reject_reason": "bad_count"}
    numbers = {f: _number(pd.get(f)) for f in PRICE_FIELDS}
    if any(v is None for v in numbers.values()):
        return {**out, "reject_reason": "bad_number"}
    symbol = doc.get("symbol")
    return {
        "symbol": None if symbol is None else (symbol if isinstance(symbol, str) else json.dumps(symbol)),
        "ts": _time(doc.get("timestamp")),
        "count": 1 if count is None else count,
        **{f: abs(v) if f == "volume" else v for f, v in numbers.items()},
        "reject_reason": None,
    }
