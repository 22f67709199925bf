"""A plain-Python decoder of event messages, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

FIELDS = [
    "event_id", "event_time", "event_type", "product_id", "category_code",
    "brand", "price", "user_id", "user_session",
]
TIME = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})( UTC)?$")


def decode(value: bytes | None) -> dict:
    try:
        obj = json.loads(value.decode("utf-8"), parse_float=Decimal, parse_int=Decimal)
    except Exception:
        return {f: None for f in FIELDS}
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}
    return {f: obj.get(f) for f in FIELDS}


def _number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else Decimal(repr(v))
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    return None if d.is_nan() or d.is_infinite() else d


def _whole(v, lo, hi):
    d = _number(v)
    if d is None or d != d.to_integral_value():
        return None
    i = int(d)
    return i if lo <= i <= hi else None


def enrich(raw: dict) -> dict:
    t = raw["event_time"]
    ts = None
    if isinstance(t, str) and (m := TIME.match(t)):
        try:
            ts = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ts = None
    price = _number(raw["price"])
    code = raw["category_code"]
    parts = code.split(".") if isinstance(code, str) else None
    return {
        "event_id": raw["event_id"],
        "event_time": ts,
        "event_type": raw["event_type"],
        "product_id": _whole(raw["product_id"], -(2**31), 2**31 - 1),
        "category_code": code,
        "brand": raw["brand"],
        "price": float(price) if price is not None else None,
        "user_id": _whole(raw["user_id"], -(2**63), 2**63 - 1),
        "user_session": raw["user_session"],
        "category_level1": parts[0] if parts else None,
        "category_level2": parts[1] if parts and len(parts) > 1 else None,
        "event_weekday": (ts.isoweekday() % 7) + 1 if ts else None,
    }
