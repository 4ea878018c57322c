"""Row-by-row Python statement of the message rules, used only to check the Spark operators."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

INSTANT = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
WALL = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$")
UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
HEX32 = re.compile(r"^[0-9a-f]{32}$")
INT = re.compile(r"^-?\d+$")
NUM = re.compile(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$")


def instant(text):
    if not isinstance(text, str):
        return None
    m = INSTANT.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:].ljust(6, "0")
    try:
        base = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}").replace(microsecond=int(frac))
    except ValueError:
        return None
    zone = m.group(4)
    if zone in (None, "Z"):
        return base.replace(tzinfo=dt.timezone.utc)
    sign = 1 if zone[0] == "+" else -1
    off = dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return (base - sign * off).replace(tzinfo=dt.timezone.utc)


def wall(text):
    if not isinstance(text, str):
        return None
    m = WALL.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:][:6].ljust(6, "0")
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}").replace(microsecond=int(frac))
    except ValueError:
        return None


def integer(value, bits):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        n = value
    elif isinstance(value, str) and INT.match(value):
        n = int(value)
    else:
        return None
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def uuid(value):
    if not isinstance(value, str):
        return None
    s = value.lower()
    if UUID.match(s):
        return s
    if HEX32.match(s):
        return f"{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}"
    return None


def text(value, limit):
    return value if isinstance(value, str) and len(value) <= limit else None


def rate(value):
    if isinstance(value, bool) or value is None:
        return None
    raw = value if isinstance(value, str) else json.dumps(value)
    if not NUM.match(raw):
        return None
    q = decimal.Decimal(raw).quantize(decimal.Decimal("0.00000001"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < decimal.Decimal(10) ** 10 else None


def payload_object(payload):
    if payload is None:
        return None
    try:
        value = json.loads(payload)
    except ValueError:
        return None
    if isinstance(value, str):
        try:
            value = json.loads(value)
        except ValueError:
            return None
    return value if isinstance(value, dict) else None


TX_RULES = {
    "operation_id": uuid,
    "account_number_from": lambda v: integer(v, 64),
    "account_number_to": lambda v: integer(v, 64),
    "currency_code": lambda v: integer(v, 32),
    "country": lambda v: text(v, 80),
    "status": lambda v: text(v, 50),
    "transaction_type": lambda v: text(v, 50),
    "amount": lambda v: integer(v, 64),
    "transaction_dt": wall,
}

RATE_RULES = {
    "date_update": ("date_update", wall),
    "currency_code": ("currency_code", lambda v: integer(v, 32)),
    "currency_code_with": ("currency_code_with", lambda v: integer(v, 32)),
    "currency_code_div": ("currency_with_div", rate),
}


def typed_transaction(payload):
    """(row dict or None, sorted reasons)."""
    obj = payload_object(payload)
    if obj is None:
        return None, ["bad_payload"]
    row, reasons = {}, []
    for name, rule in TX_RULES.items():
        raw = obj.get(name)
        if raw is None:
            reasons.append(f"missing_{name}")
            continue
        value = rule(raw)
        if value is None:
            reasons.append(f"bad_{name}")
        row[name] = value
    return (None if reasons else row), sorted(reasons)


def typed_rate(payload):
    obj = payload_object(payload)
    if obj is None:
        return None
    row = {}
    for name, (key, rule) in RATE_RULES.items():
        raw = obj.get(key)
        value = None if raw is None else rule(raw)
        if value is None:
            return None
        row[name] = value
    return row


def envelope(value: bytes | None):
    """(object_id, object_type, sent_dttm, payload-as-object-or-text) or None for no row."""
    if value is None:
        return None
    try:
        doc = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("object_id"), str):
        return None
    payload = doc.get("payload")
    if isinstance(payload, (dict, list)):
        payload = json.dumps(payload)
    elif payload is not None and not isinstance(payload, str):
        payload = json.dumps(payload)
    otype = doc.get("object_type")
    return doc["object_id"], otype if isinstance(otype, str) else None, instant(doc.get("sent_dttm")), payload
