"""Plain-Python statements of the JSON rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import re


class _Repeated(Exception):
    pass


def _no_repeats(pairs):
    names = [k for k, _ in pairs]
    if len(names) != len(set(names)):
        raise _Repeated()
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def kind(value: bytes | None) -> str:
    """empty, object, repeated_name, not_object or not_json."""
    if value is None or len(value) == 0:
        return "empty"
    text = bytes(value).decode("utf-8", "replace")
    try:
        parsed = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(parsed, dict):
        return "not_object"
    try:
        json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_reject_constant)
    except _Repeated:
        return "repeated_name"
    return "object"


def obj(value: bytes | None):
    return json.loads(bytes(value).decode("utf-8")) if kind(value) == "object" else None


def frame(value: bytes | None):
    """A feed frame, in which field names may repeat; the last of them counts."""
    return json.loads(bytes(value).decode("utf-8")) if kind(value) in ("object", "repeated_name") else None


def frame_kind(value: bytes | None) -> str:
    return "object" if frame(value) is not None else kind(value)


def record_status(value: bytes | None):
    """(status, id, name) of an entity record."""
    k = kind(value)
    if k in ("empty", "not_json"):
        return k, None, None
    if k != "object":
        return "not_object", None, None
    j = obj(value)
    raw = j.get("id", None)
    rid = None
    if isinstance(raw, bool):
        rid = None
    elif isinstance(raw, int):
        rid = raw
    elif isinstance(raw, str) and re.fullmatch(r"-?[0-9]+", raw):
        rid = int(raw)
    if rid is None or not (-(2**63) <= rid < 2**63):
        return "bad_id", None, None
    if "name" not in j or not (j["name"] is None or isinstance(j["name"], str)):
        return "bad_name", None, None
    return "valid", rid, j["name"]
