"""A brute-force, single-process reading of change dumps, used only to check
the Spark jobs: every rule is applied message by message in plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

TABLES = {
    "groups": (["groupId", "groupName"], ["groupId"]),
    "users": (["userId", "groupId", "userName", "image"], ["userId"]),
    "rounds": (["roundId", "roundName", "roundScoreBonus"], ["roundId"]),
    "activities": (["activityId", "roundId", "activityWeight"], ["activityId"]),
    "answers": (["activityId", "userId", "scoreOfAccuracy", "answerDatetime", "approved"], None),
}
PREFIX = "qz.quizdb.dbo."


def _nl(v):
    return (0,) if v is None else (1, v)


def load(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def classify(msg: dict):
    """(event or None, reject reason or None)."""
    if msg["value"] is None:
        return None, None
    text = bytes(msg["value"]).decode("utf-8", "replace")
    try:
        doc = json.loads(text)
    except ValueError:
        return None, "bad_json"
    payload = doc.get("payload") if isinstance(doc, dict) else None
    if not isinstance(payload, dict) or payload.get("op") not in ("r", "c", "u", "d"):
        return None, "bad_envelope"
    return payload, None


def _image(img, table):
    if img is None:
        return None
    cols = TABLES[table][0]
    out = {}
    for c in cols:
        v = img.get(c)
        if c == "answerDatetime" and v is not None:
            v = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
        if c in ("scoreOfAccuracy", "activityWeight", "roundScoreBonus") and v is not None:
            v = float(v)
        out[c] = v
    return tuple(out[c] for c in cols)


def events(path: str, table: str, before_ts=None):
    out = []
    for m in load(path):
        if m["topic"] != PREFIX + table:
            continue
        payload, reason = classify(m)
        if payload is None:
            continue
        ts = m["timestamp"].replace(tzinfo=None) if m["timestamp"].tzinfo else m["timestamp"]
        if before_ts is not None and not ts < before_ts:
            continue
        src = payload.get("source") or {}
        pos = (_nl(src.get("commit_lsn")), _nl(src.get("change_lsn")), _nl(src.get("event_serial_no")), ts, m["offset"])
        out.append((pos, payload["op"], _image(payload.get("before"), table), _image(payload.get("after"), table)))
    return out


def keyed_state(path: str, table: str, before_ts=None) -> set:
    cols, key = TABLES[table]
    idx = [cols.index(k) for k in key]
    best = {}
    for pos, op, before, after in events(path, table, before_ts):
        img = before if op == "d" else after
        k = tuple(img[i] for i in idx) if img else (None,)
        if k not in best or pos > best[k][0]:
            best[k] = (pos, op, img)
    return {img for pos, op, img in best.values() if op != "d"}


def answers_state(path: str, before_ts=None) -> set:
    best = {}

    def touch(identity, pos, present):
        cur = best.get(identity)
        if cur is None or (pos, present) > cur:
            best[identity] = (pos, present)

    for pos, op, before, after in events(path, "answers", before_ts):
        if op in ("r", "c"):
            touch(after, pos, True)
        elif op == "d":
            touch(before, pos, False)
        else:
            touch(before, pos, False)
            touch(after, pos, True)
    return {k for k, (pos, present) in best.items() if present}


def rejects(path: str) -> dict:
    out = {}
    for m in load(path):
        if not m["topic"].startswith(PREFIX) or m["topic"][len(PREFIX):] not in TABLES:
            continue
        _, reason = classify(m)
        if reason:
            out[(m["topic"], m["partition"], m["offset"])] = reason
    return out


def history_count(path: str, table: str) -> int:
    return len(events(path, table))
