"""Plain-Python reading of the seed rules, used only to check the Spark job."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

INT_RE = re.compile(r"^[+-]?[0-9]+(\.0+)?$")
NUM_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FORMATS = ["%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y/%m/%d %H:%M:%S", "%d/%m/%Y %H:%M"]


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def to_int(v):
    t = text(v)
    if t is None or not INT_RE.match(t):
        return None
    return int(re.sub(r"\.0+$", "", t))


def to_float(v):
    t = text(v)
    return float(t) if t is not None and NUM_RE.match(t) else None


def to_bool(v):
    t = text(v)
    if t is None:
        return None
    t = t.strip().lower()
    return {"true": "True", "false": "False"}.get(t)


def to_ts(v):
    t = text(v)
    if t is None:
        return None
    for i, f in enumerate(FORMATS):
        if i == 1 and not re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$", t):
            continue
        try:
            return dt.datetime.strptime(t, f)
        except ValueError:
            pass
    return None


def documents(path: str):
    rows = pq.read_table(path).to_pylist()
    bodies = {r["body"] for r in rows}
    return [json.loads(b, parse_float=str, parse_int=str) for b in bodies]


def entities(path: str):
    users, rounds, acts, answers = set(), set(), set(), set()
    wide_rounds, wide_acts, wide_answers = set(), set(), set()
    for d in documents(path):
        uid = to_int(d.get("userid"))
        users.add((uid, d.get("image")))
        for r in d.get("rounds") or []:
            rid = to_int(r.get("roundId"))
            rrow = (uid, rid, r.get("name"), None if to_int(r.get("roundscorebonus")) is None else float(to_int(r.get("roundscorebonus"))), to_bool(r.get("approved")))
            wide_rounds.add(rrow)
            rounds.add(rrow[1:4])
            for a in r.get("activities") or []:
                aid = to_int(a.get("ID_ATIVIDADE"))
                arow = (rid, to_int(a.get("ID_USUARIO")), aid, to_float(a.get("NU_PESO")))
                wide_acts.add(arow)
                acts.add((aid, rid, arow[3]))
                for x in a.get("answers") or []:
                    wide_answers.add((to_int(x.get("ID_USUARIO")), to_int(x.get("ID_ATIVIDADE")),
                                      to_float(x.get("NU_PORCENTAGEM_ACERTOS")), to_ts(x.get("DT_RESPOSTA"))))
    seed_users = {(u, u % 2, f"User {u}", img) for u, img in users if u is not None}
    seed_rounds = {r for r in rounds if r[0] is not None}
    seed_acts = {a for a in acts if a[0] is not None}
    wide = set()
    for uid, img in users:
        rs = [r for r in wide_rounds if uid is not None and r[0] == uid]
        if not rs:
            wide.add((uid, img) + (None,) * 8)
        for r in rs:
            as_ = [a for a in wide_acts if r[1] is not None and a[0] == r[1] and a[1] == uid]
            if not as_:
                wide.add((uid, img, r[1], r[2], r[3], r[4]) + (None,) * 4)
            for a in as_:
                xs = [x for x in wide_answers if a[1] is not None and a[2] is not None and x[0] == a[1] and x[1] == a[2]]
                if not xs:
                    wide.add((uid, img, r[1], r[2], r[3], r[4], a[2], a[3], None, None))
                for x in xs:
                    wide.add((uid, img, r[1], r[2], r[3], r[4], a[2], a[3], x[2], x[3]))
    answers = {(w[6], w[0], w[8], w[9], w[5]) for w in wide if w[0] is not None and w[6] is not None and w[9] is not None}
    return {"users": seed_users, "rounds": seed_rounds, "activities": seed_acts, "wide": wide, "answers": answers}
