"""Row-by-row Python versions of the load rules, used as an independent check."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

from martkit.sources.landed import ENTITIES


def clean(v):
    if v is None:
        return None
    t = v.strip(" ")
    return None if t in ("NULL", "null", "") else t


def _ts(t):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?", t)
    if m:
        y, mo, d, h, mi, s, frac = m.groups()
    else:
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})", t)
        if not m:
            return None
        mo, d, y, h, mi, s = m.groups()
        frac = None
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def _date(t):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", t)
    if m:
        y, mo, d = m.groups()
    else:
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})", t)
        if not m:
            return None
        mo, d, y = m.groups()
    try:
        return dt.date(int(y), int(mo), int(d))
    except ValueError:
        return None


def _dec(t, p, s):
    if not re.fullmatch(rf"-?\d+(\.\d{{1,{s}}})?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal(1).scaleb(-s))
    except InvalidOperation:
        return None
    return v if len(v.as_tuple().digits) <= p and abs(v) < Decimal(10) ** (p - s) else None


def _int(t):
    if not re.fullmatch(r"-?\d+", t):
        return None
    v = int(t)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def _bool(t):
    low = t.lower()
    if low in ("true", "t", "yes", "y", "on", "1"):
        return True
    if low in ("false", "f", "no", "n", "off", "0"):
        return False
    return None


def convert_row(entity, row):
    """(typed values, None) for an accepted row or (None, (field, reason, value)) for a rejected one."""
    out = []
    for f in ENTITIES[entity]:
        raw = row[f.name]
        c = clean(raw)
        if c is None:
            out.append(None)
            continue
        if f.limit is not None and len(c) > f.limit:
            return None, (f.name, "length", raw.strip(" "))
        v = {"text": lambda x: x, "timestamp": _ts, "date": _date, "integer": _int, "boolean": _bool,
             "decimal": lambda x: _dec(x, f.precision, f.scale)}[f.kind](c)
        if v is None:
            return None, (f.name, "format", raw.strip(" "))
        out.append(v)
    return out, None


def load(folder, entity):
    rows = pq.read_table(f"{folder}/landed_{entity}.parquet").to_pylist()
    acc, rej = [], []
    for r in rows:
        vals, bad = convert_row(entity, r)
        if bad is None:
            acc.append((*vals, r["_file"], r["_arrived_at"]))
        else:
            rej.append((entity, clean(r[ENTITIES[entity][0].name]), *bad, r["_file"]))
    return acc, rej


def accepted_frame(folder, entity):
    """Accepted rows as a pandas DataFrame with ``_file`` and ``_arrived_at``."""
    import pandas as pd
    names = [f.name for f in ENTITIES[entity]] + ["_file", "_arrived_at"]
    return pd.DataFrame(load(folder, entity)[0], columns=names)


def scd2_sequential(frame, key, tracked, open_end=dt.datetime(9999, 12, 31)):
    """Merge daily batches one at a time into a history, as a scheduled job would."""
    rows = frame[frame[key].notna()].copy()
    rows["_day"] = rows["_arrived_at"].dt.date
    history = []          # dicts
    current = {}          # key -> index in history
    for day, batch in sorted(rows.groupby("_day"), key=lambda x: x[0]):
        now = batch["_arrived_at"].max().to_pydatetime()
        latest = {}
        for r in batch.to_dict("records"):
            k = r[key]
            order = (r["updated_at"] is not None and r["updated_at"] == r["updated_at"], r["updated_at"], r["_file"])
            if k not in latest or _order_key(r) > _order_key(latest[k]):
                latest[k] = r
        for k, r in latest.items():
            vals = tuple(_none(r[t]) for t in tracked)
            if k in current:
                cur = history[current[k]]
                if tuple(cur[t] for t in tracked) == vals:
                    continue
                cur.update(valid_to=now, is_current=False, updated_at=now)
            history.append({key: k, **dict(zip(tracked, vals)), "valid_from": now, "valid_to": open_end,
                            "is_current": True, "created_at": now, "updated_at": now})
            current[k] = len(history) - 1
    return history


def _none(v):
    try:
        import pandas as pd
        if v is pd.NaT or (isinstance(v, float) and v != v):
            return None
    except ImportError:
        pass
    return v


def _order_key(r):
    u = _none(r["updated_at"])
    return (u is not None, u or dt.datetime.min, r["_file"])
