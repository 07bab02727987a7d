"""Brute-force span rules in plain Python (json + datetime), for comparisons."""

import datetime as dt
import json
import re

import pandas as pd

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$")


def parse_time(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    t = dt.datetime.fromisoformat(s.replace("z", "Z"))
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else None


def classify(payload):
    """(reason or None, fields dict) for one payload."""
    try:
        o = json.loads(payload) if payload is not None else None
    except ValueError:
        return "not_object", None
    if not isinstance(o, dict):
        return "not_object", None
    tid, sid, svc = o.get("trace_id"), o.get("span_id"), o.get("service")
    if not (isinstance(tid, str) and tid and isinstance(sid, str) and sid and isinstance(svc, str)):
        return "missing_field", None
    st, en = parse_time(o.get("start_time")), parse_time(o.get("end_time"))
    if st is None or en is None or en < st:
        return "bad_time", None

    def s(k):
        v = o.get(k)
        return v if isinstance(v, str) else None

    def i(k):
        v = o.get(k)
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    return None, dict(trace_id=tid, span_id=sid, parent_span_id=s("parent_span_id"), name=s("name"), service=svc,
                      status_code=s("status_code"), model=s("model"), start_time=st, end_time=en,
                      duration_ms=(en - st) / dt.timedelta(milliseconds=1),
                      input_tokens=i("input_tokens"), output_tokens=i("output_tokens"))


def messages(lake):
    df = pd.read_parquet(f"{lake}/span_messages.parquet").sort_values(["message_id", "delivery_attempt"])
    out = {}
    for r in df.itertuples():
        m = out.setdefault(r.message_id, dict(payload=r.payload, publish_time=r.publish_time, attempts=set(), rows=0))
        m["attempts"].add(r.delivery_attempt)
        m["rows"] += 1
    for mid, m in out.items():
        m["reason"], m["span"] = classify(m["payload"])
        m["publish_time"] = m["publish_time"].tz_convert("UTC").tz_localize(None).to_pydatetime()
    return out


def spans(lake):
    kept = {}
    for mid, m in sorted(messages(lake).items()):
        if m["reason"] is None:
            key = (m["span"]["trace_id"], m["span"]["span_id"])
            if key not in kept:
                kept[key] = dict(m["span"], message_id=mid, publish_time=m["publish_time"])
    return kept
