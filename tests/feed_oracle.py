"""Brute-force feed parsing with Python's strict XML parser, for comparisons."""

import re
import xml.etree.ElementTree as ET

import pandas as pd

ATOM = "{http://www.w3.org/2005/Atom}"
WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def strip(s):
    return s.strip(WS)


def paper_id(entry_id):
    tail = entry_id.split("/abs/")[-1]
    return re.sub(r"v[0-9]+$", "", tail)


def version(entry_id):
    m = re.search(r"v([0-9]+)$", entry_id.split("/abs/")[-1])
    return int(m.group(1)) if m else None


def classify(row):
    """(reason or None, list of (id, title)) for one response row."""
    if row.http_status != 200:
        return f"http_{row.http_status}", None
    body = row.body
    if body is None or body == "":
        return "malformed_xml", None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "malformed_xml", None
    if root.tag != ATOM + "feed":
        return "malformed_xml", None
    entries = []
    for e in root.findall(ATOM + "entry"):
        i, t = e.findtext(ATOM + "id"), e.findtext(ATOM + "title")
        if not i or not t:
            return "missing_field", None
        entries.append((i, t))
    return None, entries


def entries(lake):
    df = pd.read_parquet(f"{lake}/feed_responses.parquet")
    out = []
    for row in df.itertuples():
        reason, ents = classify(row)
        if reason:
            continue
        cap = 3 if pd.isna(row.max_results) else int(row.max_results)
        for pos, (i, t) in enumerate(ents):
            eid = strip(i)
            pid = paper_id(eid)
            out.append(dict(response_id=row.response_id, pos=pos, entry_id=eid, paper_id=pid,
                            version=version(eid), title=strip(t).replace("\n", " "),
                            download_url=f"https://arxiv.org/pdf/{pid}.pdf", in_cap=pos < cap,
                            keyword=row.keyword, fetched_at=row.fetched_at))
    return out


def rejects(lake):
    df = pd.read_parquet(f"{lake}/feed_responses.parquet")
    return {row.response_id: classify(row)[0] for row in df.itertuples() if classify(row)[0]}
