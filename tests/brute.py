"""Plain-Python versions of the jobs' semantics, used to cross-check the Spark plans on real tables."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

_NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_ASCII_SPACE = " \t\n\r\x0b\x0c"


def assemble(pages, sep="\n", collapse=False):
    """pages: iterable of (doc_id, page_no, text) -> {doc_id: (text, n_pages)}."""
    by_doc = {}
    for doc, page, text in pages:
        if page is None:
            continue
        by_doc.setdefault(doc, {})[page] = text or ""
    out = {}
    for doc, pg in by_doc.items():
        text = sep.join(pg[k] for k in sorted(pg))
        if collapse:
            text = re.sub(r"\s+", " ", text).strip()
        out[doc] = (text, len(pg))
    return out


def split_entries(content):
    """Splits at commas whose next parenthesis character is not ')'."""
    pieces, start = [], 0
    for i, ch in enumerate(content):
        if ch == ",":
            nxt = re.search(r"[()]", content[i + 1:])
            if not (nxt and nxt.group() == ")"):
                pieces.append(content[start:i])
                start = i + 1
    pieces.append(content[start:])
    return pieces


def parse_measure(text, thousands=False):
    if text is None:
        return None
    core = text.strip(_ASCII_SPACE)
    if thousands and re.fullmatch(r"[+-]?[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?", core):
        core = core.replace(",", "")
    if not _NUMBER.fullmatch(core):
        return None
    try:
        return Decimal(core)
    except InvalidOperation:
        return None


WANTED = {"Category A": 1, "Category B": 2, "Category E": 3}


def fact(bid_rows, notebook=False, thousands=False):
    """bid_rows: (record_id, month, bidding_no, vehicle_class, quota, success, received, premium)."""
    groups = {}
    for r in bid_rows:
        cid = WANTED.get(r[3])
        if cid is None:
            continue
        vals = [parse_measure(v, thousands) for v in r[4:8]]
        if vals[3] is None and not notebook:
            continue
        key = (int(r[1].replace("-", "")), cid)
        g = groups.setdefault(key, [Decimal(0), Decimal(0), Decimal(0), []])
        for i in range(3):
            if vals[i] is not None:
                g[i] += vals[i]
        if vals[3] is not None:
            g[3].append(vals[3])
    out = []
    for n, key in enumerate(sorted(groups), 1):
        q, s, rcv, prem = groups[key]
        mean = float(sum(prem) / len(prem)) if prem else None
        sums = (float(q), float(s), float(rcv)) if notebook else (int(q), int(s), int(rcv))
        out.append((n, *key, *sums, mean))
    return out


def status(body):
    if body is None:
        return "corrupt", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "corrupt", None
    if not isinstance(doc, dict):
        return "corrupt", None
    if doc.get("success") is not True:
        return "failed", doc
    res = doc.get("result")
    if not isinstance(res, dict) or not isinstance(res.get("records"), list):
        return "no_records", doc
    return ("empty" if not res["records"] else "ok"), doc


def render(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def flatten(responses):
    """responses: (response_id, body) -> flattened record tuples of 'ok' responses."""
    out = []
    for rid, body in responses:
        st, doc = status(body)
        if st != "ok":
            continue
        for pos, rec in enumerate(doc["result"]["records"], 1):
            rec = rec if isinstance(rec, dict) else {}
            src = rec.get("source") if isinstance(rec.get("source"), dict) else {}
            out.append((rid, pos, int(rec["_id"]) if rec.get("_id") is not None else None,
                        *[render(rec.get(k)) for k in
                          ("month", "bidding_no", "vehicle_class", "quota", "bids_success",
                           "bids_received", "premium", "remarks")],
                        render(src.get("office")), render(src.get("batch"))))
    return out


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "number"


def key_profiles(bodies):
    """bodies -> ({(level, key): occurrences}, {(field, json_type): occurrences})."""
    keys, types = {}, {}

    def bump(d, k):
        d[k] = d.get(k, 0) + 1

    for body in bodies:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for k in doc:
            bump(keys, ("envelope", k))
        res = doc.get("result")
        if isinstance(res, dict):
            for k in res:
                bump(keys, ("result", k))
            recs = res.get("records")
            if isinstance(recs, list):
                for rec in recs:
                    if isinstance(rec, dict):
                        for k, v in rec.items():
                            bump(keys, ("record", k))
                            bump(types, (k, json_type(v)))
    return keys, types
