"""Plain-Python model of every query, written from the query descriptions.

It works row by row on Parquet rows loaded with pyarrow and shares no code
with the library, so agreement between the two is a meaningful check.
"""

import html
import json
import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import regex

TOKEN = regex.compile(r"[\p{L}\p{N}']+")


def load(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


# ---------------------------------------------------------------- feed


def statuses(feed):
    return [r for r in feed if r["event"] == "update" and r["status"] is not None]


def strip_tags(c):
    return None if c is None else re.sub(r"<[^<]+?>", "", c)


def _match_tag(s, i):
    """End index (exclusive) of markup starting at s[i] == '<', or None."""
    low = s[i : i + 8].lower()
    for name in ("script", "style"):
        if low.startswith("<" + name) and (len(s) == i + 1 + len(name) or not (s[i + 1 + len(name)].isalnum() or s[i + 1 + len(name)] == "_")):
            m = re.compile(r"</" + name + r"\s*>", re.I).search(s, i)
            if m:
                return m.end()
            break
    if s.startswith("<!--", i):
        j = s.find("-->", i + 4)
        if j >= 0:
            return j + 3
    if i + 1 < len(s) and (s[i + 1].isascii() and s[i + 1].isalpha() or s[i + 1] in "/!?"):
        j = i + 2
        while j < len(s):
            ch = s[j]
            if ch == ">":
                return j + 1
            if ch in "\"'":
                k = s.find(ch, j + 1)
                if k < 0:
                    return None
                j = k + 1
                continue
            j += 1
    return None


def _unicode_strip(t):
    return re.sub(r"^\s+|\s+$", "", t)


def html_to_text(c):
    if not c:
        return ""
    pieces, buf, i = [], [], 0
    while i < len(c):
        if c[i] == "<":
            end = _match_tag(c, i)
            if end is not None:
                pieces.append("".join(buf))
                buf = []
                i = end
                continue
        buf.append(c[i])
        i += 1
    pieces.append("".join(buf))
    out = []
    for p in pieces:
        t = _unicode_strip(html.unescape(p))
        if t:
            out.append(t)
    return " ".join(out)


def display_text(c):
    return "[No text]" if c is None or c == "" else strip_tags(c)


def preview(text, n):
    return (text or "")[:n] + "..."


ISO_DT = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-]\d{2}(?::?\d{2})?)$")
ISO_D = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_datetime(t):
    return parse_instant(t) if t is not None and ISO_DT.match(t) else None


def parse_instant(t):
    if t is None:
        return None
    m = ISO_DT.match(t)
    try:
        if m:
            hms = m.group(2)
            frac = ""
            if "." in hms:
                hms, frac = hms.split(".")
            if len(hms) == 5:
                hms += ":00"
            z = m.group(3)
            if z == "Z":
                z = "+00:00"
            elif len(z) == 3:
                z += ":00"
            elif len(z) == 5:
                z = z[:3] + ":" + z[3:]
            base = datetime.fromisoformat(f"{m.group(1)}T{hms}{z}")
            micros = int((frac + "000000")[:6]) if frac else 0
            return (base + timedelta(microseconds=micros)).astimezone(timezone.utc)
        if ISO_D.match(t):
            return datetime.fromisoformat(t).replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return None


def rich_time(t):
    d = parse_instant(t)
    return "None" if d is None else str(d)


def compact_time(t):
    d = parse_instant(t)
    return None if d is None else d.isoformat()


def tag_names(tags):
    if tags is None:
        return []
    return [None if t is None else t["name"] for t in tags]


def reject_reason(s):
    if s is None or s["id"] is None:
        return "null_id"
    if s["account"] is None:
        return "null_account"
    if s["tags"] is None:
        return "null_tags"
    if any(t is None for t in s["tags"]):
        return "null_tag_element"
    return None


def has_tag(s, tag):
    if s is None or s["tags"] is None:
        return False
    return any(t is not None and t["name"] is not None and t["name"].lower() == tag.lower() for t in s["tags"])


def rich_record(r, tag):
    s = r["status"]
    reb = s["reblog"]
    return {
        "seq": r["seq"],
        "id": s["id"],
        "created_at": rich_time(s["created_at"]),
        "lang": (s["language"] or "").lower(),
        "account_acct": s["account"]["acct"],
        "account_display_name": s["account"]["display_name"],
        "reblog": reb is not None and re.sub(r"\s", "", reb) != "{}",
        "sensitive": bool(s["sensitive"]),
        "tags": tag_names(s["tags"]),
        "content_text": html_to_text(s["content"]),
        "hashtag_tracked": tag.lower(),
    }


def normalize_statuses(feed, tag="Science"):
    return [rich_record(r, tag) for r in feed if r["event"] == "update" and reject_reason(r["status"]) is None]


def tracked(feed, tag="Science"):
    return [
        rich_record(r, tag)
        for r in feed
        if r["event"] == "update" and has_tag(r["status"], tag) and reject_reason(r["status"]) is None
    ]


def compact(feed):
    out = []
    for r in feed:
        s = r["status"]
        if r["event"] != "update" or s is None or s["account"] is None:
            continue
        if not s["tags"] or any(t is None for t in s["tags"]):
            continue
        out.append(
            {
                "seq": r["seq"],
                "user": s["account"]["username"],
                "content": s["content"],
                "hashtags": tag_names(s["tags"]),
                "timestamp": compact_time(s["created_at"]),
            }
        )
    return out


# ---------------------------------------------------------------- topic


def _text_field(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_object(value):
    if value is None:
        return None
    try:
        o = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return o if isinstance(o, dict) else None


def undecodable_reason(value):
    if value is None:
        return "null"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed"
    if text.strip(" \t\r\n") == "":
        return "empty"
    try:
        o = json.loads(text)
    except ValueError:
        return "malformed"
    return None if isinstance(o, dict) else "not_object"


def decode_compact(value):
    o = parse_object(value) or {}
    h = o.get("hashtags")
    hashtags = [None if e is None else _text_field(e) for e in h] if isinstance(h, list) else None
    return {
        "user": _text_field(o.get("user")),
        "content": _text_field(o.get("content")),
        "hashtags": hashtags,
        "timestamp": _text_field(o.get("timestamp")),
    }


def tagged_rows(topic):
    out = []
    for m in topic:
        d = decode_compact(m["value"])
        for i, h in enumerate(d["hashtags"] or []):
            out.append(dict(offset=m["offset"], tag_pos=i, hashtag=h, **d))
    return out


def counts_first(rows, key_fn, order=("offset", "tag_pos")):
    agg = {}
    for r in rows:
        k = key_fn(r)
        pos = (r[order[0]], r[order[1]])
        if k in agg:
            c, first = agg[k]
            agg[k] = (c + 1, min(first, pos))
        else:
            agg[k] = (1, pos)
    return agg


def top_k(agg, k):
    items = sorted(agg.items(), key=lambda kv: (-kv[1][0], kv[1][1]))[:k]
    return [(i + 1, name, c) for i, (name, (c, _)) in enumerate(items)]


# ---------------------------------------------------------------- sentiment


def lexicon(data_dir):
    return {r["word"].lower(): r for r in load(data_dir, "lexicon")}


def _neg(tok, lex):
    if tok is None:
        return False
    e = lex.get(tok)
    return (e is not None and e["kind"] == "negator") or tok.endswith("n't")


def _mod(tok, lex):
    e = lex.get(tok) if tok is not None else None
    return e if e is not None and e["kind"] == "modifier" else None


def mean_scores(text, lex):
    toks = [t.lower() for t in TOKEN.findall(text or "")]
    ps, ss = [], []
    for i, t in enumerate(toks):
        e = lex.get(t)
        if e is None or e["kind"] != "term" or e["polarity"] is None:
            continue
        p, s = e["polarity"], e["subjectivity"] or 0.0
        prev1 = toks[i - 1] if i >= 1 else None
        prev2 = toks[i - 2] if i >= 2 else None
        m = _mod(prev1, lex)
        if m is not None:
            p = max(-1.0, min(1.0, p * m["intensity"]))
            s = max(0.0, min(1.0, s * m["intensity"]))
        if _neg(prev1, lex) or (m is not None and _neg(prev2, lex)):
            p = p * -0.5
        ps.append(p)
        ss.append(s)
    if not ps:
        return 0.0, 0.0
    return sum(ps) / len(ps), sum(ss) / len(ss)


def _upper(t):
    return t == t.upper() and t != t.lower()


def valence_scores(text, lex):
    orig = TOKEN.findall(text or "")
    toks = [t.lower() for t in orig]
    if not toks:
        return 0.0, 0.0
    any_not_upper = any(not _upper(t) for t in orig)
    but = toks.index("but") if "but" in toks else -1
    vs = []
    for i, t in enumerate(toks):
        e = lex.get(t)
        if e is None or e["kind"] != "term" or e["valence"] is None:
            continue
        v = e["valence"]
        sign = (v > 0) - (v < 0)
        if _upper(orig[i]) and any_not_upper:
            v += sign * 0.733
        for d, w in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0:
                m = _mod(toks[i - d], lex)
                if m is not None:
                    v += sign * (0.293 * w if m["intensity"] >= 1 else -0.293 * w)
        for d in (1, 2, 3):
            if i - d >= 0 and _neg(toks[i - d], lex):
                v *= -0.74
        if but >= 0:
            if i < but:
                v *= 0.5
            elif i > but:
                v *= 1.5
        vs.append(v)
    s = sum(vs)
    excl = min((text or "").count("!"), 4)
    e = 0.292 * excl if s != 0 else 0.0
    s2 = s + (e if s > 0 else -e if s < 0 else 0.0)
    compound = s2 / math.sqrt(s2 * s2 + 15)
    z = len(toks) - len(vs)
    neu = z / (z + sum(abs(v) + 1 for v in vs) + e)
    return compound, neu


def label(p, t):
    if p is None or p != p:
        return "neutral"
    r = round(p, 9)
    return "positive" if r > t else "negative" if r < -t else "neutral"


def content_polarity(content, lex):
    if content is None or content == "":
        return 0.0
    return mean_scores(strip_tags(content), lex)[0]


def analyze(text, lex, scorer="mean"):
    if not text:
        return 0.0, 0.0, "neutral"
    p, s = mean_scores(text, lex) if scorer == "mean" else valence_scores(text, lex)
    return p, s, label(p, 0.1)


def report(acct, text, lab, p):
    return f"👤 {acct} | 📝 {str(text)[:60] if text is not None else 'None'}... | 📊 Sentiment: {lab} ({p:.2f})"


# ---------------------------------------------------------------- windows


def hour_start(d):
    return d.replace(minute=0, second=0, microsecond=0)


def day_start(d):
    return d.replace(hour=0, minute=0, second=0, microsecond=0)


def group_count(items):
    return dict(Counter(items))


def default_dict_list():
    return defaultdict(list)
