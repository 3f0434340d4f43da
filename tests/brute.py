"""Plain-Python versions of the click-map rules, used as independent oracles.

They follow the documented rules step by step on single values with the
standard library (``html.parser`` and ``urllib.parse``), so the Spark jobs can
be compared with them row by row on small tables.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import unquote, urlparse

KEPT = ["id", "utm_source", "utm_medium", "utm_campaign"]


def url_key(url):
    if url is None:
        return None
    try:
        p = urlparse(url)
    except ValueError:
        return url
    scheme = p.scheme.lower()
    netloc = p.netloc.lower().lstrip("w.")
    path = re.sub(r";[^/]*$", "", p.path + (";" + p.params if p.params else "")).rstrip("/")
    seen = {}
    for piece in p.query.split("&"):
        if "=" not in piece:
            continue
        name, value = piece.split("=", 1)
        if not value:
            continue
        name = unquote(name.replace("+", " "))
        value = unquote(value.replace("+", " "))
        if name in KEPT and name not in seen:
            seen[name] = value
    query = "&".join(f"{k}={v}" for k, v in seen.items())
    out = (scheme + ":" if scheme else "") + ("//" + netloc if netloc else "") + path
    return out + ("?" + query if query else "")


def link_host(url):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", url)
    return m.group(1).lower().replace("www.", "") if m else ""


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = None
            found = False
            for k, v in attrs:
                if k == "href":
                    found, href = True, v
            if found:
                self.hrefs.append("" if href is None else href)

    handle_startendtag = handle_starttag


def hrefs(html):
    if not html:
        return []
    p = _Anchors()
    p.feed(html)
    p.close()
    return p.hrefs


def _nan_free(x):
    return x


def campaigns(pages):
    """pages: iterable of dicts with fetched_at, page_offset, campaigns."""
    best = {}
    for p in pages:
        for pos, c in enumerate(p["campaigns"] or []):
            if c is None or c["id"] is None:
                continue
            rank = (p["fetched_at"], p["page_offset"], pos)
            title = (c["settings"] or {}).get("title") if c["settings"] is not None else None
            if c["id"] not in best or rank > best[c["id"]][0]:
                best[c["id"]] = (rank, title, c["send_time"])
    return {cid: (t, s) for cid, (_, t, s) in best.items()}


def latest_entries(click_pages):
    """campaign_id -> list of (seq, entry dict) of its newest fetch."""
    newest = {}
    for p in click_pages:
        newest[p["campaign_id"]] = max(newest.get(p["campaign_id"], p["fetched_at"]), p["fetched_at"])
    seen = set()
    out = {}
    for p in click_pages:
        if p["fetched_at"] != newest[p["campaign_id"]]:
            continue
        k = (p["campaign_id"], p["fetched_at"], p["page_offset"])
        if k in seen:
            continue
        seen.add(k)
        for pos, e in enumerate(p["urls_clicked"] or []):
            out.setdefault(p["campaign_id"], []).append((p["page_offset"] + pos, e))
    for v in out.values():
        v.sort(key=lambda t: t[0])
    return out


def collapse(entries):
    """list of (seq, entry) -> {key: (first_seq, last entry)} in first-seq order."""
    d = {}
    for seq, e in entries:
        if e["url"] is None:
            continue
        k = url_key(e["url"])
        if k in d:
            d[k] = (d[k][0], e)
        else:
            d[k] = (seq, e)
    return d


def kept_links(html, blocked):
    out, seen = [], set()
    for idx, h in enumerate(hrefs(html)):
        if h.startswith("*|") or h.lower().startswith("mailto:") or link_host(h) in blocked:
            continue
        if h in seen:
            continue
        seen.add(h)
        out.append((idx, h))
    return out


def match(link_key, collapsed):
    """(kind, first_seq, entry) for one link key."""
    if link_key in collapsed:
        fs, e = collapsed[link_key]
        return "exact", fs, e
    best = None
    for k, (fs, e) in collapsed.items():
        if link_key in k or k in link_key:
            if best is None or fs < best[0]:
                best = (fs, e)
    if best:
        return "fuzzy", best[0], best[1]
    return None, None, None


def click_map(pages, html_rows, click_pages, blocked, selected=None):
    """The click map as a list of 8-tuples (``selected``: campaign ids to build)."""
    camps = campaigns(pages)
    bodies = {r["campaign_id"]: (r["html"] or "") for r in html_rows}
    reports = latest_entries(click_pages)
    rows = []
    for cid, (title, _send) in camps.items():
        if selected is not None and cid not in selected:
            continue
        if not bodies.get(cid):
            continue
        col = collapse(reports.get(cid, []))
        for order, (_idx, url) in enumerate(kept_links(bodies[cid], blocked), start=1):
            _kind, _fs, e = match(url_key(url), col)
            vals = [(e or {}).get(m) for m in ("total_clicks", "unique_clicks", "click_percentage",
                                               "unique_click_percentage")]
            vals = [0 if v is None and i < 2 else (0.0 if v is None else v) for i, v in enumerate(vals)]
            rows.append((cid, "N/A" if title is None else title, order, url, *vals))
    return rows
