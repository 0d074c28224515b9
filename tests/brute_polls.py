"""A sequential, pure-Python statement of the poll merge, to test the Spark operators.

It reads the tables with pyarrow and folds sightings one at a time, in
arrival order, exactly as a single-threaded poller would.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

COMPARED = [
    "creative_body", "creative_link_caption", "creative_link_description", "creative_link_title",
    "currency", "snapshot_url", "page_id", "page_name", "funding_entity",
    "spend_lower", "spend_upper", "impressions_lower", "impressions_upper",
]
PREFIX = "https://adarchive.example/library/?id="


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _int(text):
    if text is None:
        return None
    t = str(text).strip()
    if re.fullmatch(r"[+-]?\d+", t):
        v = int(t)
        return v if -2**63 <= v < 2**63 else None
    return None


def _float(text):
    if text is None:
        return None
    try:
        return float(str(text).strip())
    except ValueError:
        return None


def _ts(text):
    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(str(text)[:19])
    except ValueError:
        return None


def _key(v):
    return tuple((x is None, x if x is not None else 0) for x in v)


def counted_pages(pages):
    best = {}
    for p in pages:
        k = (p["batch_id"], p["term"], p["page_no"])
        if k not in best or p["landing_id"] < best[k]["landing_id"]:
            best[k] = p
    return list(best.values())


def sightings(pages, poll=None):
    out = []
    for p in counted_pages(pages):
        if poll is not None and p["batch_id"] != poll:
            continue
        body = json.loads(p["body"])
        data = body.get("data") if isinstance(body, dict) else None
        for pos, ad in enumerate(data or []):
            url = ad.get("ad_snapshot_url")
            m = re.search(r"id=(\d+)&", url) if url is not None else None
            ad_id = _int(m.group(1)) if m else None
            if ad_id is None:
                continue
            spend, imp = ad.get("spend") or {}, ad.get("impressions") or {}
            out.append({
                "batch_id": p["batch_id"], "term": p["term"], "fetched_at": p["fetched_at"],
                "order": (p["term_no"], p["page_no"], pos), "landing_id": p["landing_id"], "position": pos,
                "id": ad_id,
                "creation_time": _ts(ad.get("ad_creation_time")),
                "creative_body": ad.get("ad_creative_body"),
                "creative_link_caption": ad.get("ad_creative_link_caption"),
                "creative_link_description": ad.get("ad_creative_link_description"),
                "creative_link_title": ad.get("ad_creative_link_title"),
                "delivery_start_time": _ts(ad.get("ad_delivery_start_time")),
                "delivery_stop_time": _ts(ad.get("ad_delivery_stop_time")),
                "currency": ad.get("currency"), "snapshot_url": PREFIX + str(ad_id),
                "page_id": ad.get("page_id"), "page_name": ad.get("page_name"),
                "funding_entity": ad.get("funding_entity"),
                "spend_lower": _int(spend.get("lower_bound")), "spend_upper": _int(spend.get("upper_bound")),
                "impressions_lower": _int(imp.get("lower_bound")), "impressions_upper": _int(imp.get("upper_bound")),
                "regions": [(e.get("region"), _float(e.get("percentage"))) for e in (ad.get("region_distribution") or [])],
                "demographics": [(e.get("age"), e.get("gender"), _float(e.get("percentage")))
                                 for e in (ad.get("demographic_distribution") or [])],
            })
    out.sort(key=lambda s: (s["batch_id"], s["order"]))
    return out


def current_lists(share_rows, cols):
    by_ad = {}
    for r in share_rows:
        by_ad.setdefault(r["ad_id"], []).append(r)
    out = {}
    for ad, rs in by_ad.items():
        top = max((r["batch_id"] for r in rs if r["batch_id"] is not None), default=None)
        out[ad] = sorted([tuple(r[c] for c in cols) for r in rs if r["batch_id"] == top], key=_key)
    return out


class Archive:
    """Mutable in-memory archive: ads by id and share rows."""

    def __init__(self, root):
        self.ads = {r["id"]: r for r in rows(root, "ads")}
        self.regions = rows(root, "ad_regions")
        self.demographics = rows(root, "ad_demographics")
        self.polls = {r["id"]: r for r in rows(root, "polls")}
        self.pages = rows(root, "ad_pages")

    def _value(self, ad_id):
        ad = self.ads.get(ad_id)
        if ad is None:
            return None
        reg = current_lists([r for r in self.regions if r["ad_id"] == ad_id], ["region", "percentage"])
        dem = current_lists([r for r in self.demographics if r["ad_id"] == ad_id], ["age", "gender", "percentage"])
        return tuple(ad[c] for c in COMPARED) + (tuple(reg.get(ad_id, [])), tuple(dem.get(ad_id, [])))

    @staticmethod
    def _sighting_value(s):
        return tuple(s[c] for c in COMPARED) + (
            tuple(sorted(s["regions"], key=_key)), tuple(sorted(s["demographics"], key=_key)))

    def classify(self, poll):
        """Statuses of the poll's sightings and the survivors, without changing the archive."""
        last = {}
        statuses, surv = {}, {}
        for s in sightings(self.pages, poll):
            prev = last.get(s["id"], self._value(s["id"]) if s["id"] not in last else None)
            v = self._sighting_value(s)
            status = "new" if prev is None else ("unchanged" if prev == v else "changed")
            statuses[(s["landing_id"], s["position"])] = (s["id"], status)
            last[s["id"]] = v
            if status != "unchanged":
                surv[s["id"]] = s
        return statuses, surv

    def upsert(self, poll):
        _, surv = self.classify(poll)
        for ad_id, s in surv.items():
            row = {c: s[c] for c in ["id", "creation_time", "delivery_start_time", "delivery_stop_time", *COMPARED]}
            row.update(capture_date_time=s["fetched_at"], batch_id=poll, active=None, became_inactive=None)
            self.ads[ad_id] = row
            self.regions = [r for r in self.regions if r["ad_id"] != ad_id] + [
                {"ad_id": ad_id, "region": a, "percentage": b, "batch_id": poll} for a, b in s["regions"]]
            self.demographics = [r for r in self.demographics if r["ad_id"] != ad_id] + [
                {"ad_id": ad_id, "age": a, "gender": g, "percentage": p, "batch_id": poll}
                for a, g, p in s["demographics"]]
        return surv

    def sweep(self, poll):
        info = self.polls.get(poll)
        errors = any(
            isinstance(json.loads(p["body"]), dict) and json.loads(p["body"]).get("error") is not None
            for p in counted_pages(self.pages) if p["batch_id"] == poll)
        if not info or not info["active_only"] or errors:
            return
        seen = {s["id"] for s in sightings(self.pages, poll)}
        for ad_id, ad in self.ads.items():
            if ad_id in seen:
                ad.update(active=True, batch_id=poll)
            elif ad["active"] is not False:
                ad.update(active=False, became_inactive=info["start_time"], batch_id=poll)

    def apply_all(self):
        mark = max((r["batch_id"] for r in self.ads.values()), default=0)
        for poll in sorted({p["batch_id"] for p in self.pages if p["batch_id"] > mark}):
            self.upsert(poll)
            self.sweep(poll)
