"""Builders for small nested session rows used by the tests."""

from __future__ import annotations

import datetime as dt

from leadlens import schemas


def hit(action, *skus, page="/"):
    return {
        "hitNumber": 1,
        "time": 0,
        "type": "PAGE",
        "page": {"pagePath": page},
        "eCommerceAction": {"action_type": action, "step": 1},
        "product": [{"productSKU": s, "v2ProductName": None, "productPrice": None, "productQuantity": None} for s in skus],
    }


def session(visitor, visit_id, day="2017-04-10", start=None, pageviews=None, seconds=None,
            transactions=None, bounces=None, revenue=None, hits=None, device="desktop", source="google",
            medium="organic", exported=None):
    date = dt.date.fromisoformat(day)
    start = start if start is not None else visit_id
    return {
        "session_date": date,
        "fullVisitorId": visitor,
        "visitId": visit_id,
        "visitNumber": 1,
        "visitStartTime": start,
        "totals": {
            "visits": 1,
            "hits": None,
            "pageviews": pageviews,
            "timeOnSite": seconds,
            "bounces": bounces,
            "transactions": transactions,
            "transactionRevenue": revenue,
            "newVisits": None,
        },
        "device": {"deviceCategory": device, "browser": None, "operatingSystem": None},
        "trafficSource": {"source": source, "medium": medium, "campaign": None},
        "hits": hits,
        "exported_at": exported or dt.datetime(2017, 5, 2, 0, 0, 0),
    }


def frame(spark, rows):
    ordered = [tuple(r[f.name] for f in schemas.SESSIONS.fields) for r in rows]
    return spark.createDataFrame(_as_rows(ordered), schemas.SESSIONS)


def _as_rows(rows):
    out = []
    for r in rows:
        totals = r[5]
        out.append(
            (
                r[0], r[1], r[2], r[3], r[4],
                tuple(totals[k] for k in ("visits", "hits", "pageviews", "timeOnSite", "bounces",
                                          "transactions", "transactionRevenue", "newVisits")),
                tuple(r[6][k] for k in ("deviceCategory", "browser", "operatingSystem")),
                tuple(r[7][k] for k in ("source", "medium", "campaign")),
                None if r[8] is None else [
                    (h["hitNumber"], h["time"], h["type"], (h["page"]["pagePath"],),
                     (h["eCommerceAction"]["action_type"], h["eCommerceAction"]["step"]),
                     [(p["productSKU"], p["v2ProductName"], p["productPrice"], p["productQuantity"]) for p in h["product"]])
                    for h in r[8]
                ],
                r[9],
            )
        )
    return out
