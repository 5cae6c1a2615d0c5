"""Helpers to compare rows that carry rating JSON: payloads are parsed, not
compared as bytes."""

from __future__ import annotations

import json


def parsed_rows(df) -> set[tuple]:
    out = set()
    for r in df.collect():
        d = r.asDict()
        payload = d.pop("payload", None)
        if payload is not None:
            doc = json.loads(payload)
            d["payload"] = tuple(sorted(doc.items()))
        out.add(tuple(sorted(d.items())))
    return out


def assert_payload_consistent(df) -> None:
    """Every payload has exactly the four keys, equal to the row's columns."""
    for r in df.collect():
        doc = json.loads(r["payload"])
        assert doc == {
            "userTs": r["user_ts"],
            "chnName": r["channel"],
            "albumId": r["album_id"],
            "audienceRatingPercent": r["rating"],
        }, (r, doc)
