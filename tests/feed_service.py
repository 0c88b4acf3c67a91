"""A stand-in for the out-of-stock feed service, answering from memory.

The token, credentials and records are made up for the tests.
"""

from __future__ import annotations

import json

TOKEN = "made-up-token"
RECORDS = {
    "2021-08-10": [{"date": "2021-08-10", "product_id": 1}, {"date": "2021-08-10", "product_id": "2", "store_hint": "x"}],
    "2021-08-12": [],
}


class FakeFeedTransport:
    def request(self, method, url, payload, headers):
        if url.endswith("/auth"):
            if payload == {"username": "shop", "password": "made-up-password"}:
                return 200, json.dumps({"access_token": TOKEN})
            return 401, "{}"
        if headers.get("Authorization") != f"JWT {TOKEN}" or method != "GET":
            return 401, "{}"
        day = payload["date"]
        if day not in RECORDS:
            return 404, json.dumps({"message": "no data for this date"})
        return 200, json.dumps(RECORDS[day])
