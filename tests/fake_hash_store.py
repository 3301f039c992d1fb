"""An in-memory stand-in for a hash-store client, with made-up alarm periods for the tests."""

from __future__ import annotations

import fnmatch

DATA = {
    "alarm:EAM1|TEMP": {"UUID": "u1", "startTime": "2026-03-02 06:00:00", "endTime": "2026-03-02 16:00:00"},
    "alarm:EAM2|TEMP": {"UUID": "u2", "startTime": "null"},
    "other:x": {"a": "1"},
}


class FakeHashStore:
    def scan_iter(self, match="*"):
        return [k.encode() for k in DATA if fnmatch.fnmatchcase(k, match)]

    def hgetall(self, key):
        return {k.encode(): v.encode() for k, v in DATA[key.decode()].items()}


def client():
    return FakeHashStore()
