"""Damage planted in small WARC files is found, and nothing else."""

import hashlib
import random

from cartwise.llm import fixity
from cartwise.llm.fixity import audit, record_digests


def record(i, size):
    body = random.Random(i).randbytes(size)
    head = f"WARC/1.{i % 2}\r\nWARC-Type: resource\r\nWARC-Record-ID: <made:up:{i}>\r\nContent-Length: {size}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def write(folder, archives):
    folder.mkdir()
    for name, records in archives.items():
        (folder / name).write_bytes(b"".join(records))
    return str(folder)


def places(archives):
    """Where each record starts, and the hash of what lies between two separators."""
    found = {}
    for name, records in archives.items():
        data = b"".join(records)
        at = 0
        for part, whole in zip(data.split(fixity.BETWEEN_RECORDS.encode()), records, strict=True):
            found[name, at] = hashlib.sha256(part).hexdigest()
            at += len(whole)
    return found


def test_damage_is_located(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 2000)
    monkeypatch.setattr(fixity, "FANOUT", 3)
    whole = {f"{k}.warc": [record(100 * k + i, 40 * (i % 30)) for i in range(20 + 60 * k)] for k in range(4)}
    damaged = {name: list(records) for name, records in whole.items()}
    flipped = bytearray(damaged["1.warc"][7])
    flipped[-9] ^= 4
    damaged["1.warc"][7] = bytes(flipped)
    damaged["2.warc"].pop()
    damaged["3.warc"][150] = damaged["3.warc"][150].replace(b"resource", b"res")
    del damaged["0.warc"]
    a, b = places(whole), places(damaged)
    expected = {(*place, a.get(place), b.get(place)) for place in a.keys() | b.keys() if a.get(place) != b.get(place)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        left, right = (record_digests(spark, write(tmp_path / n, archives)) for n, archives in (("a", whole), ("b", damaged)))
        assert {(r.archive, r.position): r.hash for r in left.collect()} == a
        assert {tuple(r) for r in audit(left, right).collect()} == expected
        assert audit(left, left).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_empty_replicas(spark):
    rows = spark.createDataFrame([("x", 0, "h"), ("x", 90_000_000, "i"), ("x", 90_000_000, "i")], "archive string, position long, hash string")
    nothing = rows.where("false")
    assert audit(nothing, nothing).count() == 0
    assert {(r.position, r.hash_a, r.hash_b) for r in audit(nothing, rows).collect()} == {(0, None, "h"), (90_000_000, None, "i")}
