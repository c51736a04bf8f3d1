"""Folders on disk: every file is read, whatever its name or size."""

from __future__ import annotations

import hashlib
import os

from meridian.plans.repo import run_checkout
from meridian.sources import read_tree, write_tree

FILES = {
    ".hidden": b"a", "_private/_x.py": b"b", "with space/\u00e9 %20#?.txt": "\u00e9".encode(), "p/notebooks/empty.py": b"", "p/notebooks/.n.sql": b"SELECT 1",
    "p/clusters/ok.json": b'{"cluster_name": "c"}', "p/clusters/cut.json": b'{"cluster_name": ', "p/jobs/bytes.json": b"\xff\xfe", "deep/1/2/3/4/f": b"\x00\xff",
}


def test_files_come_back_unchanged(spark, scratch):
    rows = spark.createDataFrame([(p, bytearray(c)) for p, c in FILES.items()], "path string, content binary")
    assert write_tree(rows, os.path.join(scratch, "tree")) == len(FILES)
    os.mkdir(os.path.join(scratch, "tree", "no files"))
    found = read_tree(spark, os.path.join(scratch, "tree")).collect()
    assert {r.path: bytes(r.content) for r in found} == FILES and len(found) == len(FILES)
    assert all(r.length == len(r.content) and r.modification_time for r in found)


def test_checkout_sets_broken_specs_apart_and_copies_notebooks(spark, scratch):
    tree, workspace, out = (os.path.join(scratch, n) for n in ("tree", "workspace", "out"))
    write_tree(spark.createDataFrame([(p, bytearray(c)) for p, c in FILES.items()], "path string, content binary"), tree)
    os.makedirs(os.path.join(workspace, "p/notebooks"))
    for name in ("empty.py", "kept.py"):
        with open(os.path.join(workspace, "p/notebooks", name), "w") as file:
            file.write("old")
    listed = {r.path: r for r in run_checkout(spark, tree, workspace, out).collect()}
    assert {p[2:]: (r.n_bytes, r.sha256) for p, r in listed.items()} == {p: (len(c), hashlib.sha256(c).hexdigest()) for p, c in FILES.items()}
    status = {"./p/clusters/ok.json": "ok", "./p/clusters/cut.json": "unparsable", "./p/jobs/bytes.json": "unparsable"}
    assert {p: r.spec_status for p, r in listed.items() if r.spec_status} == status
    assert {r.path for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()} == {"./p/clusters/cut.json", "./p/jobs/bytes.json"}
    copied = {r.path: bytes(r.content) for r in read_tree(spark, workspace).collect()}
    assert copied == {"p/notebooks/empty.py": b"", "p/notebooks/.n.sql": b"SELECT 1", "p/notebooks/kept.py": b"old"}
