"""The release plan and the landing report on small made-up inputs with known answers."""

from __future__ import annotations

import json
import os

from meridian.plans import deploy
from meridian.sources import READING_FIELDS

FILES = {
    "./p/clusters/new.json": '{"cluster_name": "new"}', "./p/clusters/old.json": '{"cluster_name": "old"}',
    "./p/clusters/broken.json": '{"cluster_name": ', "./p/clusters/twice.json": '{"cluster_name": "twice"}',
    "./p/jobs/a.json": '{"name": "a", "existing_cluster_id": "new"}', "./p/jobs/b.json": '{"name": "b", "existing_cluster_id": "gone"}',
    "./p/jobs/c.json": '{"name": "c", "new_cluster": {}}', "./p/jobs/nameless.json": "{}",
    "./p/notebooks/n.py": "", "./p/init-scripts/notebooks/x.sh": "#!/bin/sh",
}


def test_release_plan(spark, scratch):
    for name, body in {
        "clusters/1.json": {"clusters": [{"cluster_id": "c1", "cluster_name": "old"}, {"cluster_id": "c2", "cluster_name": "twice"}]},
        "clusters/2.json": {"clusters": [{"cluster_id": "c3", "cluster_name": "twice"}]},
        "clusters/3.json": {},  # how a service answers when it has none
        "jobs/1.json": {"jobs": [{"job_id": 7, "settings": {"name": "b"}}]},
    }.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w") as file:
            json.dump(body, file, indent=1)
    clusters = deploy.read_listing(spark, os.path.join(scratch, "clusters"), "clusters", deploy.CLUSTER_FIELDS)
    jobs = deploy.read_listing(spark, os.path.join(scratch, "jobs"), "jobs", deploy.JOB_LISTING_FIELDS)
    repo = spark.createDataFrame([(p, len(c), c) for p, c in FILES.items()], "path string, length long, content string")
    out = os.path.join(scratch, "out")
    plan = deploy.run_release_plan(repo, clusters, jobs, out).orderBy("stage", "path").collect()
    assert [(r.stage, r.path[4:], r.action, r.target, r.cluster_found) for r in plan] == [
        (1, "init-scripts/notebooks/x.sh", "upload", f"{deploy.INIT_SCRIPT_ROOT}/p/x.sh", None),
        (2, "clusters/broken.json", "reject", None, None),
        (2, "clusters/new.json", "create", None, None),
        (2, "clusters/old.json", "edit", "c1", None),
        (2, "clusters/twice.json", "ambiguous", None, None),
        (3, "init-scripts/notebooks/x.sh", "upload", "/p/init-scripts/notebooks/x.sh", None),
        (3, "notebooks/n.py", "upload", "/p/notebooks/n.py", None),
        (4, "jobs/a.json", "create", None, True),
        (4, "jobs/b.json", "reset", "7", False),
        (4, "jobs/c.json", "create", None, None),
        (4, "jobs/nameless.json", "reject", None, None),
    ]
    read = lambda name: sorted(r.path for r in spark.read.parquet(os.path.join(out, name)).collect())
    assert read("quarantine") == ["./p/clusters/broken.json", "./p/jobs/nameless.json"]
    assert read("jobs_without_cluster") == ["./p/jobs/b.json"]


def line(**values) -> str:
    """A made-up reading."""
    fields = dict.fromkeys(READING_FIELDS) | {"device_id": 1, "temp": 35, "humidity": 80, "battery_level": 0, "c02_level": 1500, "timestamp": 0, "cca3": "AAA"}
    return json.dumps(fields | values)
