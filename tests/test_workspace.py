"""Cleanup and export of a workspace, on small made-up listings with known answers."""

from __future__ import annotations

import json

from meridian.plans import deploy, workspace
from meridian.sources import read_tree

FILES = {
    "./p/clusters/kept.json": '{"cluster_name": "kept"}',
    "./p/clusters/broken.json": '{"cluster_name": "half", "tags": ["say "hi"", ',
    "./p/jobs/kept.json": '{"name": "kept job", "existing_cluster_id": "named"}',
    "./p/jobs/kept-too.json": '{"name": "kept job 2"}',
    "./p/notebooks/half.json": '"gone"',  # not a spec file
}
CLUSTERS = {
    "c-kept": "kept", "c-case": "Kept", "c-half": "half", "c-hal": "hal", "c-quotes": 'say "hi"', "c-named": "named", "c-null": None,
    "c-gone": "gone", "c-of-gone": "of gone job", "c-of-kept": "of kept job", "c-of-unclear": "of unclear job", "c-twin": "twin", "c-twin-2": "twin",
}
JOBS = {1: ("kept job", "c-of-kept"), 2: ("gone job", "c-of-gone"), 3: ("half", "c-of-unclear"), 4: (None, None), 5: ("on twin", "c-twin"), 6: ("stale", "c-missing")}


def inputs(spark, clusters=CLUSTERS, jobs=JOBS, files=FILES):
    repo = spark.createDataFrame([(p, len(c), c) for p, c in files.items()], "path string, length long, content string")
    listed = [(i, n, "RUNNING", "v1", "small", "UI", None, 0, 1) for i, n in clusters.items()]
    settings = lambda name, cluster: (name, cluster, None, 1, ("/p/notebooks/n.py", None))
    return (
        repo,
        spark.createDataFrame(listed, deploy.CLUSTER_FIELDS),
        spark.createDataFrame([(i, 1, settings(*job)) for i, job in jobs.items()], deploy.JOB_LISTING_FIELDS),
    )


def test_cleanup_spares_what_is_needed(spark, scratch):
    plan = {r.id: r.action for r in workspace.run_workspace_cleanup(*inputs(spark), scratch).collect()}
    assert plan == {
        "c-case": "delete", "c-half": "unclear", "c-hal": "delete", "c-quotes": "unclear", "c-named": "in_use", "c-null": "unclear",
        "c-gone": "delete", "c-of-gone": "delete", "c-of-kept": "in_use", "c-of-unclear": "in_use", "c-twin": "delete", "c-twin-2": "delete",
        "2": "delete", "3": "unclear", "4": "unclear", "5": "delete", "6": "delete",
    }
    left = {i: n for i, n in CLUSTERS.items() if plan.get(i) != "delete"}, {i: j for i, j in JOBS.items() if plan.get(str(i)) != "delete"}
    again = workspace.run_workspace_cleanup(*inputs(spark, *left), scratch + "/again")
    assert again.where("action = 'delete'").count() == 0


def test_exported_specs_lead_back_to_what_they_came_from(spark, scratch):
    repo, clusters, jobs = inputs(spark)
    rows = {r.id: r.document and json.loads(r.document) for r in workspace.run_workspace_export(repo, clusters, jobs, scratch).collect()}
    assert {i for i, document in rows.items() if document is None} == {"c-null", "c-twin", "c-twin-2", "4"}
    assert {r.id for r in spark.read.parquet(scratch + "/without_document").collect()} == {"c-null", "c-twin", "c-twin-2", "4"}
    assert rows["c-quotes"] == {
        "cluster_name": 'say "hi"', "spark_version": "v1", "node_type_id": "small", "autotermination_minutes": 0, "cluster_source": "UI",
    }
    task = {"max_concurrent_runs": 1, "notebook_task": {"notebook_path": "/p/notebooks/n.py"}}
    assert rows["2"] == {"name": "gone job", "existing_cluster_id": "of gone job"} | task
    assert rows["5"]["existing_cluster_id"] == "c-twin" and rows["6"]["existing_cluster_id"] == "c-missing"

    files = {"./" + r.path: bytes(r.content).decode() for r in read_tree(spark, scratch + "/specs").collect()}
    assert len(files) == sum(document is not None for document in rows.values())
    repo = inputs(spark, files=FILES | files)[0]
    plan = deploy.run_release_plan(repo, clusters, jobs, scratch + "/release").where("path LIKE './workspace/%' AND stage IN (2, 4)").collect()
    assert {r.path: (r.action, r.target) for r in plan} == {
        f"./workspace/{kind}/{i}.json": (action, i)
        for i, document in rows.items() if document for kind, action in [("jobs", "reset") if i.isdigit() else ("clusters", "edit")]
    }


def test_nothing_to_compare(spark, scratch):
    repo, clusters, jobs = (frame.limit(0) for frame in inputs(spark))
    assert workspace.run_workspace_cleanup(repo, clusters, jobs, scratch + "/a").count() == 0
    assert workspace.run_workspace_export(repo, clusters, jobs, scratch + "/b").count() == 0
