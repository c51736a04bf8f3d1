"""Edit and reset payloads checked by brute force: every spec file is parsed
in Python, the expected request is built by hand from the plan rows, and the
payloads are compared as parsed JSON."""

from __future__ import annotations

import os
from pyspark.sql import functions as F
from meridian.functions.json import json_kind
import json

from meridian.plans import deploy
from meridian.sources import read_table


def _docs(spark, tables, folder):
    out = {}
    for r in read_table(spark, tables, "repo_files").collect():
        if folder in r.path and r.path.endswith(".json"):
            try:
                doc = json.loads(r.content)
            except ValueError:
                continue
            if isinstance(doc, dict):
                out[r.path] = doc
    return out


def test_cluster_edit_payloads_brute_force(spark, sf01):
    docs = _docs(spark, sf01, "/clusters/")
    plan = {r.cluster_id: r for r in deploy.cluster_deploy_plan(spark, sf01).collect() if r.action == "edit"}
    got = {r.cluster_id: r for r in deploy.cluster_edit_payloads(spark, sf01).collect()}
    assert set(got) == set(plan)
    for cid, row in got.items():
        expected = {**docs[plan[cid].path], "cluster_id": cid}
        assert json.loads(row.payload) == expected
        assert row.cluster_name == plan[cid].cluster_name


def test_job_reset_payloads_brute_force(spark, sf01):
    docs = _docs(spark, sf01, "/jobs/")
    resolved = {r.path: r for r in deploy.resolve_job_clusters(spark, sf01).collect()}
    plan = {r.job_id: r for r in deploy.job_deploy_plan(spark, sf01).collect() if r.action == "reset"}
    got = {r.job_id: r for r in deploy.job_reset_payloads(spark, sf01).collect()}
    assert set(got) == set(plan)
    for job_id, row in got.items():
        path = plan[job_id].path
        settings = dict(docs[path])
        if resolved[path].n_matches == 1:
            settings["existing_cluster_id"] = resolved[path].cluster_id
        assert json.loads(row.payload) == {"job_id": job_id, "new_settings": settings}


def test_create_payload_is_the_file_text_and_uploads_are_listed(spark, sf01, scratch):
    deploy.run_cluster_deploy(spark, sf01, os.path.join(scratch, "clusters"))
    creates = spark.read.parquet(os.path.join(scratch, "clusters", "create_payloads"))
    files = spark.read.parquet(os.path.join(sf01, "repo_files.parquet")).select("path", "content")
    assert creates.count() > 0
    assert creates.join(files, "path").where("payload = content").count() == creates.count()
    uploaded, _ = deploy.run_init_script_deploy(spark, sf01, out_dir=os.path.join(scratch, "scripts"))
    listing = spark.read.parquet(os.path.join(scratch, "scripts", "listing"))
    assert sum(r.n_files for r in listing.collect()) == uploaded.count()


def test_numbers_of_whole_value_are_whole_however_written(spark):
    df = spark.createDataFrame([('{"a": %s}' % n,) for n in ("71", "71.0", "7e1", "1.5e1", "7.5e0", "71.5", '"71"')], "t string")
    kinds = [r[0] for r in df.select(json_kind("parse_json(t)", "a")).collect()]
    assert kinds == ["integer"] * 4 + ["number", "number", "string"]
