"""Spec documents: typed reading, validation and re-sent payloads.

The spec documents below are made up for the tests.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from meridian.functions import json_set, parse_object
from meridian.functions.json import json_kind, json_string_map
from meridian.plans import deploy, specs


def _repo(spark, scratch, files: dict[str, str], clusters=(), jobs=()):
    folder = os.path.join(scratch, "tables")
    rows = [(p, 0, len(c.encode()), c) for p, c in files.items()]
    spark.createDataFrame(rows, "path string, modification_time long, length long, content string").withColumn(
        "modification_time", F.timestamp_seconds("modification_time")
    ).write.parquet(os.path.join(folder, "repo_files.parquet"))
    spark.createDataFrame(
        [(cid, name, "RUNNING", "v", "n", 1, 0, "UI", 0) for cid, name in clusters],
        "cluster_id string, cluster_name string, state string, spark_version string, node_type_id string, "
        "num_workers long, autotermination_minutes long, cluster_source string, start_time long",
    ).write.parquet(os.path.join(folder, "cluster_listing.parquet"))
    spark.createDataFrame(
        [(jid, 0, (name, None, 0, 1, ("/x", 0))) for jid, name in jobs],
        "job_id long, created_time long, settings struct<name:string, existing_cluster_id:string, timeout_seconds:long, "
        "max_concurrent_runs:long, notebook_task:struct<notebook_path:string, revision_timestamp:long>>",
    ).write.parquet(os.path.join(folder, "job_listing.parquet"))
    return folder


CLUSTER = {
    "num_workers": 2, "cluster_name": "small", "spark_version": "v1", "spark_conf": {"spark.sql.x": "1", "a.b.c": "2"},
    "node_type_id": "n1", "ssh_public_keys": [], "custom_tags": {}, "unknown_field": {"deep": [1, None]},
    "driver_node_type_id": None, "enable_elastic_disk": True,
}


def test_json_edits_keep_unknown_fields_nulls_and_dotted_keys(spark):
    df = spark.createDataFrame([(json.dumps(CLUSTER),), (json.dumps({**CLUSTER, "cluster_id": "old"}),)], "t string")
    out = [json.loads(r.p) for r in df.select(json_set(F.col("t"), "cluster_id", F.lit("c-1")).alias("p")).collect()]
    for doc in out:
        assert doc == {**CLUSTER, "cluster_id": "c-1"}


def test_string_map_and_kinds(spark):
    df = spark.createDataFrame([(json.dumps({"m": {"a.b": "x", "n": 3}, "e": {}, "q": "5", "z": None}),)], "t string")
    v = "doc"
    row = df.select(parse_object("t").alias("doc")).select(
        json_string_map(v, "m").alias("m"), json_string_map(v, "e").alias("e"), json_kind(v, "q").alias("q"),
        json_kind(v, "z").alias("z"), json_kind(v, "absent").alias("absent"),
    ).collect()[0]
    assert row.m == {"a.b": "x", "n": None} and row.e == {} and row.q == "string" and row.z == "null" and row.absent is None


def test_validation_statuses_and_plan(spark, scratch):
    files = {
        "./p/clusters/ok.json": json.dumps(CLUSTER, indent=4),
        "./p/clusters/bad.json": json.dumps(CLUSTER)[:30],
        "./p/clusters/noname.json": json.dumps({**CLUSTER, "cluster_name": None}),
        "./p/clusters/typed.json": json.dumps({**CLUSTER, "cluster_name": "t", "num_workers": "4"}),
        "./p/clusters/dup1.json": json.dumps({**CLUSTER, "cluster_name": "d"}),
        "./q/clusters/dup2.json": json.dumps({**CLUSTER, "cluster_name": "d"}),
        "./p/jobs/j.json": json.dumps({"name": "job", "existing_cluster_id": "small", "notebook_task": {"notebook_path": "/p/notebooks/nb.py"}}),
        "./p/notebooks/nb.py": "print(1)",
    }
    tables = _repo(spark, scratch, files, clusters=[("c-1", "small"), ("c-2", "t"), ("c-3", "t")], jobs=[(11, "job")])
    status = {r.path: r.status for r in specs.spec_validation_report(spark, tables).collect()}
    assert status == {
        "./p/clusters/ok.json": "ok", "./p/clusters/bad.json": "unparsable", "./p/clusters/noname.json": "missing_name",
        "./p/clusters/typed.json": "bad_type", "./p/clusters/dup1.json": "duplicate_name",
        "./q/clusters/dup2.json": "duplicate_name", "./p/jobs/j.json": "ok",
    }
    plan = {r.path: (r.action, r.cluster_id) for r in deploy.cluster_deploy_plan(spark, tables).collect()}
    assert plan == {"./p/clusters/ok.json": ("edit", "c-1"), "./p/clusters/typed.json": ("ambiguous", None)}
    table = {r.path: r for r in specs.cluster_spec_table(spark, tables).collect()}
    assert table["./p/clusters/typed.json"].num_workers is None
    assert table["./p/clusters/ok.json"].spark_conf == {"spark.sql.x": "1", "a.b.c": "2"}
    payload = json.loads(deploy.cluster_edit_payloads(spark, tables).collect()[0].payload)
    assert payload == {**CLUSTER, "cluster_id": "c-1"}
    reset = deploy.job_reset_payloads(spark, tables).collect()[0]
    body = json.loads(reset.payload)
    assert body["job_id"] == 11 and body["new_settings"]["existing_cluster_id"] == "c-1"
    assert body["new_settings"]["notebook_task"] == {"notebook_path": "/p/notebooks/nb.py"}
    from meridian.plans.repo import job_notebook_missing

    assert job_notebook_missing(spark, tables).count() == 0


def test_notebook_folders_parents_first(spark, scratch):
    files = {"./p/notebooks/a/b/x.py": "1", "./p/notebooks/a/y.sql": "2", "./p/notebooks/z.r": ""}
    tables = _repo(spark, scratch, files)
    plan = deploy.notebook_plan(spark, tables, "/Shared")
    folders = [r.folder for r in deploy.target_folders(plan).orderBy("depth", "folder").collect()]
    assert folders == ["/Shared", "/Shared/p", "/Shared/p/notebooks", "/Shared/p/notebooks/a", "/Shared/p/notebooks/a/b"]


def test_json_field_and_array_rows(spark):
    # Made-up cluster listing documents.
    listing = json.dumps({"clusters": [{"cluster_id": "1", "cluster_name": "a"}, {"cluster_id": "2", "cluster_name": "b"}]})
    df = spark.createDataFrame([(listing,)], "doc string")
    from meridian.functions import json_field, json_rows

    assert df.select(json_field("doc", "$.clusters[1].cluster_name")).first()[0] == "b"
    assert df.select(json_field("doc", "$.missing")).first()[0] is None
    rows = json_rows(df, "doc", "clusters", "cluster_id string, cluster_name string", where=lambda c: c["cluster_name"] != "a")
    assert [tuple(r) for r in rows.collect()] == [("2", "b")]


def test_nested_and_referring_job_fields_are_type_checked(spark, scratch):
    jobs = {
        "ok": {"name": "a", "existing_cluster_id": None, "new_cluster": {"num_workers": 2}},
        "ref": {"name": "b", "existing_cluster_id": 5},
        "workers": {"name": "c", "new_cluster": {"num_workers": "2"}},
        "path": {"name": "d", "notebook_task": {"notebook_path": ["/x"]}},
    }
    rows = [(f"./p/jobs/{name}.json", json.dumps(doc)) for name, doc in jobs.items()]
    spark.createDataFrame(rows, "path string, content string").write.parquet(os.path.join(scratch, "repo_files.parquet"))
    got = {r.name: r.status for r in specs.spec_validation_report(spark, scratch).collect()}
    assert got == {"a": "ok", "b": "bad_type", "c": "bad_type", "d": "bad_type"}
