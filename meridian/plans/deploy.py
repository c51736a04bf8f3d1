"""Deployment planning as table operations.

Cluster and job specs from the repository are matched by name against the
workspace listings: create, edit/reset, or ambiguous when a name is taken
twice. Unknown cluster names referenced by jobs pass through unchanged and
are reported. Payloads re-send each spec document whole, unknown fields and
explicit nulls included. Upserts give the table after insert-or-replace by
name; nothing is ever deleted. Notebook and init-script uploads are planned
as target paths and written as upload tables, replaced on each run.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import classify_suffix, file_name, json_rows, json_set, json_wrap, project, rebase, variant_map
from meridian.operators import reconcile as C
from meridian.plans.specs import cluster_specs, cluster_specs_of, job_specs, job_specs_of, repo_files
from meridian.session import run_dir
from meridian.sinks import saved, write_all
from meridian.sources import read_table

INIT_SCRIPT_ROOT = "dbfs:/init-scripts"


def cluster_listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cluster_listing")


def job_listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "job_listing")


def _with_name_counts(specs: DataFrame, name: str) -> DataFrame:
    """Add ``name_count``: spec files of the same kind carrying the same string
    name. Counted by an aggregate joined back on the name, so files without a
    name never gather in one task."""
    counts = specs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_nc_name")).agg(
        F.count(F.lit(1)).alias("name_count")
    )
    return specs.join(counts, specs[name] == counts["_nc_name"], "left").drop("_nc_name")


def _quarantine_reason(name: str):
    return (
        F.when(F.col("doc").isNull(), "unparsable")
        .when(F.col(name).isNull(), "missing_name")
        .when(F.col("name_count") > 1, "duplicate_name")
    )


# --- clusters ----------------------------------------------------------------


def cluster_candidates_of(repo: DataFrame) -> DataFrame:
    """Cluster specs among the files with their quarantine reason (null when usable)."""
    specs = _with_name_counts(cluster_specs_of(repo), "cluster_name")
    return specs.withColumn("reason", _quarantine_reason("cluster_name"))


def cluster_candidates(spark: SparkSession, tables: str) -> DataFrame:
    return cluster_candidates_of(repo_files(spark, tables))


def usable_cluster_specs(spark: SparkSession, tables: str) -> DataFrame:
    """Parsable cluster specs with a string name no other spec file uses."""
    return cluster_candidates(spark, tables).where(F.col("reason").isNull())


def _plan_clusters(usable: DataFrame, listing: DataFrame) -> DataFrame:
    planned = C.plan_changes(usable, listing, "cluster_name", "cluster_id", update="edit")
    return planned.withColumn("cluster_id", F.when(F.col("action") == "edit", F.col("existing_id")))


def cluster_plan(spark: SparkSession, tables: str) -> DataFrame:
    return _plan_clusters(usable_cluster_specs(spark, tables), cluster_listing(spark, tables))


def cluster_deploy_plan(spark: SparkSession, tables: str) -> DataFrame:
    """(path, cluster_name, n_existing, action, cluster_id) per usable spec."""
    return cluster_plan(spark, tables).select("path", "cluster_name", "n_existing", "action", "cluster_id")


def _edit_payloads(plan: DataFrame) -> DataFrame:
    edits = plan.where(F.col("action") == "edit")
    return edits.select("cluster_id", "cluster_name", json_set(F.col("doc"), "cluster_id", F.col("cluster_id"), parsed=True).alias("payload"))


def cluster_edit_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Edit requests: each spec document with the existing cluster id set."""
    return _edit_payloads(cluster_plan(spark, tables))


def run_cluster_deploy(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Plan cluster deployment and write the plan, the quarantine, the edit
    payloads and the create payloads (the spec unchanged) under ``out_dir``.

    The parsed specs (one row per spec file, bounded by the repository, not
    the data) are kept for the run so the four outputs parse them once.
    """
    out_dir = out_dir or run_dir(spark, "cluster_deploy")
    candidates = cluster_candidates(spark, tables).persist()
    try:
        plan = _plan_clusters(candidates.where(F.col("reason").isNull()), cluster_listing(spark, tables)).persist()
        creates = plan.where(F.col("action") == "create").select("path", "cluster_name", F.col("content").alias("payload"))
        write_all({
            os.path.join(out_dir, "quarantine"): candidates.where(F.col("reason").isNotNull()).select("path", "reason", "content"),
            os.path.join(out_dir, "plan"): plan.select("path", "cluster_name", "n_existing", "action", "cluster_id"),
            os.path.join(out_dir, "edit_payloads"): _edit_payloads(plan),
            os.path.join(out_dir, "create_payloads"): creates,
        })
        plan.unpersist()
    finally:
        candidates.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "plan"))


def cluster_deploy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run cluster deployment planning; returns the written plan table."""
    return run_cluster_deploy(spark, tables)


def cluster_stop_job(spark: SparkSession, tables: str) -> DataFrame:
    """Existing clusters that some spec names exactly, each once, any state."""
    managed = cluster_specs(spark, tables).where(F.col("cluster_name").isNotNull())
    listing = cluster_listing(spark, tables)
    return C.matched(listing, managed, "cluster_name").select("cluster_id", "cluster_name", "state")


SPEC_FIELDS = ["spark_version", "node_type_id", "num_workers", "autotermination_minutes"]


def cluster_upsert_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster table after insert-or-replace by name of every usable spec."""
    specs = usable_cluster_specs(spark, tables).select("cluster_name", *SPEC_FIELDS)
    listing = cluster_listing(spark, tables).select("cluster_id", "cluster_name", *SPEC_FIELDS)
    out = C.upsert(listing, specs, "cluster_name", "cluster_id", SPEC_FIELDS)
    return out.select("cluster_id", "cluster_name", *SPEC_FIELDS, "origin")


# --- jobs --------------------------------------------------------------------


def resolved_job_specs(spark: SparkSession, tables: str) -> DataFrame:
    """Job specs with a string name, cluster name swapped for the cluster id."""
    specs = job_specs(spark, tables).where(F.col("name").isNotNull())
    return C.resolve(specs, cluster_listing(spark, tables), "cluster_ref", "cluster_name", "cluster_id", out="cluster_id")


def resolve_job_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """(path, name, cluster_ref, n_matches, cluster_id) per named job spec."""
    return resolved_job_specs(spark, tables).select("path", "name", "cluster_ref", "n_matches", "cluster_id")


def dangling_cluster_refs(spark: SparkSession, tables: str) -> DataFrame:
    """Parsable job specs naming a cluster that no existing cluster carries."""
    specs = job_specs(spark, tables).where(F.col("parse_ok"))
    return C.unmatched(specs, cluster_listing(spark, tables), "cluster_ref", "cluster_name").select("path", "name", "cluster_ref")


def job_candidates_of(repo: DataFrame) -> DataFrame:
    """Job specs among the files with their quarantine reason (null when usable)."""
    specs = _with_name_counts(job_specs_of(repo), "name")
    return specs.withColumn("reason", _quarantine_reason("name"))


def job_candidates(spark: SparkSession, tables: str) -> DataFrame:
    return job_candidates_of(repo_files(spark, tables))


def _job_plan_from(candidates: DataFrame, clusters: DataFrame, jobs_listing: DataFrame) -> DataFrame:
    usable = candidates.where(F.col("reason").isNull())
    resolved = C.resolve(usable, clusters, "cluster_ref", "cluster_name", "cluster_id", out="cluster_id")
    jobs = jobs_listing.select("job_id", F.col("settings.name").alias("job_name"))
    return _plan_jobs(resolved, jobs)


def job_plan(spark: SparkSession, tables: str) -> DataFrame:
    return _job_plan_from(job_candidates(spark, tables), cluster_listing(spark, tables), job_listing(spark, tables))


def _plan_jobs(specs: DataFrame, jobs: DataFrame) -> DataFrame:
    m = C.key_matches(jobs, "job_name", "job_id")
    j = specs.join(m, specs["name"] == m["_name"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    action = F.when(n == 0, "create").when(n == 1, "reset").otherwise("ambiguous")
    return j.withColumn("n_existing", n).withColumn("action", action).withColumn(
        "job_id", F.when(n == 1, F.col("_id")).cast("bigint")
    ).drop("_name", "_n", "_id")


JOB_PLAN_COLUMNS = ["path", "name", "cluster_ref", "cluster_id", "n_existing", "action", "job_id"]


def job_deploy_plan(spark: SparkSession, tables: str) -> DataFrame:
    return job_plan(spark, tables).select(*JOB_PLAN_COLUMNS)


def _reset_payloads(plan: DataFrame) -> DataFrame:
    resets = plan.where(F.col("action") == "reset")
    doc = variant_map(F.col("doc"))
    swapped = F.map_concat(
        F.map_filter(doc, lambda k, _v: k != F.lit("existing_cluster_id")),
        F.create_map(F.lit("existing_cluster_id"), F.col("cluster_id").cast("variant")),
    )
    settings = F.when(F.col("n_matches") == 1, swapped).otherwise(doc)
    return resets.select("job_id", "name", json_wrap(settings, "new_settings", job_id=F.col("job_id")).alias("payload"))


def job_reset_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Reset requests: {"job_id": id, "new_settings": spec} with the cluster
    reference swapped for the id when exactly one cluster carries it."""
    return _reset_payloads(job_plan(spark, tables))


def run_job_deploy(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Plan job deployment and write the plan, the quarantine, the dangling
    cluster references and the reset payloads under ``out_dir``; the parsed
    specs are kept for the run so they are parsed once."""
    out_dir = out_dir or run_dir(spark, "job_deploy")
    clusters = cluster_listing(spark, tables)
    candidates = job_candidates(spark, tables).persist()
    try:
        dangling = C.unmatched(candidates.where(F.col("parse_ok")), clusters, "cluster_ref", "cluster_name")
        plan = _job_plan_from(candidates, clusters, job_listing(spark, tables)).persist()
        write_all({
            os.path.join(out_dir, "quarantine"): candidates.where(F.col("reason").isNotNull()).select("path", "reason", "content"),
            os.path.join(out_dir, "dangling_cluster_refs"): dangling.select("path", "name", "cluster_ref"),
            os.path.join(out_dir, "reset_payloads"): _reset_payloads(plan),
            os.path.join(out_dir, "plan"): plan.select(*JOB_PLAN_COLUMNS),
        })
        plan.unpersist()
    finally:
        candidates.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "plan"))


def job_deploy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run job deployment planning; returns the written plan table."""
    return run_job_deploy(spark, tables)


JOB_FIELDS = ["existing_cluster_id", "timeout_seconds", "max_concurrent_runs", "notebook_path"]


def job_upsert_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The job table after insert-or-replace by name of every usable spec."""
    specs = job_plan(spark, tables).select(
        "name", F.col("cluster_id").alias("existing_cluster_id"), "timeout_seconds", "max_concurrent_runs", "notebook_path"
    )
    listing = job_listing(spark, tables).select(
        "job_id",
        F.col("settings.name").alias("name"),
        F.col("settings.existing_cluster_id").alias("existing_cluster_id"),
        F.col("settings.timeout_seconds").alias("timeout_seconds"),
        F.col("settings.max_concurrent_runs").alias("max_concurrent_runs"),
        F.col("settings.notebook_task.notebook_path").alias("notebook_path"),
    )
    out = C.upsert(listing, specs, "name", "job_id", JOB_FIELDS)
    return out.select("job_id", "name", *JOB_FIELDS, "origin")


# --- notebooks and init scripts ------------------------------------------------


def in_notebooks(repo: DataFrame) -> DataFrame:
    """Every file under a notebooks folder, empty and hidden names included."""
    return repo.where(F.col("path").contains("/notebooks/"))


def notebook_files(spark: SparkSession, tables: str) -> DataFrame:
    return in_notebooks(repo_files(spark, tables))


def notebook_plan(spark: SparkSession, tables: str, root: str = "") -> DataFrame:
    return notebook_uploads(repo_files(spark, tables), root)


def notebook_uploads(repo: DataFrame, root: str = "") -> DataFrame:
    """Where to upload every file under a notebooks folder."""
    return in_notebooks(repo).select(
        "path", rebase("path", root).alias("target_path"), classify_suffix("path").alias("language"), "length", "content"
    )


def target_folders(plan: DataFrame) -> DataFrame:
    """Every folder the uploads need, each once, with its depth; ordered by
    depth, parents come before their children."""
    segs = F.split(F.col("target_path"), "/")
    n = F.size(segs)
    prefixes = F.transform(F.sequence(F.lit(2), n - 1), lambda i: F.array_join(F.slice(segs, 1, i), "/"))
    folders = plan.select(F.explode(F.when(n > 2, prefixes).otherwise(F.array())).alias("folder")).where(F.col("folder") != "")
    return folders.distinct().select("folder", (F.size(F.split("folder", "/")) - 1).alias("depth"))


def run_notebook_deploy(spark: SparkSession, tables: str, root: str = "", out_dir: str | None = None) -> DataFrame:
    """Plan the notebook upload: write the folders to create (parents first)
    and the upload table of target path, language and content, replacing
    any earlier upload (overwrite)."""
    out_dir = out_dir or run_dir(spark, "notebook_deploy")
    plan = notebook_plan(spark, tables, root)
    target_folders(plan).orderBy("depth", "folder").write.mode("overwrite").parquet(os.path.join(out_dir, "folders"))
    plan.write.mode("overwrite").parquet(os.path.join(out_dir, "upload"))
    return spark.read.parquet(os.path.join(out_dir, "upload")).select("path", "target_path", "language", "length")


def notebook_deploy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run notebook upload planning with the default (empty) root."""
    return run_notebook_deploy(spark, tables)


def init_script_uploads(repo: DataFrame, root: str = INIT_SCRIPT_ROOT) -> DataFrame:
    files = repo.where(F.col("path").contains("/init-scripts/"))
    return files.select(
        "path",
        project("path").alias("project"),
        F.concat_ws("/", F.lit(root), project("path"), file_name("path")).alias("target_path"),
        "length",
        "content",
    )


def run_init_script_deploy(spark: SparkSession, tables: str, root: str = INIT_SCRIPT_ROOT, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the init-script upload table (overwrite), then list the uploaded
    set per target folder from what was written."""
    out_dir = out_dir or run_dir(spark, "init_script_deploy")
    init_script_uploads(repo_files(spark, tables), root).write.mode("overwrite").parquet(os.path.join(out_dir, "upload"))
    uploaded = spark.read.parquet(os.path.join(out_dir, "upload"))
    listed = os.path.join(out_dir, "listing")
    uploaded.groupBy(F.regexp_extract("target_path", r"^(.*)/[^/]*$", 1).alias("folder")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes")
    ).write.mode("overwrite").parquet(listed)
    listing = spark.read.parquet(listed)
    return uploaded.select("path", "project", "target_path", "length"), listing


def init_script_deploy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run init-script upload planning with the default scripts root."""
    uploaded, _listing = run_init_script_deploy(spark, tables)
    return uploaded


# --- the whole release ---------------------------------------------------------

CLUSTER_FIELDS = (
    "cluster_id string, cluster_name string, state string, spark_version string, node_type_id string, cluster_source string, "
    "num_workers bigint, autotermination_minutes bigint, start_time bigint"
)
JOB_LISTING_FIELDS = (
    "job_id bigint, created_time bigint, settings struct<name: string, existing_cluster_id: string, timeout_seconds: bigint, "
    "max_concurrent_runs: bigint, notebook_task: struct<notebook_path: string, revision_timestamp: bigint>>"
)


def read_listing(spark: SparkSession, path: str, field: str, schema: str) -> DataFrame:
    """The rows of JSON listing responses, documents such as ``{"clusters": [...]}``,
    one or more files of them. Each document is unpacked by one task; its rows are then
    dealt to all tasks. An absent ``field``, as in an empty listing, gives no rows."""
    documents = spark.read.text(path, wholetext=True)
    return json_rows(documents, "value", field, schema).hint("rebalance")


def run_release_plan(repo: DataFrame, clusters: DataFrame, jobs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The release in its order: (stage, path, action, target, cluster_found), one row
    per stage and file in it.

    Stage 1 uploads init scripts, 2 creates or edits clusters, 3 uploads notebooks and 4
    creates or resets jobs. ``cluster_found`` says for a job that names a cluster whether
    one of that name exists or is created in stage 2. Writes the plan, the rejected specs
    with their reason, and the jobs without a cluster, under ``out_dir``; returns the plan
    as written.
    """
    spark = repo.sparkSession
    out_dir = out_dir or run_dir(spark, "release_plan")
    cluster_specs = saved(cluster_candidates_of(repo), "cluster-candidates")
    job_specs = saved(job_candidates_of(repo), "job-candidates")
    cluster_changes = saved(_plan_clusters(cluster_specs.where("reason IS NULL"), clusters).select("path", "cluster_name", "action", "cluster_id"), "cluster-changes")
    job_changes = _job_plan_from(job_specs, clusters, jobs)

    names = clusters.select("cluster_name").unionByName(cluster_changes.where("action = 'create'").select("cluster_name"))
    names = names.where("cluster_name IS NOT NULL").distinct().select(F.col("cluster_name").alias("_known"))
    job_changes = job_changes.join(names, F.col("cluster_ref") == F.col("_known"), "left")
    found = F.when(F.col("cluster_ref").isNotNull(), F.col("_known").isNotNull())

    row = lambda stage, action, target, found=F.lit(None).cast("boolean"): [
        F.lit(stage).alias("stage"), "path", action.alias("action"), target.cast("string").alias("target"), found.alias("cluster_found")
    ]
    upload, reject, nothing = F.lit("upload"), F.lit("reject"), F.lit(None)
    stages = [
        init_script_uploads(repo).select(*row(1, upload, F.col("target_path"))),
        cluster_changes.select(*row(2, F.col("action"), F.col("cluster_id"))),
        cluster_specs.where("reason IS NOT NULL").select(*row(2, reject, nothing)),
        notebook_uploads(repo).select(*row(3, upload, F.col("target_path"))),
        job_changes.select(*row(4, F.col("action"), F.col("job_id"), found)),
        job_specs.where("reason IS NOT NULL").select(*row(4, reject, nothing)),
    ]
    path = lambda name: os.path.join(out_dir, name)
    reduce(DataFrame.unionByName, stages).write.mode("overwrite").parquet(path("plan"))
    plan = spark.read.parquet(path("plan"))
    write_all({
        path("quarantine"): cluster_specs.select("path", "reason", "content").unionByName(job_specs.select("path", "reason", "content")).where("reason IS NOT NULL"),
        path("jobs_without_cluster"): plan.where("stage = 4 AND NOT cluster_found").select("path").join(job_specs.select("path", "name", "cluster_ref"), "path"),
    })
    return plan


# --- reference SQL (DuckDB) ----------------------------------------------------

_DOC = "CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content END"


def _str(f: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{f}') = 'VARCHAR' THEN doc->>'$.{f}' END"


def _int(f: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.{f}')::BIGINT END"


_CLUSTER_SPECS_SQL = f"""
cf AS (SELECT path, {_DOC} AS doc FROM repo_files WHERE contains(path, '/clusters/') AND ends_with(path, '.json')),
cn AS (SELECT path, doc, {_str('cluster_name')} AS cluster_name, {_str('spark_version')} AS spark_version,
              {_str('node_type_id')} AS node_type_id, {_int('num_workers')} AS num_workers,
              {_int('autotermination_minutes')} AS autotermination_minutes FROM cf),
cu AS (SELECT * FROM cn WHERE cluster_name IS NOT NULL QUALIFY count(*) OVER (PARTITION BY cluster_name) = 1),
cl AS (SELECT cluster_name, count(*) AS n, min(cluster_id) AS id FROM cluster_listing WHERE cluster_name IS NOT NULL GROUP BY cluster_name)"""

CLUSTER_DEPLOY_JOB_SQL = f"""
WITH {_CLUSTER_SPECS_SQL}
SELECT cu.path, cu.cluster_name, coalesce(cl.n, 0)::BIGINT AS n_existing,
       CASE WHEN coalesce(cl.n, 0) = 0 THEN 'create' WHEN cl.n = 1 THEN 'edit' ELSE 'ambiguous' END AS action,
       CASE WHEN cl.n = 1 THEN cl.id END AS cluster_id
FROM cu LEFT JOIN cl USING (cluster_name)"""

CLUSTER_STOP_JOB_SQL = f"""
WITH {_CLUSTER_SPECS_SQL}
SELECT cluster_id, cluster_name, state FROM cluster_listing
WHERE cluster_name IN (SELECT cluster_name FROM cn WHERE cluster_name IS NOT NULL)"""

CLUSTER_UPSERT_SNAPSHOT_SQL = f"""
WITH {_CLUSTER_SPECS_SQL}
SELECT l.cluster_id, l.cluster_name, cu.spark_version, cu.node_type_id, cu.num_workers, cu.autotermination_minutes, 'spec' AS origin
FROM cluster_listing l JOIN cu USING (cluster_name)
UNION ALL
SELECT NULL, cu.cluster_name, cu.spark_version, cu.node_type_id, cu.num_workers, cu.autotermination_minutes, 'spec'
FROM cu WHERE cu.cluster_name NOT IN (SELECT cluster_name FROM cl)
UNION ALL
SELECT cluster_id, cluster_name, spark_version, node_type_id, num_workers, autotermination_minutes, 'listing'
FROM cluster_listing WHERE cluster_name IS NULL OR cluster_name NOT IN (SELECT cluster_name FROM cu)"""

_JOB_SPECS_SQL = f"""
{_CLUSTER_SPECS_SQL},
jf AS (SELECT path, {_DOC} AS doc FROM repo_files WHERE contains(path, '/jobs/') AND ends_with(path, '.json')),
jn AS (SELECT path, doc, {_str('name')} AS name, {_str('existing_cluster_id')} AS cluster_ref,
              {_int('timeout_seconds')} AS timeout_seconds, {_int('max_concurrent_runs')} AS max_concurrent_runs,
              {_str('notebook_task.notebook_path')} AS notebook_path
       FROM jf WHERE doc IS NOT NULL),
jr AS (SELECT jn.*, coalesce(cl.n, 0)::BIGINT AS n_matches,
              CASE WHEN cluster_ref IS NULL THEN NULL WHEN cl.n = 1 THEN cl.id WHEN coalesce(cl.n, 0) = 0 THEN cluster_ref END AS cluster_id
       FROM jn LEFT JOIN cl ON jn.cluster_ref = cl.cluster_name),
ju AS (SELECT * FROM jr WHERE name IS NOT NULL QUALIFY count(*) OVER (PARTITION BY name) = 1),
jl AS (SELECT settings.name AS name, count(*) AS n, min(job_id) AS id FROM job_listing WHERE settings.name IS NOT NULL GROUP BY 1)"""

RESOLVE_JOB_CLUSTERS_SQL = f"""
WITH {_JOB_SPECS_SQL}
SELECT path, name, cluster_ref, n_matches, cluster_id FROM jr WHERE name IS NOT NULL"""

DANGLING_CLUSTER_REFS_SQL = f"""
WITH {_JOB_SPECS_SQL}
SELECT path, name, cluster_ref FROM jn
WHERE cluster_ref IS NOT NULL AND cluster_ref NOT IN (SELECT cluster_name FROM cluster_listing WHERE cluster_name IS NOT NULL)"""

JOB_DEPLOY_JOB_SQL = f"""
WITH {_JOB_SPECS_SQL}
SELECT ju.path, ju.name, ju.cluster_ref, ju.cluster_id, coalesce(jl.n, 0)::BIGINT AS n_existing,
       CASE WHEN coalesce(jl.n, 0) = 0 THEN 'create' WHEN jl.n = 1 THEN 'reset' ELSE 'ambiguous' END AS action,
       CASE WHEN jl.n = 1 THEN jl.id END AS job_id
FROM ju LEFT JOIN jl USING (name)"""

JOB_UPSERT_SNAPSHOT_SQL = f"""
WITH {_JOB_SPECS_SQL}
SELECT l.job_id, ju.name, ju.cluster_id AS existing_cluster_id, ju.timeout_seconds, ju.max_concurrent_runs, ju.notebook_path, 'spec' AS origin
FROM job_listing l JOIN ju ON l.settings.name = ju.name
UNION ALL
SELECT NULL, name, cluster_id, timeout_seconds, max_concurrent_runs, notebook_path, 'spec'
FROM ju WHERE name NOT IN (SELECT name FROM jl)
UNION ALL
SELECT job_id, settings.name, settings.existing_cluster_id, settings.timeout_seconds, settings.max_concurrent_runs,
       settings.notebook_task.notebook_path, 'listing'
FROM job_listing WHERE settings.name IS NULL OR settings.name NOT IN (SELECT name FROM ju)"""

NOTEBOOK_DEPLOY_JOB_SQL = r"""
SELECT path, '/' || regexp_replace(path, '^\./', '') AS target_path,
       CASE WHEN ends_with(path, '.sql') THEN 'SQL' WHEN ends_with(path, '.scala') THEN 'SCALA'
            WHEN ends_with(path, '.py') THEN 'PYTHON' WHEN ends_with(path, '.r') THEN 'R' END AS language, length
FROM repo_files WHERE contains(path, '/notebooks/')"""

INIT_SCRIPT_DEPLOY_JOB_SQL = r"""
WITH s AS (SELECT path, length, string_split(regexp_replace(path, '^\./', ''), '/') AS segs
           FROM repo_files WHERE contains(path, '/init-scripts/'))
SELECT path, segs[1] AS project, 'dbfs:/init-scripts/' || segs[1] || '/' || segs[len(segs)] AS target_path, length FROM s"""


# --- drift between specs and running clusters ----------------------------------


def cluster_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every existing cluster a usable spec manages, each field whose
    spec value differs from the listing (null-safe): the changes an edit
    would make. One row per (cluster_id, field) with both values as text."""
    specs = usable_cluster_specs(spark, tables).select("cluster_name", *[F.col(f).alias(f"s_{f}") for f in SPEC_FIELDS])
    listing = cluster_listing(spark, tables).select("cluster_id", "cluster_name", *SPEC_FIELDS)
    both = listing.join(specs, "cluster_name")
    pairs = F.array(*[
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"s_{f}").cast("string").alias("spec_value"),
            F.col(f).cast("string").alias("listing_value"),
            (~F.col(f"s_{f}").eqNullSafe(F.col(f))).alias("differs"),
        )
        for f in SPEC_FIELDS
    ])
    return both.select("cluster_id", "cluster_name", F.inline(pairs)).where("differs").drop("differs")


CLUSTER_DRIFT_REPORT_SQL = f"""
WITH {_CLUSTER_SPECS_SQL},
b AS (SELECT l.cluster_id, l.cluster_name, l.spark_version AS lv, l.node_type_id AS ln, l.num_workers AS lw,
             l.autotermination_minutes AS la, cu.spark_version AS sv, cu.node_type_id AS sn, cu.num_workers AS sw,
             cu.autotermination_minutes AS sa
      FROM cluster_listing l JOIN cu USING (cluster_name))
SELECT cluster_id, cluster_name, 'spark_version' AS field, sv AS spec_value, lv AS listing_value FROM b WHERE sv IS DISTINCT FROM lv
UNION ALL SELECT cluster_id, cluster_name, 'node_type_id', sn, ln FROM b WHERE sn IS DISTINCT FROM ln
UNION ALL SELECT cluster_id, cluster_name, 'num_workers', sw::VARCHAR, lw::VARCHAR FROM b WHERE sw IS DISTINCT FROM lw
UNION ALL SELECT cluster_id, cluster_name, 'autotermination_minutes', sa::VARCHAR, la::VARCHAR FROM b WHERE sa IS DISTINCT FROM la"""
