"""What a workspace holds beyond its repository: plan its removal, or its export.

Clusters and jobs are undeclared when no spec file of their kind has exactly their name;
one without a name is always undeclared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import reconcile as C
from meridian.plans.deploy import cluster_listing, job_listing
from meridian.plans.specs import cluster_specs_of, job_specs_of, repo_files
from meridian.session import run_dir
from meridian.sinks import saved, write_all
from meridian.sources import write_tree

CLUSTER_DOCUMENT = ["cluster_name", "spark_version", "node_type_id", "num_workers", "autotermination_minutes", "cluster_source"]


def _declarations(repo: DataFrame) -> DataFrame:
    """(kind, name, cluster_ref, broken) per spec file; ``broken`` is the text of a file
    that can't be parsed."""
    broken = F.when(~F.col("parse_ok"), F.col("content")).alias("broken")
    clusters = cluster_specs_of(repo).select(F.lit("cluster").alias("kind"), F.col("cluster_name").alias("name"), F.lit(None).cast("string").alias("cluster_ref"), broken)
    return saved(clusters.unionByName(job_specs_of(repo).select(F.lit("job").alias("kind"), "name", "cluster_ref", broken)), "declarations")


def _undeclared(declarations: DataFrame, clusters: DataFrame, jobs: DataFrame) -> DataFrame:
    """(kind, id, name) of every cluster and job that no spec file declares."""
    items = clusters.select(F.lit("cluster").alias("kind"), F.col("cluster_id").alias("id"), F.col("cluster_name").alias("name")).unionByName(
        jobs.select(F.lit("job").alias("kind"), F.col("job_id").cast("string").alias("id"), F.col("settings.name").alias("name"))
    )
    return items.join(declarations.select("kind", "name"), ["kind", "name"], "left_anti").select("kind", "id", "name")


def _between_quotes(texts: DataFrame, col: str, marks: int) -> DataFrame:
    """Every distinct string ``mention`` that stands between two double quotes of a text
    and holds at most ``marks`` of them itself."""
    pieces = F.split(col, '"')
    runs = lambda more: F.transform(
        F.sequence(F.lit(2), F.size("pieces") - 1 - more), lambda first: F.array_join(F.slice("pieces", first, more + 1), '"')
    )
    fits = lambda more: F.when(F.size("pieces") >= more + 3, runs(more)).otherwise(F.array().cast("array<string>"))
    every = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(marks)), fits))
    return texts.select(pieces.alias("pieces")).select(F.explode(every).alias("mention")).distinct()


def run_workspace_cleanup(repo: DataFrame, clusters: DataFrame, jobs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Plan what to delete because the repository no longer declares it: (kind, id, name,
    action) per undeclared cluster and job.

    The action is ``unclear`` for an item without a name, or one that a broken spec file
    mentions between double quotes: that file may declare or need it. It is ``in_use`` for a
    cluster that a job spec names or a job runs on, unless that job is deleted too. All others
    are ``delete``. Writes the plan under ``out_dir`` and returns it as written.
    """
    spark = repo.sparkSession
    out_dir = out_dir or run_dir(spark, "workspace_cleanup")
    declarations = _declarations(repo)
    items = saved(_undeclared(declarations, clusters, jobs), "undeclared")
    marks = items.agg(F.max(F.length("name") - F.length(F.replace("name", F.lit('"'), F.lit(""))))).first()[0] or 0
    mentions = _between_quotes(declarations.where("broken IS NOT NULL"), "broken", marks)
    items = items.join(mentions, F.col("name") == F.col("mention"), "left")
    items = saved(items.select("kind", "id", "name", (F.col("name").isNull() | F.col("mention").isNotNull()).alias("unclear")), "undeclared-marked")

    going = items.where("kind = 'job' AND NOT unclear").select("id")
    staying = jobs.join(going, F.col("job_id").cast("string") == F.col("id"), "left_anti")
    named = C.matched(clusters, declarations.where("cluster_ref IS NOT NULL"), "cluster_name", "cluster_ref")
    used = named.select(F.col("cluster_id").alias("used")).union(staying.select("settings.existing_cluster_id")).distinct()
    plan = items.join(used, (F.col("kind") == "cluster") & (F.col("id") == F.col("used")), "left").select(
        "kind", "id", "name", F.when(F.col("unclear"), "unclear").when(F.col("used").isNotNull(), "in_use").otherwise("delete").alias("action")
    )
    plan.write.mode("overwrite").parquet(os.path.join(out_dir, "plan"))
    return spark.read.parquet(os.path.join(out_dir, "plan"))


def workspace_cleanup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Plan the removal of clusters and jobs that the repository no longer declares."""
    return run_workspace_cleanup(repo_files(spark, tables), cluster_listing(spark, tables), job_listing(spark, tables))


def run_workspace_export(repo: DataFrame, clusters: DataFrame, jobs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Bring a workspace under source control: (kind, id, name, document) per undeclared
    cluster and job, ``document`` being the text of a new spec file.

    A job names its cluster instead of giving the id, if the name is that cluster's alone.
    Null fields are left out. Items without a name, or with one that another item of their
    kind has, get no document, as specs need names of their own.

    Writes under ``out_dir`` the table ``items``, the table ``without_document``, and each
    document as a file ``specs/workspace/<kind>s/<id>.json``.
    """
    spark = repo.sparkSession
    out_dir = out_dir or run_dir(spark, "workspace_export")
    items = saved(_undeclared(_declarations(repo), clusters, jobs), "undeclared")
    alone = items.where("name IS NOT NULL").groupBy("kind", "name").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("kind", "name")

    text = lambda value: F.to_json(value, {"ignoreNullFields": "true"}).alias("document")
    own_name = C.key_matches(clusters, "cluster_name", "cluster_id").where("_n = 1")
    placed = jobs.join(own_name, F.col("settings.existing_cluster_id") == F.col("_id"), "left")
    settings = F.col("settings").withField("existing_cluster_id", F.coalesce("_name", "settings.existing_cluster_id"))
    documents = clusters.select(F.lit("cluster").alias("kind"), F.col("cluster_id").alias("id"), text(F.struct(*CLUSTER_DOCUMENT))).unionByName(
        placed.select(F.lit("job").alias("kind"), F.col("job_id").cast("string").alias("id"), text(settings))
    )
    documents = documents.join(items.join(alone, ["kind", "name"], "left_semi").select("kind", "id"), ["kind", "id"])

    path = lambda name: os.path.join(out_dir, name)
    items.join(documents, ["kind", "id"], "left").select("kind", "id", "name", "document").write.mode("overwrite").parquet(path("items"))
    exported = spark.read.parquet(path("items"))
    write_all({path("without_document"): exported.where("document IS NULL").drop("document")})
    file = F.concat(F.lit("workspace/"), "kind", F.lit("s/"), F.url_encode("id"), F.lit(".json"))
    write_tree(exported.where("document IS NOT NULL").select(file.alias("path"), F.col("document").alias("content")), path("specs"))
    return exported


def workspace_export_job(spark: SparkSession, tables: str) -> DataFrame:
    """A spec document for every cluster and job that no spec file declares yet."""
    return run_workspace_export(repo_files(spark, tables), cluster_listing(spark, tables), job_listing(spark, tables))


# --- reference SQL (DuckDB) ----------------------------------------------------

_UNDECLARED_SQL = """
f AS (SELECT contains(path, '/clusters/') AS of_cluster, contains(path, '/jobs/') AS of_job, content,
             CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content END AS doc
      FROM repo_files WHERE ends_with(path, '.json') AND (contains(path, '/clusters/') OR contains(path, '/jobs/'))),
d AS (SELECT 'cluster' AS kind, doc->>'$.cluster_name' AS name FROM f WHERE of_cluster AND json_type(doc, '$.cluster_name') = 'VARCHAR'
      UNION ALL SELECT 'job', doc->>'$.name' FROM f WHERE of_job AND json_type(doc, '$.name') = 'VARCHAR'),
i AS (SELECT 'cluster' AS kind, cluster_id AS id, cluster_name AS name FROM cluster_listing
      UNION ALL SELECT 'job', job_id::VARCHAR, settings.name FROM job_listing),
u AS (SELECT * FROM i WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.kind = i.kind AND d.name = i.name))"""

WORKSPACE_CLEANUP_JOB_SQL = f"""
WITH {_UNDECLARED_SQL},
m AS (SELECT *, name IS NULL OR EXISTS (SELECT 1 FROM f WHERE doc IS NULL AND contains(content, '"' || name || '"')) AS unclear FROM u),
used AS (SELECT cluster_id FROM cluster_listing WHERE cluster_name IN (
           SELECT doc->>'$.existing_cluster_id' FROM f WHERE of_job AND json_type(doc, '$.existing_cluster_id') = 'VARCHAR')
         UNION SELECT settings.existing_cluster_id FROM job_listing
         WHERE job_id::VARCHAR NOT IN (SELECT id FROM m WHERE kind = 'job' AND NOT unclear))
SELECT kind, id, name, CASE WHEN unclear THEN 'unclear'
                            WHEN kind = 'cluster' AND EXISTS (SELECT 1 FROM used WHERE cluster_id = id) THEN 'in_use' ELSE 'delete' END AS action
FROM m"""

WORKSPACE_EXPORT_JOB_SQL = f"""
WITH {_UNDECLARED_SQL},
o AS (SELECT cluster_name, any_value(cluster_id) AS cluster_id FROM cluster_listing WHERE cluster_name IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
t AS (SELECT 'cluster' AS kind, cluster_id AS id, to_json({{{", ".join(f"'{c}': {c}" for c in CLUSTER_DOCUMENT)}}}) AS document FROM cluster_listing
      UNION ALL
      SELECT 'job', job_id::VARCHAR, to_json({{'name': settings.name, 'existing_cluster_id': coalesce(o.cluster_name, settings.existing_cluster_id),
             'timeout_seconds': settings.timeout_seconds, 'max_concurrent_runs': settings.max_concurrent_runs, 'notebook_task': settings.notebook_task}})
      FROM job_listing LEFT JOIN o ON o.cluster_id = settings.existing_cluster_id)
SELECT kind, id, name, CASE WHEN name IS NOT NULL AND count(*) OVER (PARTITION BY kind, name) = 1
                            THEN json_merge_patch('{{}}', document)::VARCHAR END AS document
FROM u JOIN t USING (kind, id)"""
