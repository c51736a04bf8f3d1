"""The deployable repository as a table of files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import classify_suffix, file_name, folder, project, suffix
from meridian.plans.deploy import notebook_files, notebook_uploads
from meridian.plans.specs import job_specs, repo_files, spec_report
from meridian.session import run_dir
from meridian.sinks import saved
from meridian.sources import read_tree, write_tree


def repo_file_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Every file with its project, folder, file name and suffix."""
    return repo_files(spark, tables).select(
        "path",
        project("path").alias("project"),
        folder("path").alias("folder"),
        file_name("path").alias("file_name"),
        suffix("path").alias("suffix"),
        "length",
    )


REPO_FILE_LISTING_SQL = r"""
WITH s AS (SELECT path, length, string_split(regexp_replace(path, '^\./', ''), '/') AS segs FROM repo_files)
SELECT path, segs[1] AS project,
       CASE WHEN len(segs) <= 2 THEN '' ELSE array_to_string(segs[2:len(segs) - 1], '/') END AS folder,
       segs[len(segs)] AS file_name,
       nullif(regexp_extract(segs[len(segs)], '\.([^.]+)$', 1), '') AS suffix, length
FROM s"""


def workspace_language_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Notebook files and bytes per project and upload language."""
    files = notebook_files(spark, tables)
    return files.groupBy(project("path").alias("project"), classify_suffix("path").alias("language")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes")
    )


LANGUAGE_SQL = """CASE WHEN ends_with(path, '.sql') THEN 'SQL' WHEN ends_with(path, '.scala') THEN 'SCALA'
            WHEN ends_with(path, '.py') THEN 'PYTHON' WHEN ends_with(path, '.r') THEN 'R' END"""

WORKSPACE_LANGUAGE_SUMMARY_SQL = rf"""
SELECT split_part(regexp_replace(path, '^\./', ''), '/', 1) AS project, {LANGUAGE_SQL} AS language,
       count(*)::BIGINT AS n_files, sum(length)::BIGINT AS total_bytes
FROM repo_files WHERE contains(path, '/notebooks/') GROUP BY ALL"""


def job_notebook_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Job specs whose notebook path matches no repository file."""
    specs = job_specs(spark, tables).where(F.col("parse_ok") & F.col("notebook_path").isNotNull())
    paths = repo_files(spark, tables).select(F.regexp_replace("path", r"^\./", "/").alias("_p"))
    return specs.join(paths, specs["notebook_path"] == paths["_p"], "left_anti").select("path", "name", "notebook_path")


JOB_NOTEBOOK_MISSING_SQL = r"""
WITH f AS (SELECT path, content AS doc FROM repo_files
           WHERE contains(path, '/jobs/') AND ends_with(path, '.json') AND json_valid(content) AND json_type(content) = 'OBJECT'),
n AS (SELECT path, CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc->>'$.name' END AS name,
             CASE WHEN json_type(doc, '$.notebook_task.notebook_path') = 'VARCHAR' THEN doc->>'$.notebook_task.notebook_path' END AS notebook_path
      FROM f)
SELECT path, name, notebook_path FROM n
WHERE notebook_path IS NOT NULL AND notebook_path NOT IN (SELECT regexp_replace(path, '^\./', '/') FROM repo_files)"""


def run_checkout(spark: SparkSession, folder: str, workspace: str, out_dir: str | None = None) -> DataFrame:
    """Take in a checked-out repository from disk: (path, n_bytes, sha256, spec_status),
    one row per file below ``folder``, empty and hidden ones too.

    Each environment can compare the digests to see that it received the same files.
    ``spec_status`` is the validation status of a cluster or job spec and null for other
    files. Writes the list and the broken specs with their status under ``out_dir``, and
    copies every notebook to the folder ``workspace``, replacing files of the same path.
    """
    out_dir = out_dir or run_dir(spark, "checkout")
    files = saved(read_tree(spark, folder).withColumn("path", F.concat(F.lit("./"), "path")), "checkout-files")
    texts = files.select("path", "length", F.try_validate_utf8(F.col("content").cast("string")).alias("content"))
    status = saved(spec_report(texts).select("path", F.col("status").alias("spec_status")), "spec-status")
    listed = files.select("path", F.octet_length("content").cast("long").alias("n_bytes"), F.sha2("content", 256).alias("sha256"))
    listed.join(status, "path", "left").write.mode("overwrite").parquet(os.path.join(out_dir, "files"))
    broken = status.where("spec_status <> 'ok'").join(files.select("path", "content"), "path")
    broken.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    write_tree(notebook_uploads(files).select(F.ltrim("target_path", F.lit("/")).alias("path"), "content"), workspace)
    return spark.read.parquet(os.path.join(out_dir, "files"))
