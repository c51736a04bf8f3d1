"""Cluster and job spec documents read from the repository file table.

Spec files are ``*.json`` paths with a ``/clusters/`` or ``/jobs/`` segment.
Each document is parsed once into a VARIANT; fields are read by exact name,
and a field of the wrong JSON type (a quoted number, say) reads as null, so
nothing is coerced silently. Unknown fields are ignored here and kept
verbatim wherever a document is re-sent (see ``deploy``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.json import computed, json_boolean, json_kind, json_string, json_string_map, json_whole, kind_sql, parse_object, variant_map
from meridian.sources import read_table

# Known fields and the JSON kind each must have when present and non-null.
CLUSTER_FIELD_KINDS = {
    "cluster_name": "string",
    "spark_version": "string",
    "node_type_id": "string",
    "driver_node_type_id": "string",
    "num_workers": "integer",
    "autotermination_minutes": "integer",
    "enable_elastic_disk": "boolean",
    "spark_conf": "object",
    "custom_tags": "object",
    "spark_env_vars": "object",
    "ssh_public_keys": "array",
    "init_scripts": "array",
}
JOB_FIELD_KINDS = {
    "name": "string",
    "existing_cluster_id": "string",
    "new_cluster": "object",
    "new_cluster.num_workers": "integer",
    "email_notifications": "object",
    "timeout_seconds": "integer",
    "notebook_task": "object",
    "notebook_task.notebook_path": "string",
    "max_concurrent_runs": "integer",
}
NAME_FIELD = {"cluster": "cluster_name", "job": "name"}


def spec_files(repo: DataFrame, kind: str) -> DataFrame:
    """Spec files of one kind ('cluster' or 'job') with their parsed document
    ``doc`` (null unless the content is exactly one JSON object)."""
    folder = {"cluster": "/clusters/", "job": "/jobs/"}[kind]
    files = repo.where(F.col("path").contains(folder) & F.col("path").endswith(".json"))
    return computed(files, ["path", "content"], [parse_object(F.col("content")).alias("doc")])


def repo_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "repo_files")


def cluster_specs(spark: SparkSession, tables: str) -> DataFrame:
    return cluster_specs_of(repo_files(spark, tables))


def cluster_specs_of(repo: DataFrame) -> DataFrame:
    """Typed cluster spec rows plus the parsed document."""
    files = spec_files(repo, "cluster")
    d = F.col("doc")
    return files.select(
        "path",
        "content",
        "doc",
        d.isNotNull().alias("parse_ok"),
        json_string("doc", "cluster_name").alias("cluster_name"),
        json_string("doc", "spark_version").alias("spark_version"),
        json_string("doc", "node_type_id").alias("node_type_id"),
        json_string("doc", "driver_node_type_id").alias("driver_node_type_id"),
        json_whole("doc", "num_workers").alias("num_workers"),
        json_whole("doc", "autotermination_minutes").alias("autotermination_minutes"),
        json_boolean("doc", "enable_elastic_disk").alias("enable_elastic_disk"),
        json_string_map("doc", "spark_conf").alias("spark_conf"),
        json_string_map("doc", "custom_tags").alias("custom_tags"),
    )


CLUSTER_SPEC_COLUMNS = [
    "path", "parse_ok", "cluster_name", "spark_version", "node_type_id", "driver_node_type_id",
    "num_workers", "autotermination_minutes", "enable_elastic_disk", "spark_conf", "custom_tags",
]


def cluster_spec_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every cluster spec file as one typed row under a declared schema."""
    return cluster_specs(spark, tables).select(*CLUSTER_SPEC_COLUMNS)


def job_specs(spark: SparkSession, tables: str) -> DataFrame:
    return job_specs_of(repo_files(spark, tables))


def job_specs_of(repo: DataFrame) -> DataFrame:
    """Typed job spec rows plus the parsed document."""
    files = spec_files(repo, "job")
    d = F.col("doc")
    return files.select(
        "path",
        "content",
        "doc",
        d.isNotNull().alias("parse_ok"),
        json_string("doc", "name").alias("name"),
        json_string("doc", "existing_cluster_id").alias("cluster_ref"),
        F.when(d.isNotNull(), F.coalesce(json_kind("doc", "new_cluster") == "object", F.lit(False))).alias("has_new_cluster"),
        json_whole("doc", "new_cluster.num_workers").alias("new_cluster_workers"),
        json_whole("doc", "timeout_seconds").alias("timeout_seconds"),
        json_string("doc", "notebook_task.notebook_path").alias("notebook_path"),
        json_whole("doc", "max_concurrent_runs").alias("max_concurrent_runs"),
    )


JOB_SPEC_COLUMNS = [
    "path", "parse_ok", "name", "cluster_ref", "has_new_cluster", "new_cluster_workers",
    "timeout_seconds", "notebook_path", "max_concurrent_runs",
]


def job_spec_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every job spec file as one typed row under a declared schema."""
    return job_specs(spark, tables).select(*JOB_SPEC_COLUMNS)


def _bad_type(kinds: dict[str, str]) -> Column:
    return F.expr(" OR ".join(f"coalesce({kind_sql('doc', f)} NOT IN ('null', '{kind}'), false)" for f, kind in kinds.items()))


def _named(files: DataFrame, kind: str) -> DataFrame:
    """Spec files of one kind with their name and the checks that need only
    the document."""
    name_field = NAME_FIELD[kind]
    kinds = CLUSTER_FIELD_KINDS if kind == "cluster" else JOB_FIELD_KINDS
    return files.select(
        "path", "doc", F.lit(kind).alias("kind"),
        json_string("doc", name_field).alias("name"),
        json_kind("doc", name_field).alias("_nk"),
        _bad_type(kinds).alias("_bad"),
    )


def with_status(named: DataFrame) -> DataFrame:
    """Status of each spec file: the first of 'unparsable', 'missing_name'
    (absent or null), 'bad_type', 'duplicate_name' (another file of the same
    kind has the same string name), else 'ok'. Names are counted per
    (kind, name) with one aggregate joined back, so files without a name
    never gather in one task."""
    counts = named.where(F.col("name").isNotNull()).groupBy(
        F.col("kind").alias("_ck"), F.col("name").alias("_cn")
    ).agg(F.count(F.lit(1)).alias("_dup"))
    joined = named.join(counts, (named["kind"] == counts["_ck"]) & (named["name"] == counts["_cn"]), "left")
    status = (
        F.when(F.col("doc").isNull(), "unparsable")
        .when(F.col("_nk").isNull() | (F.col("_nk") == "null"), "missing_name")
        .when(F.col("_bad"), "bad_type")
        .when(F.coalesce(F.col("_dup"), F.lit(0)) > 1, "duplicate_name")
        .otherwise("ok")
    )
    return joined.select("path", "doc", "kind", "name", status.alias("status"))


def validated(files: DataFrame, kind: str) -> DataFrame:
    """Status of each spec file of one kind (see ``with_status``)."""
    return with_status(_named(files, kind))


def spec_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """One status row per cluster and job spec file."""
    return spec_report(repo_files(spark, tables))


def spec_report(repo: DataFrame) -> DataFrame:
    """(path, kind, name, status) of every spec among the files; both kinds share one
    name count and one join."""
    both = _named(spec_files(repo, "cluster"), "cluster").unionByName(_named(spec_files(repo, "job"), "job"))
    return with_status(both).select("path", "kind", "name", "status")


def cluster_conf_entries(spark: SparkSession, tables: str) -> DataFrame:
    """One row per engine setting of each cluster spec; dotted keys whole,
    non-string values null."""
    specs = cluster_specs(spark, tables).where(F.col("parse_ok") & (json_kind("doc", "spark_conf") == "object"))
    entries = specs.select("path", "cluster_name", F.explode(variant_map(F.col("doc"), "spark_conf")).alias("conf_key", "_v"))
    return entries.select(
        "path", "cluster_name", "conf_key",
        F.when(F.schema_of_variant(F.col("_v")) == "STRING", F.col("_v").cast("string")).alias("conf_value"),
    )


# Reference SQL (DuckDB) for the typed spec tables and the validation report.
_DUCK_DOC = "CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content END"


def _duck_str(f: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{f}') = 'VARCHAR' THEN doc->>'$.{f}' END"


def _duck_int(f: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.{f}')::BIGINT END"


CLUSTER_SPEC_TABLE_SQL = f"""
WITH f AS (SELECT path, {_DUCK_DOC} AS doc FROM repo_files WHERE path LIKE '%/clusters/%' AND path LIKE '%.json')
SELECT path, doc IS NOT NULL AS parse_ok, {_duck_str('cluster_name')} AS cluster_name,
       {_duck_str('spark_version')} AS spark_version, {_duck_str('node_type_id')} AS node_type_id,
       {_duck_str('driver_node_type_id')} AS driver_node_type_id, {_duck_int('num_workers')} AS num_workers,
       {_duck_int('autotermination_minutes')} AS autotermination_minutes,
       CASE WHEN json_type(doc, '$.enable_elastic_disk') = 'BOOLEAN' THEN (doc->>'$.enable_elastic_disk')::BOOLEAN END AS enable_elastic_disk,
       CASE WHEN json_type(doc, '$.spark_conf') = 'OBJECT' THEN json_transform(doc->'$.spark_conf', '"MAP(VARCHAR, VARCHAR)"') END AS spark_conf,
       CASE WHEN json_type(doc, '$.custom_tags') = 'OBJECT' THEN json_transform(doc->'$.custom_tags', '"MAP(VARCHAR, VARCHAR)"') END AS custom_tags
FROM f"""

JOB_SPEC_TABLE_SQL = f"""
WITH f AS (SELECT path, {_DUCK_DOC} AS doc FROM repo_files WHERE path LIKE '%/jobs/%' AND path LIKE '%.json')
SELECT path, doc IS NOT NULL AS parse_ok, {_duck_str('name')} AS name, {_duck_str('existing_cluster_id')} AS cluster_ref,
       CASE WHEN doc IS NOT NULL THEN coalesce(json_type(doc, '$.new_cluster') = 'OBJECT', false) END AS has_new_cluster,
       {_duck_int('new_cluster.num_workers')} AS new_cluster_workers, {_duck_int('timeout_seconds')} AS timeout_seconds,
       {_duck_str('notebook_task.notebook_path')} AS notebook_path, {_duck_int('max_concurrent_runs')} AS max_concurrent_runs
FROM f"""


def _duck_bad(kinds: dict[str, str]) -> str:
    duck = {"string": "('VARCHAR')", "integer": "('BIGINT', 'UBIGINT')", "boolean": "('BOOLEAN')", "object": "('OBJECT')", "array": "('ARRAY')"}
    return " OR ".join(
        f"coalesce(json_type(doc, '$.{f}') NOT IN ('NULL') AND json_type(doc, '$.{f}') NOT IN {duck[k]}, false)"
        for f, k in kinds.items()
    )


SPEC_VALIDATION_REPORT_SQL = f"""
WITH f AS (
  SELECT path, 'cluster' AS kind, {_DUCK_DOC} AS doc, 'cluster_name' AS nf FROM repo_files WHERE path LIKE '%/clusters/%' AND path LIKE '%.json'
  UNION ALL
  SELECT path, 'job' AS kind, {_DUCK_DOC} AS doc, 'name' AS nf FROM repo_files WHERE path LIKE '%/jobs/%' AND path LIKE '%.json'),
n AS (
  SELECT *, CASE WHEN json_type(doc, '$.' || nf) = 'VARCHAR' THEN doc->>('$.' || nf) END AS name,
         json_type(doc, '$.' || nf) AS nk,
         CASE WHEN kind = 'cluster' THEN ({_duck_bad(CLUSTER_FIELD_KINDS)}) ELSE ({_duck_bad(JOB_FIELD_KINDS)}) END AS bad
  FROM f)
SELECT path, kind, name,
       CASE WHEN doc IS NULL THEN 'unparsable'
            WHEN nk IS NULL OR nk = 'NULL' THEN 'missing_name'
            WHEN bad THEN 'bad_type'
            WHEN name IS NOT NULL AND count(*) OVER (PARTITION BY kind, name) > 1 THEN 'duplicate_name'
            ELSE 'ok' END AS status
FROM n"""


CLUSTER_CONF_ENTRIES_SQL = f"""
WITH cf AS (SELECT path, {_DUCK_DOC} AS doc FROM repo_files WHERE contains(path, '/clusters/') AND ends_with(path, '.json')),
sc AS (SELECT path, {_duck_str('cluster_name')} AS cluster_name, doc->'$.spark_conf' AS conf
       FROM cf WHERE doc IS NOT NULL AND json_type(doc, '$.spark_conf') = 'OBJECT'),
k AS (SELECT path, cluster_name, conf, unnest(json_keys(conf)) AS conf_key FROM sc)
SELECT path, cluster_name, conf_key, CASE WHEN json_type(conf->conf_key) = 'VARCHAR' THEN conf->>conf_key END AS conf_value FROM k"""
