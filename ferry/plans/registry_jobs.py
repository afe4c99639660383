"""Registry jobs: parsing, selecting, routing and validating sources.

Each job takes the session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import registry as R
from ferry.plans.inputs import SOURCE_TABLES, credentials_key, registry
from ferry.session import fresh_dir


def active_source_select(spark: SparkSession, folder: str) -> DataFrame:
    """Table sources the table connector loads."""
    sc, ds = registry(spark, folder)
    return R.active_source_select(sc, ds)


def dataset_catalog_union(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets the table connector knows."""
    return R.dataset_catalog_union(registry(spark, folder)[1])


def dataset_route(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's entry topic, envelope settings and data version."""
    sc, ds = registry(spark, folder)
    return R.dataset_route(sc, ds)


def orphan_source_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sources pointing at a dataset that does not exist."""
    sc, ds = registry(spark, folder)
    return R.orphan_source_report(sc, ds)


def registry_config_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed dataset configuration."""
    return R.registry_config_parse(registry(spark, folder)[1])


def source_config_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed source configuration and stored stats."""
    return R.source_config_parse(registry(spark, folder)[0])


def envelope_key_clash_check(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets whose envelope keys are missing or clash."""
    return R.envelope_key_clash_check(registry(spark, folder)[1])


def stream_source_select(spark: SparkSession, folder: str) -> DataFrame:
    """Topic sources the stream connector reads."""
    return R.stream_source_select(registry(spark, folder)[0])


def stream_route_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each topic source reads and where its messages go."""
    sc, ds = registry(spark, folder)
    return R.stream_route_plan(sc, ds)


def column_decrypt(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Decrypted credential text of each source holding a ciphertext."""
    return R.column_decrypt(registry(spark, folder)[0], credentials_key(spark, key))


def source_credentials(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Decrypted username and password of each source holding a ciphertext."""
    return R.source_credentials(registry(spark, folder)[0], credentials_key(spark, key))


def jdbc_connection_spec(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Resolved JDBC connection of every table source and why it is unusable."""
    return R.jdbc_connection_spec(registry(spark, folder)[0], credentials_key(spark, key))


def registry_config_validation(spark: SparkSession, folder: str, key: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Validate every source configuration before a run.

    Valid sources are written to ``<out>/valid`` for the run and invalid ones,
    with their problems, to ``<out>/quarantine``; returns the full check.
    """
    sc, ds = registry(spark, folder)
    checked = R.registry_config_validation(sc, ds, credentials_key(spark, key), list(SOURCE_TABLES))
    out = out_dir or fresh_dir(spark, "validation")
    flagged = sc.join(checked.select(F.col("source_id").alias("id"), "valid", "problems"), "id")
    flagged.where("valid").drop("valid", "problems").write.parquet(f"{out}/valid")
    flagged.where("not valid").write.parquet(f"{out}/quarantine")
    valid = spark.read.parquet(f"{out}/valid").select(F.col("id").alias("source_id"), F.lit(True).alias("valid"),
                                                       F.array().cast("array<string>").alias("problems"))
    bad = spark.read.parquet(f"{out}/quarantine").select(F.col("id").alias("source_id"), "valid", "problems")
    return valid.unionByName(bad)


# Reference SQL (DuckDB, tables as views under their names) -------------------

ACTIVE_TABLE_SOURCES_SQL = """
SELECT s.id AS source_id, s.dataset_id, s.connector_type, s.status
FROM source_configs s
WHERE lower(s.connector_type) = 'jdbc' AND s.status = 'Live'
  AND s.dataset_id IN (SELECT id FROM datasets
                       WHERE status = 'Live' AND type IN ('dataset', 'master-dataset'))
"""

TABLE_DATASETS_SQL = """
SELECT id AS dataset_id, type, status, coalesce(data_version, 1) AS data_version
FROM datasets WHERE type IN ('dataset', 'master-dataset')
"""

ORPHAN_SOURCES_SQL = """
SELECT id AS source_id, dataset_id, connector_type, status
FROM source_configs s
WHERE NOT EXISTS (SELECT 1 FROM datasets d WHERE d.id = s.dataset_id)
"""

_DATASET_FIELDS = """
  CASE WHEN json_type(x, '$.is_batch_event') = 'BOOLEAN'
       THEN json_extract(x, '$.is_batch_event')::BOOLEAN END AS is_batch_event,
  CASE WHEN json_type(x, '$.extraction_key') = 'VARCHAR'
       THEN json_extract_string(x, '$.extraction_key') END AS extraction_key,
  CASE WHEN json_type(x, '$.batch_id') = 'VARCHAR' THEN json_extract_string(x, '$.batch_id') END AS batch_id,
  CASE WHEN json_type(x, '$.dedup_config.drop_duplicates') = 'BOOLEAN'
       THEN json_extract(x, '$.dedup_config.drop_duplicates')::BOOLEAN END AS drop_duplicates,
  CASE WHEN json_type(x, '$.dedup_config.dedup_key') = 'VARCHAR'
       THEN json_extract_string(x, '$.dedup_config.dedup_key') END AS dedup_key,
  CASE WHEN json_type(x, '$.dedup_config.dedup_period') IN ('BIGINT', 'UBIGINT')
       THEN json_extract(x, '$.dedup_config.dedup_period')::BIGINT END AS dedup_period,
  CASE WHEN json_type(y, '$.entry_topic') = 'VARCHAR' THEN json_extract_string(y, '$.entry_topic') END AS entry_topic,
  CASE WHEN json_type(y, '$.data_key') = 'VARCHAR' THEN json_extract_string(y, '$.data_key') END AS data_key,
  CASE WHEN json_type(y, '$.timestamp_key') = 'VARCHAR'
       THEN json_extract_string(y, '$.timestamp_key') END AS timestamp_key
"""

_PARSED_DATASETS = f"""
SELECT id, type, status, data_version, tags, x IS NOT NULL AS has_config, {_DATASET_FIELDS}
FROM (SELECT *,
        CASE WHEN json_valid(extraction_config) AND json_type(extraction_config) = 'OBJECT'
             THEN extraction_config::JSON END AS x,
        CASE WHEN json_valid(dataset_config) AND json_type(dataset_config) = 'OBJECT'
             THEN dataset_config::JSON END AS y
      FROM datasets)
"""

DATASET_CONFIG_SQL = f"""
SELECT id AS dataset_id, is_batch_event, extraction_key, batch_id, drop_duplicates, dedup_key, dedup_period,
       entry_topic, data_key, timestamp_key, coalesce(data_version, 1) AS data_version, tags
FROM ({_PARSED_DATASETS})
"""

DATASET_ROUTES_SQL = f"""
SELECT s.id AS source_id, s.dataset_id, d.entry_topic, d.is_batch_event, d.extraction_key, d.dedup_key,
       coalesce(d.data_version, 1) AS data_version
FROM source_configs s JOIN ({_PARSED_DATASETS}) d ON d.id = s.dataset_id
"""

ENVELOPE_KEY_CHECK_SQL = f"""
SELECT id AS dataset_id, reason IS NULL AS ok, reason
FROM (SELECT id, CASE
        WHEN NOT has_config THEN 'missing extraction config'
        WHEN lower(extraction_key) IN ('dataset', 'syncts', 'ingest_meta')
          OR lower(dedup_key) IN ('dataset', 'syncts', 'ingest_meta')
          OR lower(extraction_key) = lower(dedup_key) THEN 'clashing key'
        WHEN coalesce(extraction_key, '') = '' OR coalesce(dedup_key, '') = '' THEN 'missing key'
      END AS reason
      FROM ({_PARSED_DATASETS}))
"""


SOURCE_CONFIG_SQL = """
SELECT id AS source_id,
  CASE WHEN json_type(c, '$.type') = 'VARCHAR' THEN json_extract_string(c, '$.type') END AS db_type,
  CASE WHEN json_type(c, '$.connection.host') = 'VARCHAR' THEN json_extract_string(c, '$.connection.host') END AS host,
  CASE WHEN json_type(c, '$.connection.port') = 'VARCHAR' THEN json_extract_string(c, '$.connection.port') END AS port,
  CASE WHEN json_type(c, '$.databaseName') = 'VARCHAR' THEN json_extract_string(c, '$.databaseName') END
    AS database_name,
  CASE WHEN json_type(c, '$.tableName') = 'VARCHAR' THEN json_extract_string(c, '$.tableName') END AS table_name,
  CASE WHEN json_type(c, '$.batchSize') IN ('BIGINT', 'UBIGINT') THEN json_extract(c, '$.batchSize')::INTEGER END
    AS batch_size,
  CASE WHEN json_type(c, '$.timestampColumn') = 'VARCHAR' THEN json_extract_string(c, '$.timestampColumn') END
    AS timestamp_column,
  CASE WHEN json_type(c, '$.pollingInterval.type') = 'VARCHAR'
       THEN json_extract_string(c, '$.pollingInterval.type') END AS polling_type,
  CASE WHEN json_type(c, '$.pollingInterval.schedule') = 'VARCHAR'
       THEN json_extract_string(c, '$.pollingInterval.schedule') END AS polling_schedule,
  CASE WHEN json_type(c, '$.authenticationMechanism.encrypted') = 'BOOLEAN'
       THEN json_extract(c, '$.authenticationMechanism.encrypted')::BOOLEAN END AS encrypted,
  CASE WHEN json_type(c, '$.kafkaBrokers') = 'VARCHAR' THEN json_extract_string(c, '$.kafkaBrokers') END AS brokers,
  CASE WHEN json_type(c, '$.topic') = 'VARCHAR' THEN json_extract_string(c, '$.topic') END AS topic,
  CASE WHEN json_type(s, '$.records') IN ('BIGINT', 'UBIGINT') THEN json_extract(s, '$.records')::BIGINT END
    AS records,
  CASE WHEN json_type(s, '$.last_fetch_timestamp') = 'VARCHAR'
       THEN timezone('UTC', strptime(json_extract_string(s, '$.last_fetch_timestamp'), '%Y-%m-%dT%H:%M:%S.%f')) END
    AS last_fetch_timestamp,
  CASE WHEN json_type(s, '$.disconnections') IN ('BIGINT', 'UBIGINT')
       THEN json_extract(s, '$.disconnections')::BIGINT END AS disconnections
FROM (SELECT *,
        CASE WHEN json_valid(connector_config) AND json_type(connector_config) = 'OBJECT'
             THEN connector_config::JSON END AS c,
        CASE WHEN json_valid(connector_stats) AND json_type(connector_stats) = 'OBJECT'
             THEN connector_stats::JSON END AS s
      FROM source_configs)
"""

TOPIC_SOURCES_SQL = """
SELECT id AS source_id, dataset_id, status,
  CASE WHEN json_type(connector_config, '$.kafkaBrokers') = 'VARCHAR'
       THEN json_extract_string(connector_config, '$.kafkaBrokers') END AS brokers,
  CASE WHEN json_type(connector_config, '$.topic') = 'VARCHAR'
       THEN json_extract_string(connector_config, '$.topic') END AS topic
FROM source_configs WHERE lower(connector_type) = 'kafka'
"""

TOPIC_ROUTE_PLAN_SQL = f"""
WITH t AS (SELECT * FROM ({TOPIC_SOURCES_SQL})),
     r AS (SELECT t.*, d.entry_topic FROM t LEFT JOIN ({_PARSED_DATASETS}) d ON d.id = t.dataset_id)
SELECT source_id, brokers, topic, 'kafka-' || topic || '-consumer' AS group_id, dataset_id, entry_topic,
       CASE WHEN entry_topic IS NOT NULL THEN count(*) OVER (PARTITION BY entry_topic) END AS fan_in
FROM r
"""
