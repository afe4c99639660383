"""The registry: datasets (destinations) and source configurations.

Registry tables hold JSON configuration as text.  These operators parse it
into typed columns, pick the sources each connector serves, route sources to
their dataset's entry topic and check configurations before a run.  The
registry is small, so joins against it are left to adaptive execution, which
broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.crypto import credentials, decrypt_text
from ferry.functions.json import parse_object, typed_field

# Dataset types the table connector serves.
TABLE_DATASET_TYPES = ("dataset", "master-dataset")
# Database types the table connector can reach, with their JDBC driver classes.
JDBC_DRIVERS = {"postgresql": "org.postgresql.Driver", "mysql": "com.mysql.cj.jdbc.Driver"}
LIVE = "Live"
DEFAULT_META_FIELD = "ingest_meta"


def _text(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def parse_datasets(datasets: DataFrame) -> DataFrame:
    """Typed view of ``datasets``: envelope settings, entry topic and version.

    Absent fields, null JSON and values of another JSON type give null;
    ``data_version`` null reads as 1.  Each JSON column is parsed once, in its
    own projection, and fields are read from the parsed value.
    """
    tags = F.col("tags") if "tags" in datasets.columns else F.lit(None).cast("array<string>").alias("tags")
    staged = datasets.select(
        "id", "type", "status", "data_version", tags,
        parse_object(F.col("extraction_config")).alias("_ec"),
        parse_object(F.col("dataset_config")).alias("_dc"))
    staged = staged.withColumn("_dedup", typed_field(F.col("_ec"), "$.dedup_config", "object"))
    ec, dedup, dc = F.col("_ec"), F.col("_dedup"), F.col("_dc")
    return staged.select(
        F.col("id").alias("dataset_id"),
        "type",
        "status",
        ec.isNotNull().alias("has_extraction_config"),
        typed_field(ec, "$.is_batch_event", "boolean").alias("is_batch_event"),
        typed_field(ec, "$.extraction_key", "string").alias("extraction_key"),
        typed_field(ec, "$.batch_id", "string").alias("batch_id"),
        typed_field(dedup, "$.drop_duplicates", "boolean").alias("drop_duplicates"),
        typed_field(dedup, "$.dedup_key", "string").alias("dedup_key"),
        typed_field(dedup, "$.dedup_period", "bigint").alias("dedup_period"),
        typed_field(dc, "$.entry_topic", "string").alias("entry_topic"),
        typed_field(dc, "$.data_key", "string").alias("data_key"),
        typed_field(dc, "$.timestamp_key", "string").alias("timestamp_key"),
        F.coalesce(F.col("data_version"), F.lit(1)).cast("int").alias("data_version"),
        "tags",
    )


def registry_config_parse(datasets: DataFrame) -> DataFrame:
    return parse_datasets(datasets).select(
        "dataset_id", "is_batch_event", "extraction_key", "batch_id", "drop_duplicates", "dedup_key",
        "dedup_period", "entry_topic", "data_key", "timestamp_key", "data_version", "tags")


def _stats_timestamp(text: Column) -> Column:
    # Stored cursors are UTC wall-clock text 'YYYY-MM-DDTHH:MM:SS.ffffff'.
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))


def parse_sources(source_configs: DataFrame) -> DataFrame:
    """Typed view of ``source_configs``: connection, paging, topic and stored stats.

    Text is kept as given; absent fields, null JSON, '{}' and values of another
    JSON type give null.  Each JSON column is parsed once.
    """
    staged = source_configs.select(
        "id", "dataset_id", "connector_type", "status",
        parse_object(F.col("connector_config")).alias("_cc"),
        parse_object(F.col("connector_stats")).alias("_st"))
    cc = F.col("_cc")
    staged = staged.select(
        "*", typed_field(cc, "$.connection", "object").alias("_conn"),
        typed_field(cc, "$.pollingInterval", "object").alias("_poll"),
        typed_field(cc, "$.authenticationMechanism", "object").alias("_auth"))
    conn, poll, auth, st = F.col("_conn"), F.col("_poll"), F.col("_auth"), F.col("_st")
    return staged.select(
        F.col("id").alias("source_id"),
        "dataset_id",
        "connector_type",
        "status",
        typed_field(cc, "$.type", "string").alias("db_type"),
        typed_field(conn, "$.host", "string").alias("host"),
        typed_field(conn, "$.port", "string").alias("port"),
        typed_field(cc, "$.databaseName", "string").alias("database_name"),
        typed_field(cc, "$.tableName", "string").alias("table_name"),
        typed_field(cc, "$.batchSize", "int").alias("batch_size"),
        typed_field(cc, "$.timestampColumn", "string").alias("timestamp_column"),
        typed_field(poll, "$.type", "string").alias("polling_type"),
        typed_field(poll, "$.schedule", "string").alias("polling_schedule"),
        typed_field(auth, "$.encrypted", "boolean").alias("encrypted"),
        typed_field(auth, "$.encryptedValues", "string").alias("encrypted_values"),
        typed_field(cc, "$.kafkaBrokers", "string").alias("brokers"),
        typed_field(cc, "$.topic", "string").alias("topic"),
        typed_field(st, "$.records", "bigint").alias("records"),
        _stats_timestamp(typed_field(st, "$.last_fetch_timestamp", "string")).alias("last_fetch_timestamp"),
        typed_field(st, "$.disconnections", "bigint").alias("disconnections"),
        typed_field(st, "$.avg_batch_read_time", "bigint").alias("avg_batch_read_time"),
    )


def source_config_parse(source_configs: DataFrame) -> DataFrame:
    return parse_sources(source_configs).select(
        "source_id", "db_type", "host", "port", "database_name", "table_name", "batch_size",
        "timestamp_column", "polling_type", "polling_schedule", "encrypted", "brokers", "topic",
        "records", "last_fetch_timestamp", "disconnections")


def is_table_source(connector_type: Column) -> Column:
    return F.lower(connector_type) == "jdbc"


def is_topic_source(connector_type: Column) -> Column:
    return F.lower(connector_type) == "kafka"


def active_source_select(source_configs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Table sources the table connector loads.

    Type 'jdbc' in any case, status exactly 'Live', and a dataset that exists,
    is exactly 'Live' and is a dataset or master dataset.  Sources whose
    dataset is missing or not live drop out silently.
    """
    live = datasets.where((F.col("status") == LIVE) & F.col("type").isin(*TABLE_DATASET_TYPES)) \
        .select(F.col("id").alias("_live_dataset"))
    chosen = source_configs.where(is_table_source(F.col("connector_type")) & (F.col("status") == LIVE))
    return (chosen.join(live, chosen["dataset_id"] == live["_live_dataset"], "left_semi")
            .select(F.col("id").alias("source_id"), "dataset_id", "connector_type", "status"))


def dataset_catalog_union(datasets: DataFrame) -> DataFrame:
    """Datasets of type 'dataset' and 'master-dataset', version null read as 1."""
    return datasets.where(F.col("type").isin(*TABLE_DATASET_TYPES)).select(
        F.col("id").alias("dataset_id"), "type", "status",
        F.coalesce(F.col("data_version"), F.lit(1)).cast("int").alias("data_version"))


def dataset_route(source_configs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each source with its dataset's entry topic, envelope settings and version."""
    ds = parse_datasets(datasets)
    return (source_configs.join(ds, "dataset_id")
            .select(F.col("id").alias("source_id"), "dataset_id", "entry_topic", "is_batch_event",
                    "extraction_key", "dedup_key", "data_version"))


def orphan_source_report(source_configs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Sources whose dataset id matches no dataset (exact comparison)."""
    ids = datasets.select(F.col("id").alias("_dataset"))
    return (source_configs.join(ids, source_configs["dataset_id"] == ids["_dataset"], "left_anti")
            .select(F.col("id").alias("source_id"), "dataset_id", "connector_type", "status"))


def stream_source_select(source_configs: DataFrame) -> DataFrame:
    """Topic sources, whatever their status, with brokers and topic."""
    parsed = parse_sources(source_configs.where(is_topic_source(F.col("connector_type"))))
    return parsed.select("source_id", "dataset_id", "status", "brokers", "topic")


def consumer_group(topic: Column) -> Column:
    return F.concat(F.lit("kafka-"), topic, F.lit("-consumer"))


def stream_route_plan(source_configs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Where each topic source reads and where its messages go."""
    srcs = stream_source_select(source_configs)
    ds = parse_datasets(datasets).select(F.col("dataset_id").alias("_ds"), "entry_topic")
    routed = srcs.join(ds, srcs["dataset_id"] == ds["_ds"], "left")
    fan_in = F.when(F.col("entry_topic").isNotNull(),
                    F.count(F.lit(1)).over(Window.partitionBy("entry_topic")))
    return routed.select("source_id", "brokers", "topic", consumer_group(F.col("topic")).alias("group_id"),
                         "dataset_id", "entry_topic", fan_in.cast("bigint").alias("fan_in"))


def envelope_key_reason(has_config: Column, extraction_key: Column, dedup_key: Column,
                        meta_field: str = DEFAULT_META_FIELD) -> Column:
    """Why a dataset's batch envelope keys are unusable, null when they are fine."""
    fixed = ("dataset", "syncts", meta_field.lower())
    ek, dk = F.lower(extraction_key), F.lower(dedup_key)
    clash = ek.isin(*fixed) | dk.isin(*fixed) | (ek == dk)
    missing = F.coalesce(F.length(extraction_key), F.lit(0)).eqNullSafe(0) | \
        F.coalesce(F.length(dedup_key), F.lit(0)).eqNullSafe(0)
    return (F.when(~has_config, F.lit("missing extraction config"))
             .when(F.coalesce(clash, F.lit(False)), F.lit("clashing key"))
             .when(missing, F.lit("missing key")))


def envelope_key_clash_check(datasets: DataFrame, meta_field: str = DEFAULT_META_FIELD) -> DataFrame:
    """Datasets whose configured envelope keys are missing or clash with the
    fixed envelope fields; envelopes are never built for rejected ones."""
    ds = parse_datasets(datasets)
    reason = envelope_key_reason(F.col("has_extraction_config"), F.col("extraction_key"),
                                 F.col("dedup_key"), meta_field)
    return ds.select("dataset_id", reason.isNull().alias("ok"), reason.alias("reason"))


def decrypted_credentials(source_configs: DataFrame, key: str) -> DataFrame:
    """source_id, plaintext and parsed credentials of sources holding a ciphertext."""
    parsed = parse_sources(source_configs).where(F.col("encrypted_values").isNotNull())
    pt = decrypt_text(F.col("encrypted_values"), key)
    return parsed.select("source_id", pt.alias("plaintext")).withColumn("creds", credentials(F.col("plaintext")))


def column_decrypt(source_configs: DataFrame, key: str) -> DataFrame:
    return decrypted_credentials(source_configs, key).select("source_id", "plaintext")


def source_credentials(source_configs: DataFrame, key: str) -> DataFrame:
    d = decrypted_credentials(source_configs, key)
    return d.select("source_id", "creds.username", "creds.password",
                    (F.col("creds.username").isNotNull() & F.col("creds.password").isNotNull()).alias("ok"))


def _driver_of(db_type: Column) -> Column:
    expr = None
    for name, cls in JDBC_DRIVERS.items():
        expr = (F.when(db_type == name, F.lit(cls)) if expr is None else expr.when(db_type == name, F.lit(cls)))
    return expr


def table_source_specs(source_configs: DataFrame, datasets: DataFrame, key: str) -> DataFrame:
    """Everything a table load needs, one row per table source (any status).

    Joins the parsed source configuration, its decrypted credentials and its
    dataset's envelope settings.
    """
    return table_source_specs_parsed(parse_sources(source_configs), parse_datasets(datasets), key)


def table_source_specs_parsed(sources: DataFrame, datasets: DataFrame, key: str) -> DataFrame:
    """``table_source_specs`` over already parsed registry tables."""
    src = sources.where(is_table_source(F.col("connector_type")))
    src = src.withColumn("_plain", decrypt_text(F.col("encrypted_values"), key))
    src = src.withColumn("creds", credentials(F.col("_plain"))).drop("_plain")
    ds = datasets.select(
        F.col("dataset_id").alias("_ds"), F.col("type").alias("dataset_type"),
        F.col("status").alias("dataset_status"), "has_extraction_config", "is_batch_event",
        "extraction_key", "dedup_key", "entry_topic", "data_version")
    spec = src.join(ds, src["dataset_id"] == ds["_ds"], "left").drop("_ds")
    url = F.concat(F.lit("jdbc:"), F.col("db_type"), F.lit("://"), F.col("host"), F.lit(":"),
                   F.col("port"), F.lit("/"), F.col("database_name"))
    return spec.select(
        "source_id", "dataset_id", "connector_type", "status", "db_type", "host", "port",
        "database_name", "table_name", "batch_size", "timestamp_column",
        url.alias("url"), _driver_of(F.col("db_type")).alias("driver"),
        F.col("creds.username").alias("username"), F.col("creds.password").alias("password"),
        "records", "last_fetch_timestamp", "disconnections", "avg_batch_read_time",
        "dataset_type", "dataset_status",
        F.coalesce("has_extraction_config", F.lit(False)).alias("has_extraction_config"),
        "is_batch_event", "extraction_key", "dedup_key", "entry_topic", "data_version")


def active_table_source_ids(sources: DataFrame, datasets: DataFrame) -> DataFrame:
    """``active_source_select`` over already parsed registry tables: source ids."""
    live = datasets.where((F.col("status") == LIVE) & F.col("type").isin(*TABLE_DATASET_TYPES)) \
        .select(F.col("dataset_id").alias("_live_dataset"))
    chosen = sources.where(is_table_source(F.col("connector_type")) & (F.col("status") == LIVE))
    return chosen.join(live, chosen["dataset_id"] == live["_live_dataset"], "left_semi").select("source_id")


def jdbc_connection_spec(source_configs: DataFrame, key: str) -> DataFrame:
    """Resolved connection of every table source, and why it is unusable.

    No password appears in the output.
    """
    src = parse_sources(source_configs.where(is_table_source(F.col("connector_type"))))
    src = src.withColumn("_plain", decrypt_text(F.col("encrypted_values"), key))
    src = src.withColumn("_creds", credentials(F.col("_plain")))
    creds = F.col("_creds")
    url = F.concat(F.lit("jdbc:"), F.col("db_type"), F.lit("://"), F.col("host"), F.lit(":"),
                   F.col("port"), F.lit("/"), F.col("database_name"))
    driver = _driver_of(F.col("db_type"))
    username = creds["username"]
    error = (F.when(driver.isNull(), F.lit("unsupported database type"))
              .when(username.isNull(), F.lit("credentials do not decrypt"))
              .when(F.coalesce(F.col("batch_size"), F.lit(0)) < 1, F.lit("batch size missing or below 1")))
    return src.select("source_id", url.alias("url"), driver.alias("driver"), username.alias("username"),
                      "table_name", "batch_size", "timestamp_column", error.alias("error"))


def registry_config_validation(source_configs: DataFrame, datasets: DataFrame, key: str,
                               known_tables: list[str]) -> DataFrame:
    """Every problem of every source configuration, sorted; valid when none."""
    src = parse_sources(source_configs)
    ids = datasets.select(F.col("id").alias("_ds"), F.lit(True).alias("_known"))
    src = src.join(ids, src["dataset_id"] == ids["_ds"], "left")
    src = src.withColumn("_plain", decrypt_text(F.col("encrypted_values"), key))
    src = src.withColumn("_creds", credentials(F.col("_plain")))
    creds = F.col("_creds")
    jdbc = is_table_source(F.col("connector_type"))
    kafka = is_topic_source(F.col("connector_type"))

    def missing(c: str) -> Column:
        return _text(F.col(c)).isNull()

    checks = [
        (F.col("_known").isNull(), "orphan dataset"),
        (~(jdbc | kafka), "unknown connector type"),
        (jdbc & ~F.coalesce(F.col("db_type").isin(*JDBC_DRIVERS), F.lit(False)), "unsupported database type"),
        (jdbc & missing("table_name"), "missing table name"),
        (jdbc & ~missing("table_name") & ~F.col("table_name").isin(*known_tables), "table not found"),
        (jdbc & missing("timestamp_column"), "missing timestamp column"),
        (jdbc & (F.coalesce(F.col("batch_size"), F.lit(0)) < 1), "batch size missing or below 1"),
        (jdbc & (creds["username"].isNull() | creds["password"].isNull()), "credentials do not decrypt"),
        (kafka & missing("topic"), "missing topic"),
        (kafka & missing("brokers"), "missing brokers"),
    ]
    problems = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(t)) for c, t in checks])))
    return src.select("source_id", (F.size(problems) == 0).alias("valid"), problems.alias("problems"))
