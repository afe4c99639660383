"""Credential decryption: round trips with a key of the test's own."""

import json

from pyspark.sql import functions as F

from ferry.functions.crypto import credentials, decrypt_text
from ferry.plans import registry_jobs as RJ
from tests.conftest import tables

# A key made up for this test.
OWN_KEY = "t3stK3y-for-unit-tests-only-0123"


def _encrypt(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "plain string")
    enc = F.base64(F.aes_encrypt(F.col("plain").cast("binary"), F.lit(OWN_KEY), F.lit("ECB"), F.lit("PKCS")))
    return [r.c for r in df.select(enc.alias("c")).collect()]


def test_round_trip_and_failures(spark):
    # Credentials made up for this test.
    plain = ['{"username": "svc_a", "password": "pw-1"}', '{"username": "svc_\\u00e9"}', "not json", ""]
    cipher = _encrypt(spark, plain)
    rows = cipher + [
        cipher[0][:-8],                 # truncated ciphertext
        "@@not base64@@",               # not Base64
        cipher[3].rstrip("="),          # padding removed
        None,
    ]
    df = spark.createDataFrame([(c,) for c in rows], "c string")
    out = df.select(decrypt_text(F.col("c"), OWN_KEY).alias("p")).collect()
    assert [r.p for r in out] == plain + [None, None, None, None]


def test_wrong_key_and_invalid_utf8_give_null(spark):
    other = "another-made-up-key-0123456789ab"
    df = spark.createDataFrame([(bytes([0xff, 0xfe, 0x80]),)], "b binary")
    bad_utf8 = df.select(F.base64(F.aes_encrypt("b", F.lit(OWN_KEY), F.lit("ECB"), F.lit("PKCS"))).alias("c"))
    good = spark.createDataFrame([(c,) for c in _encrypt(spark, ["hello"])], "c string")
    assert bad_utf8.select(decrypt_text(F.col("c"), OWN_KEY).alias("p")).first().p is None
    assert good.select(decrypt_text(F.col("c"), other).alias("p")).first().p is None


def test_credentials_parse(spark):
    texts = ['{"username": "u", "password": "p", "extra": 1}', '{"username": "u"}', "[1]", None, '{"username": 5}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r.c) for r in df.select(credentials(F.col("t")).alias("c")).collect()]
    assert got == [("u", "p"), ("u", None), (None, None), (None, None), (None, None)]


def test_key_stays_out_of_plans_and_settings(spark):
    cipher = _encrypt(spark, ["hello"])[0]
    df = spark.createDataFrame([(cipher,)], "c string").select(decrypt_text(F.col("c"), OWN_KEY).alias("p"))
    assert df.first().p == "hello"
    qe = df._jdf.queryExecution()
    plan = qe.toString() + qe.executedPlan().toString()
    assert OWN_KEY not in plan
    assert OWN_KEY.encode().hex().upper() not in plan.upper()
    settings = str(spark.sparkContext.getConf().getAll()) + str(spark.conf.getAll)
    assert OWN_KEY not in settings


def test_table_credentials(spark):
    rows = RJ.source_credentials(spark, tables("sf0.01")).collect()
    assert rows, "some sources hold credentials"
    for r in rows:
        assert r.ok == (r.username is not None and r.password is not None)
    plain = {r.source_id: r.plaintext for r in RJ.column_decrypt(spark, tables("sf0.01")).collect()}
    for r in rows:
        if plain[r.source_id] is not None and r.ok:
            assert json.loads(plain[r.source_id])["username"] == r.username


def test_connection_spec_has_no_password(spark):
    spec = RJ.jdbc_connection_spec(spark, tables("sf0.01"))
    assert "password" not in spec.columns
    secrets = {r.password for r in RJ.source_credentials(spark, tables("sf0.01")).collect() if r.password}
    for r in spec.collect():
        assert not (set(map(str, r)) & secrets)
        if r.error is None:
            assert r.driver and r.username and r.batch_size >= 1
