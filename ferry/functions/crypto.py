"""Decrypting stored credentials.

Source configurations keep credentials as standard Base64 of AES ciphertext
(ECB mode, PKCS#7 padding) of a JSON object ``{"username", "password"}``.
Decryption runs in the JVM with ``try_aes_decrypt``; anything that does not
decrypt to valid UTF-8 text becomes null instead of failing the job.  The key
enters plans only as a scalar subquery, so it never appears in plan text or
in session settings.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ferry.functions.json import parse_object, typed_field

# Standard Base64 with '=' padding, as a whole string.
_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def secret_value(spark: SparkSession, secret: str) -> Column:
    """``secret`` as a scalar subquery over a one-row table.

    A literal would be printed in query plans (as text, and as hex once it is
    cast to binary); a subquery's value never is, and it is computed once per
    query.
    """
    return spark.createDataFrame([(secret,)], "secret string").scalar()


def decrypt_text(col: Column, key: str, mode: str = "ECB", padding: str = "PKCS") -> Column:
    """Plain text of a Base64 AES ciphertext column, null when it does not decrypt.

    Null when the text is not standard Base64, the byte length does not suit
    the cipher, the padding is invalid, or the bytes are not UTF-8.
    """
    spark = SparkSession.getActiveSession()
    raw = F.when(col.rlike(_BASE64), F.try_to_binary(col, F.lit("base64")))
    plain = F.try_aes_decrypt(raw, secret_value(spark, key), F.lit(mode), F.lit(padding)).cast("string")
    return F.when(F.is_valid_utf8(plain), plain)


def credentials(plaintext: Column) -> Column:
    """``struct<username, password>`` from decrypted JSON text; fields are null
    when the text is not a JSON object or lacks them."""
    obj = parse_object(plaintext)
    return F.struct(typed_field(obj, "$.username", "string").alias("username"),
                    typed_field(obj, "$.password", "string").alias("password"))
