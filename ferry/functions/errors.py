"""Classifying fetch failures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four error classes reported for a failed fetch, first match wins.
INVALID_AUTH = "Invalid authentication details"
DECRYPT_FAILED = "Error while decrypting the authentication details"
CONNECTION_FAILED = "Database Connection failed"
FETCH_FAILED = "Error while fetching data from database"
JOB_FAILED = "Error while processing the JDBC Connector Job"


def error_label(exception_class: Column, message: Column) -> Column:
    """Label a failure by its own exception class and message.

    A message containing 'authentication failed' (case-sensitive) means bad
    credentials; a javax.crypto class means the stored credentials did not
    decrypt; an UnknownHostException means the host is unreachable; anything
    else is a generic fetch failure.  A null message skips the first rule.
    """
    return (F.when(F.coalesce(message.contains("authentication failed"), F.lit(False)), F.lit(INVALID_AUTH))
             .when(F.coalesce(exception_class.contains("javax.crypto"), F.lit(False)), F.lit(DECRYPT_FAILED))
             .when(F.coalesce(exception_class == "java.net.UnknownHostException", F.lit(False)),
                   F.lit(CONNECTION_FAILED))
             .otherwise(F.lit(FETCH_FAILED)))
