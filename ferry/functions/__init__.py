"""Column functions: JSON, decryption, ids, error labels and epoch times.

Each returns a ``Column`` built only from Spark SQL built-ins, so it runs in
the JVM inside whole-stage code generation.
"""
