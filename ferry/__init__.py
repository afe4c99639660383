"""ferry: a PySpark engine that carries relational tables and topic streams into
an analytics platform.

Tables are loaded in full or incrementally by a timestamp cursor, each row is
wrapped in a JSON envelope with lineage, messages are routed to their
dataset's entry topic, and run progress, failures and metrics are reported as
DataFrames.  Everything is expressed with the DataFrame API and built-in Spark
SQL expressions so that Catalyst can push filters into scans and keep the hot
path inside whole-stage code generation.
"""

__version__ = "1.0.0"
