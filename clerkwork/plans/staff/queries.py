"""Staff reports over a directory of input tables. Output tables are written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from clerkwork.sinks.tables import make_run_namespace
from clerkwork.sources.tables import input_path, load
