"""Article reports over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from clerkwork.sources.tables import load
