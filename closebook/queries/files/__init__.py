"""History file imports and exports to delimited files and SQL tables. Results are read back from the output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from closebook.queries.common import read_tables
from closebook.sources.history import parse_history_lines
from closebook.sources.tables import read_table
from closebook.storage.scratch import new_scratch_path
