"""Bronze jobs that ingest the undecoded files in a data directory's ``source_files`` table.

Invalid files and records are written, with the rejection reason, to ``quarantine_<job>`` at
``location`` or in a temporary directory. With ``settings.strict`` they fail the job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from kerbwatt.plans.silver import air
from kerbwatt.runtime import materialize
from kerbwatt.settings import DEFAULTS, Settings
from kerbwatt.sources.raw import SCHEMAS, RawTables
from kerbwatt.sources.warehouse import Warehouse


def _source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)["source_files"]
