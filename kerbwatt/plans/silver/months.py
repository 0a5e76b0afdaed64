"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.functions.periods import month_name, period_key


def build_month_dimension(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per month whose first day is between ``start`` and ``end``, inclusive."""
    start_index = start.year * 12 + start.month - 1 + (start.day > 1)
    num_months = max(end.year * 12 + end.month - start_index, 0)
    month_start = F.add_months(
        F.lit(date(start_index // 12, start_index % 12 + 1, 1)),
        F.col("id").cast("int") - 1,
    )
    return spark.range(1, num_months + 1, numPartitions=1).withColumns(
        {
            "id_tiempo": period_key(F.year(month_start), F.month(month_start)),
            "anio": F.year(month_start),
            "mes": F.month(month_start),
            "mes_nombre": month_name(F.month(month_start)),
            "trimestre": F.quarter(month_start),
            "fecha_inicio_mes": month_start,
            "fecha_fin_mes": F.last_day(month_start),
        }
    )
