"""Air quality metrics that monthly NO2 means do not capture: peaks and measurement gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.joins import lookup
from kerbwatt.plans.silver import air
from kerbwatt.plans.silver.air import SITE

_QUANTILES = {"no2_p50": 0.5, "no2_p90": 0.9, "no2_p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_PLAUSIBLE_YEARS = (1900, 2100)


def no2_quantiles(readings_df: DataFrame, active_stations_df: DataFrame) -> DataFrame:
    """Compute the approximate median and upper percentiles of daily NO2 per district and year."""
    monthly_df = air.with_typed_keys(air.filter_no2(readings_df)).filter(
        "ano IS NOT NULL"
    )
    station_districts_df = active_stations_df.select(SITE, "cod_dis").dropna()
    quantiles = F.percentile_approx(
        "valor", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup(
            monthly_df.withColumn("valid", air.valid_values()),
            station_districts_df,
            [SITE],
            "inner",
        )
        .withColumn("valor", F.explode_outer("valid"))
        .filter("valor IS NOT NULL")
        .groupBy("cod_dis", "ano")
        .agg(
            F.count("valor").alias("n_lecturas"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.max("valor").alias("no2_max"),
        )
    )


def data_capture(readings_df: DataFrame) -> DataFrame:
    """Summarize calendar days with a valid reading, and gaps, per site, pollutant and year.

    Each month's days are merged into a bitmask, so the single shuffle carries twelve integers per
    year even if months are duplicated. The masks are then expanded to one ``1`` or ``0`` per day.
    """
    valid_months_df = (
        air.with_typed_keys(readings_df)
        .filter(F.col("ano").between(*_PLAUSIBLE_YEARS) & F.col("mes").between(1, 12))
        .dropna(subset=[SITE, "magnitud"])
    )
    month_mask_exprs = [
        f"rpad(reverse(bin(coalesce(bit_or(days) FILTER (WHERE mes = {month}), 0))), "
        f"day(last_day(make_date(ano, {month}, 1))), '0')"
        for month in range(1, 13)
    ]
    return (
        air.unpivot_valid_days(valid_months_df)
        .withColumn("days", F.expr("shiftleft(1L, dia - 1)"))
        .groupBy(SITE, "magnitud", "ano")
        .agg(F.expr(f"concat({', '.join(month_mask_exprs)}) AS marks"))
        .filter("contains(marks, '1')")
        .withColumn("gaps", F.expr("regexp_extract_all(btrim(marks, '0'), '0+', 0)"))
        .selectExpr(
            SITE,
            "magnitud",
            "ano",
            "bigint(length(replace(marks, '0'))) AS dias_con_dato",
            "make_date(ano, 1, 1) + (instr(marks, '1') - 1) AS primer_dia",
            "make_date(ano, 12, 31) - (instr(reverse(marks), '1') - 1) AS ultimo_dia",
            "dias_con_dato / length(marks) AS pct_captura",
            "bigint(size(gaps)) AS n_huecos",
            "bigint(coalesce(length(array_max(gaps)), 0)) AS hueco_max_dias",
        )
    )
