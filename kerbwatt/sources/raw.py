"""Raw open-data Parquet tables, with codes and numeric values still stored as strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from kerbwatt.functions.numbers import parse_integer
from kerbwatt.operators.columns import require_columns
from kerbwatt.runtime import run_concurrently, memoize
from kerbwatt.sources.paths import find_last_match
from kerbwatt.sources.warehouse import Warehouse

RAW_NAMESPACE = "kerbwatt_raw"

DAY_VALUES = tuple(f"d{day:02}" for day in range(1, 32))
DAY_FLAGS = tuple(f"v{day:02}" for day in range(1, 32))

_GRID_COLUMNS = "file_name row_idx cells"

_COLUMNS = {
    "zone_list": "cod_bar coddis nombre nomdis",
    "zone_geography": "cod_bar coddis nomdis nombre cod_dis_tx num_bar area",
    "charging_sites": (
        "row_id id_punto operador distrito barrio cod_bar ubicacion emplazamiento no_equipos "
        "caracteristicas_equipo horario"
    ),
    "vehicle_register": (
        "ejercicio cod_distrito distrito cod_barrio barrio tipo_vehiculo clasificacion_ambiental "
        "tipo_carburante ano_matriculacion contador file_year"
    ),
    "air_stations": (
        "estacion situacion nombre_estacion lat lon cod_dis nombre_distrito cod_bar nombre_barrio "
        "fecha_extraccion"
    ),
    "air_readings": (
        "line_no provincia municipio estacion magnitud punto_muestreo ano mes "
        + " ".join(f"{value} {flag}" for value, flag in zip(DAY_VALUES, DAY_FLAGS))
    ),
    "traffic_report": "line_no line_text",
    "belt_weights": "cod_bar cod_dis nombre_barrio nombre_distrito cinturon peso_area",
    "housing_grid": _GRID_COLUMNS,
    "section_outline_grid": _GRID_COLUMNS,
    "section_indicator_grid": _GRID_COLUMNS,
    "source_files": "file_name dataset payload",
    "address_points": "point_id ubicacion cod_dis cod_bar lat lon",
}

# Columns not listed here default to StringType.
_TYPES = {
    "row_id": LongType(),
    "id_punto": LongType(),
    "point_id": LongType(),
    "file_year": IntegerType(),
    "line_no": LongType(),
    "row_idx": LongType(),
    "cells": ArrayType(StringType()),
    "payload": BinaryType(),
}

SCHEMAS = {
    table: StructType(
        [StructField(name, _TYPES.get(name, StringType())) for name in names.split()]
    )
    for table, names in _COLUMNS.items()
}

# Tables read by a full refresh. Undecoded files and addresses are handled by separate jobs.
DECODED_TABLES = tuple(
    name for name in SCHEMAS if name not in ("source_files", "address_points")
)

# Optional columns are read as null when missing.
_OPTIONAL_COLUMNS = {
    "air_stations": ("nombre_estacion", "lat", "lon", "fecha_extraccion")
}


def required_columns(table: str) -> list[str]:
    """Return the names of a raw table's required columns."""
    return [
        name
        for name in SCHEMAS[table].names
        if name not in _OPTIONAL_COLUMNS.get(table, ())
    ]


class RawTables:
    """Reader for a directory of raw tables, stored as warehouse tables or as ``<name>.parquet``.

    DataFrames in ``overrides`` take precedence over the stored tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.stored = Warehouse(spark, folder)
        self._given = overrides or {}
        self._tables = {name: memoize(partial(self._open, name)) for name in SCHEMAS}

    def exist(self) -> bool:
        """Return whether the directory contains any raw table."""
        ingested_tables = SCHEMAS.keys() & self.stored.contents.tables.keys()
        return bool(
            ingested_tables or find_last_match(self.spark, self.folder, "*.parquet")
        )

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        is_ingested = table in self.stored.contents.tables
        return (
            self.stored.path(table) if is_ingested else f"{self.folder}/{table}.parquet"
        )

    def _open(self, table: str) -> DataFrame:
        path = self.path(table)
        df = (
            self._given[table]
            if table in self._given
            else self.spark.read.parquet(path)
        )
        require_columns(df.columns, required_columns(table), path)
        # Feeds ingested as-is store their line numbers as strings.
        string_columns = (name for name, dtype in df.dtypes if dtype == "string")
        casts = {
            name: parse_integer(name)
            for name in string_columns
            if _TYPES.get(name) == LongType()
        }
        return (df.withColumns(casts) if casts else df).to(SCHEMAS[table])

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table with its declared schema. Files are listed only on first access.

        A missing table or required column raises an error instead of silently producing nulls.
        """
        return self._tables[table]()

    def several(self, *tables: str) -> list[DataFrame]:
        """Open the given tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.__getitem__, name) for name in tables]
        )

    def verify(self, tables: Iterable[str]) -> None:
        """Raise if any table or required column is missing. Does not scan any rows."""
        self.several(*tables)
