-- The register rows that have a zone, typed and flagged.
WITH typed AS (
    SELECT file_year, @int(ejercicio) AS ejercicio, @bigint(cod_distrito) AS cod_distrito,
           upper(@trimmed(distrito)) AS distrito, @bigint(cod_barrio) AS cod_barrio,
           upper(@trimmed(barrio)) AS barrio, upper(@trimmed(tipo_vehiculo)) AS tipo_vehiculo,
           upper(@trimmed(clasificacion_ambiental)) AS clasificacion_ambiental,
           upper(@trimmed(tipo_carburante)) AS tipo_carburante, @bigint(contador) AS contador,
           2026 - nullif(@bigint(ano_matriculacion), 0) AS edad_vehiculo
    FROM vehicle_register
)
SELECT *,
       regexp_matches(clasificacion_ambiental, 'CERO') IS TRUE AS flag_cero,
       regexp_matches(clasificacion_ambiental, 'ECO') IS TRUE AS flag_eco,
       flag_cero OR flag_eco AS flag_eco_cero,
       regexp_matches(tipo_vehiculo, 'TURISMO') IS TRUE AS flag_turismo,
       regexp_matches(tipo_carburante, 'EL[EÉ]CTRICO') IS TRUE AS flag_electrico,
       regexp_matches(tipo_carburante, 'H[IÍ]BRIDO') IS TRUE AS flag_hibrido,
       regexp_matches(tipo_carburante, 'ENCHUFABLE|PHEV') IS TRUE AS flag_phev
FROM typed
WHERE cod_distrito != 0 AND cod_barrio != 0 AND coalesce(barrio, '') != '--'
