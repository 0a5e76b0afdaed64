-- The fully measured zones that no other zone beats.
WITH measured AS (
    SELECT fk_cod_bar, demanda_ev, pct_alquiler, renta_media, trafico_medio, indice_juventud,
           num_puntos_recarga, scoring_final,
           [round(merit, 6) FOR merit IN [demanda_ev, pct_alquiler, renta_media, trafico_medio,
                                          indice_juventud, -num_puntos_recarga]] AS merits
    FROM zone_scorecard WHERE list_count(merits) = 6
)
SELECT * EXCLUDE (merits) FROM measured AS own
WHERE NOT EXISTS (
    SELECT 1 FROM measured AS other
    WHERE other.merits != own.merits
      AND other.merits[1] >= own.merits[1] AND other.merits[2] >= own.merits[2]
      AND other.merits[3] >= own.merits[3] AND other.merits[4] >= own.merits[4]
      AND other.merits[5] >= own.merits[5] AND other.merits[6] >= own.merits[6]
)
