-- Each criterion of each zone and month from 0 (worst) to 1 (best); null where it is absent.
WITH observed AS (
    SELECT fk_cod_bar, fk_id_tiempo,
           unnest(['demanda', 'alquiler', 'renta', 'trafico', 'juventud', 'recarga', 'no2']) AS criterion,
           unnest([vehiculos_eco + vehiculos_cero, pct_alquiler_principal, renta_media_hogar,
                   trafico_medio_laborable, indice_juventud, -coalesce(num_puntos_recarga, 0),
                   no2_media_mes_barrio]::DOUBLE[]) AS amount
    FROM fact_zone_month
)
SELECT fk_cod_bar, fk_id_tiempo, criterion,
       max(amount) OVER peers - min(amount) OVER peers AS span,
       if(span > 1e-13 * max(abs(amount)) OVER peers, (amount - min(amount) OVER peers) / span, NULL)
           AS merit
FROM observed WINDOW peers AS (PARTITION BY fk_id_tiempo, criterion)
