-- The months from January 2022 to January 2027.
SELECT row_number() OVER (ORDER BY first_day) AS id,
       (year(first_day) * 100 + month(first_day))::INTEGER AS id_tiempo,
       year(first_day)::INTEGER AS anio, month(first_day)::INTEGER AS mes,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][mes] AS mes_nombre,
       quarter(first_day)::INTEGER AS trimestre,
       first_day::DATE AS fecha_inicio_mes, last_day(first_day) AS fecha_fin_mes
FROM generate_series(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) AS months(first_day)
