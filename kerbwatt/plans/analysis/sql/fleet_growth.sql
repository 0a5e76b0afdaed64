-- The change in each zone's low-emission fleet on the calendar year before.
SELECT this.*, this.vehiculos_eco_cero / nullif(this.total_vehiculos, 0) AS pct_eco_cero,
       this.vehiculos_eco_cero - earlier.vehiculos_eco_cero AS incremento,
       incremento / nullif(earlier.vehiculos_eco_cero, 0) AS crecimiento
FROM yearly_fleet AS this
LEFT JOIN yearly_fleet AS earlier
    ON earlier.fk_cod_bar = this.fk_cod_bar AND earlier.anio = this.anio - 1
