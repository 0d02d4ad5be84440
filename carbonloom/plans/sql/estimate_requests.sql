-- uses: typed_factors
SELECT
    bronze_id, activity_id, '20.20' AS data_version, region, year,
    1000 AS energy, 'kWh' AS energy_unit,
    to_json({
        emission_factor: {
            activity_id: activity_id, data_version: data_version, region: region, year: year
        },
        parameters: {energy: energy, energy_unit: energy_unit}
    })::VARCHAR AS request_json
FROM typed_factors
WHERE unit_type = 'Energy' AND activity_id IS NOT NULL
