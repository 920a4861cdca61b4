SELECT DISTINCT * FROM raw_sightings
