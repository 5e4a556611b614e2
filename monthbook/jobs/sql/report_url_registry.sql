SELECT * EXCLUDE (sighting, first_period) FROM {{url_sightings}} WHERE sighting = 1
