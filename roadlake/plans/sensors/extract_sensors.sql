SELECT id, nullif(location, '') AS location, value FROM sensors
