SELECT * RENAME (service AS source) FROM landed_rows
