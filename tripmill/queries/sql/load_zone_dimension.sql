SELECT locationid, nullif(zone_name, '') AS zone FROM zone_lookup
