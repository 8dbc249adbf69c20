"""Analytical reports over loaded trips.

Reports take `trips` as returned by `plans.tables.read_stored_trips`, with a `service` column, and
`zones` as the zone lookup. They pre-aggregate trips by location id before joining the lookup, which
keeps the join small and avoids skew from high-volume zones.
"""
