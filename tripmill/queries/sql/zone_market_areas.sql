WITH RECURSIVE favourites AS (
    SELECT pickup_location_id AS location_id, dropoff_location_id AS main_destination
    FROM trips
    WHERE pickup_location_id <> dropoff_location_id
        AND pickup_location_id IN (SELECT locationid FROM zone_lookup)
        AND dropoff_location_id IN (SELECT locationid FROM zone_lookup)
    GROUP BY pickup_location_id, dropoff_location_id
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY count(*) DESC, main_destination
    ) = 1
), links(here, there) AS (
    SELECT location_id, main_destination FROM favourites
    UNION
    SELECT main_destination, location_id FROM favourites
), reached(location_id, here) AS (
    SELECT locationid, locationid FROM zone_lookup
    UNION
    SELECT location_id, there FROM reached JOIN links USING (here)
)
SELECT location_id, main_destination, min(here) AS area_id, count(*) AS area_zones
FROM reached LEFT JOIN favourites USING (location_id)
GROUP BY ALL
