WITH months AS (
    SELECT
        borough, date_trunc('month', pickup_time)::DATE AS month_start, service, count(*) AS trips
    FROM trips JOIN zone_lookup ON locationid = pickup_location_id
    WHERE pickup_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    this.trips / sum(this.trips) OVER (PARTITION BY this.borough, this.month_start) AS share,
    this.trips / previous.trips AS growth
FROM months AS this
LEFT JOIN months AS previous
    ON previous.borough IS NOT DISTINCT FROM this.borough
    AND previous.service = this.service
    AND previous.month_start + INTERVAL 1 MONTH = this.month_start
