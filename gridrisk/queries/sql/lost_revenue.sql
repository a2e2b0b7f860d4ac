-- uses: status_steps
SELECT
    station_id,
    sum(span) AS offline_hours,
    sum(span * est_revenue_at_risk) AS lost_revenue,
    sum(if(condition IN ('Thunderstorm', 'Snow'), span * est_revenue_at_risk, 0)) AS lost_in_storms
FROM (SELECT *, (epoch_us(next_at) - epoch_us(scored_at)) / 3.6e9 AS span FROM status_steps)
WHERE offline AND span IS NOT NULL
GROUP BY station_id
