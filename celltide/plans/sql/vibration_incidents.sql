-- uses: spikes
SELECT tablename, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS spikes,
       count(DISTINCT channel)::INTEGER AS channels, max(abs(z_score)) AS peak_z_score
FROM (
    SELECT *, minute - dense_rank() OVER (PARTITION BY tablename ORDER BY minute) AS incident
    FROM (SELECT *, floor(epoch(ts) / 60) AS minute FROM spikes))
GROUP BY tablename, incident
