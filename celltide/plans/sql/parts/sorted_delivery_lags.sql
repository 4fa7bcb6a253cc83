-- uses: accepted
SELECT tablename, list_sort(list((epoch_us(arrived_at) - epoch_us(ts)) / 1e6)) AS lags
FROM accepted WHERE ts IS NOT NULL GROUP BY tablename
