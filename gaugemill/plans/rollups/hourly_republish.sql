-- uses: hourly_text
SELECT *, true AS fresh FROM hourly_text
UNION ALL
SELECT name, timestamp, min, max, avg, year, month, day, hour, false
FROM hourly_published ANTI JOIN hourly_text USING (year, month, day, hour)
