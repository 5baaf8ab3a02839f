-- uses: archived
-- The published hourly figures.
SELECT name, strftime(moment, '%Y-%m-%d %H:00:00') AS timestamp,
       replace(format('{:,.2f}', min(usage_average)), 'nan', 'NaN') AS min,
       replace(format('{:,.2f}', max(usage_average)), 'nan', 'NaN') AS max,
       CASE WHEN isnan(max(usage_average)) THEN 'NaN' ELSE format(
           '{:,.2f}',
           sum(try_cast(usage_average * 1000000 AS BIGINT))::DOUBLE / (count(usage_average) * 1e6)
       ) END AS avg,
       year(min(moment))::INT AS year, month(min(moment))::INT AS month,
       day(min(moment))::INT AS day, hour(min(moment))::INT AS hour
FROM archived
WHERE dated
GROUP BY 1, 2
