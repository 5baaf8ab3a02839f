-- uses: streamed
SELECT usage_average, name, clustername, cpu, dcname, esxhostname, host, moid, source, vcenter,
       timestamp, strftime(arrival, '%Y') AS year, strftime(arrival, '%m') AS month,
       strftime(arrival, '%d') AS day, strftime(arrival, '%H') AS hour
FROM (SELECT *, make_timestamp(arrival_us) AS arrival FROM streamed)
