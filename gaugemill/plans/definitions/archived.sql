-- Flat archive rows. dated: the time is epoch seconds in 1970-2099. finite: so is the value.
SELECT fields.usage_average AS usage_average, name,
       tags.clustername AS clustername, tags.cpu AS cpu, tags.dcname AS dcname,
       tags.esxhostname AS esxhostname, tags.host AS host, tags.moid AS moid,
       tags.source AS source, tags.vcenter AS vcenter,
       timestamp, year, month, day, hour,
       coalesce(timestamp BETWEEN 0 AND 4102444799, false) AS dated,
       coalesce(isfinite(fields.usage_average), false) AS finite,
       CASE WHEN dated THEN make_timestamp(timestamp * 1000000) END AS moment,
       timestamp // 3600 * 3600 AS hour_start
FROM metric_archive
