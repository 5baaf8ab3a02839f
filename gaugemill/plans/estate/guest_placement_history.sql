-- uses: archived
WITH sightings AS (
    SELECT source, timestamp, min(esxhostname) AS esxhostname
    FROM archived WHERE dated AND source <> esxhostname GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY timestamp)
              - row_number() OVER (PARTITION BY source, esxhostname ORDER BY timestamp) AS stay
    FROM sightings
), stays AS (
    SELECT source, min(timestamp) AS valid_from, esxhostname, max(timestamp) AS last_seen
    FROM numbered GROUP BY source, esxhostname, stay
)
SELECT *, lead(valid_from) OVER guest AS valid_to, lag(esxhostname) OVER guest AS previous_host
FROM stays
WINDOW guest AS (PARTITION BY source ORDER BY valid_from)
