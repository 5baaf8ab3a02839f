-- uses: archived
SELECT * EXCLUDE (dated, finite, moment, hour_start) FROM archived
