-- uses: archived
-- Samples of whole hosts' CPU use.
SELECT * FROM archived
WHERE dated AND finite AND name = 'host_cpu' AND cpu = 'total' AND source IS NOT NULL
