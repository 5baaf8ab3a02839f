-- uses: streamed
-- One row per sample of the stream and non-null field.
SELECT * FROM (
    SELECT seq, name, arrival_window,
           unnest(json_keys(doc, '$.fields')) AS field,
           try_cast(unnest(json_extract_string(doc, '$.fields.*')) AS DOUBLE) AS value
    FROM streamed
)
WHERE value IS NOT NULL
