-- uses: streamed
-- One row per sample of the stream and non-null tag.
SELECT * FROM (
    SELECT seq, name, arrival_us,
           unnest(json_keys(doc, '$.tags')) AS tag_key,
           unnest(json_extract_string(doc, '$.tags.*')) AS tag_value
    FROM streamed
)
WHERE tag_value IS NOT NULL
