-- uses: judged
SELECT origin, seq, file_id, line_no, reason, payload FROM judged WHERE reason IS NOT NULL
