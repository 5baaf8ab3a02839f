-- uses: hourly_text
SELECT * FROM hourly_text
