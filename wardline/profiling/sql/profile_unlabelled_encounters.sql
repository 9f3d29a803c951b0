-- uses: normalize_encounters
SELECT encounter_code, encounter_description, count(*) AS encounter_count
FROM normalize_encounters
WHERE encounter_reason IS NULL
GROUP BY ALL
