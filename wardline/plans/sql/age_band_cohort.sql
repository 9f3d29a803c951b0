-- uses: adult_encounter_pool
SELECT * FROM adult_encounter_pool WHERE age_at_visit <= 35
