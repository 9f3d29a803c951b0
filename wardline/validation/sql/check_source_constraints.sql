-- uses: clean_encounters, clean_patients
WITH tested AS (
    SELECT
        encounter_id, patient_id,
        encounter_id IN (SELECT id FROM raw_encounters GROUP BY id HAVING count(*) > 1) AS duplicate_id,
        began IS NULL AS null_start, ended IS NULL AS null_stop, ended < began AS stop_before_start,
        year(began) NOT BETWEEN 1901 AND 2026 OR year(ended) NOT BETWEEN 1901 AND 2026 AS implausible_time,
        began::DATE < birthdate AS before_birth, began::DATE > deathdate AS after_death
    FROM clean_encounters LEFT JOIN clean_patients USING (patient_id)
)
SELECT encounter_id, patient_id, violation_code
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (encounter_id, patient_id)) INTO NAME violation_code VALUE applies)
WHERE applies
