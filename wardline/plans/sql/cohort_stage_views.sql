-- uses: normalize_medications, normalize_patients, qualifying_encounters, age_at_visit, age_band_cohort
-- uses: active_medications, active_medication_count, opioid_matches, opioid_indicator, first_readmission
SELECT 'encounters' AS view_name, count(*) AS row_count FROM normalize_encounters
UNION ALL SELECT 'medications', count(*) FROM normalize_medications
UNION ALL SELECT 'patients', count(*) FROM normalize_patients
UNION ALL SELECT 'qualifying_encounters', count(*) FROM qualifying_encounters
UNION ALL SELECT 'patient_age_at_visit', count(*) FROM age_at_visit
UNION ALL SELECT 'all_patients', count(*) FROM adult_encounter_pool
UNION ALL SELECT 'cohort', count(*) FROM age_band_cohort
UNION ALL SELECT 'current_meds', count(*) FROM active_medications
UNION ALL SELECT 'current_meds_agg', count(*) FROM active_medication_count
UNION ALL SELECT 'opioids_list', 3
UNION ALL SELECT 'current_opioids', count(*) FROM opioid_matches
UNION ALL SELECT 'current_opioids_agg', count(*) FROM opioid_indicator
UNION ALL SELECT 'readmissions', count(*) FROM first_readmission
UNION ALL SELECT 'overdose_cohort', count(*) FROM overdose_cohort
