-- uses: cohort_by_release
SELECT
    release, patient_id, encounter_id, began AS encounter_start_timestamp, ended AS encounter_stop_timestamp,
    age AS age_at_visit, died AS death_at_visit_ind, meds AS count_current_meds, opioid AS current_opioid_ind,
    back_90 AS readmission_90_day_ind, back_30 AS readmission_30_day_ind, came_back AS first_readmission_timestamp
FROM cohort_by_release
