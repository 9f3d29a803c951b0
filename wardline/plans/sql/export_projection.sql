-- uses: cohort_visits
SELECT
    patient_id AS PATIENT_ID, encounter_id AS ENCOUNTER_ID, began AS HOSPITAL_ENCOUNTER_DATE, age AS AGE_AT_VISIT,
    died AS DEATH_AT_VISIT_IND, meds AS COUNT_CURRENT_MEDS, opioid AS CURRENT_OPIOID_IND,
    back_90 AS READMISSION_90_DAY_IND, back_30 AS READMISSION_30_DAY_IND, came_back AS FIRST_READMISSION_DATE
FROM cohort_visits
