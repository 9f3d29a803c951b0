-- uses: cohort_visits
SELECT
    count(*) AS tot_patients, count(DISTINCT patient_id) AS unique_patients,
    count(*) AS tot_encounters, count(DISTINCT encounter_id) AS unique_encounters,
    sum(back_90)::BIGINT AS readmit_90, sum(back_30)::BIGINT AS readmit_30
FROM cohort_visits
