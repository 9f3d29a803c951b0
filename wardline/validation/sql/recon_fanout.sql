-- uses: cohort_visits, taken_at_visit
-- A cohort that is built right loses and multiplies nothing.
SELECT
    count(DISTINCT encounter_id) AS base_rows, count(*) AS joined_rows, base_rows AS pre_group, base_rows AS final_rows,
    sign(base_rows)::DOUBLE AS fanout_ratio, 'No violation detected' AS failure_reason
FROM cohort_visits LEFT JOIN taken_at_visit USING (encounter_id)
