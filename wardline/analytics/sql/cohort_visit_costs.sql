-- uses: cohort_visits, clean_procedures, readings
WITH priced_medications AS (
    SELECT DISTINCT * REPLACE (
        (SELECT as_date FROM readings WHERE text = start_date) AS start_date,
        (SELECT as_date FROM readings WHERE text = stop_date) AS stop_date,
        (SELECT as_number FROM readings WHERE text = base_cost) AS base_cost,
        (SELECT as_number FROM readings WHERE text = dispenses) AS dispenses,
        (SELECT as_number FROM readings WHERE text = totalcost) AS totalcost
    )
    FROM (SELECT nullif(nullif(COLUMNS(*), ''), 'NA') FROM raw_medications)
)
SELECT
    patient_id, encounter_id, coalesce(cost, 0)::DECIMAL(18, 2) AS encounter_cost,
    coalesce(p.amount, 0)::DECIMAL(18, 2) AS procedure_cost, coalesce(m.amount, 0)::DECIMAL(18, 2) AS medication_cost,
    (encounter_cost + procedure_cost + medication_cost)::DECIMAL(18, 2) AS total_cost,
    (cost IS NULL)::INT + p.unpriced + m.unpriced AS unpriced_rows
FROM cohort_visits,
LATERAL (
    SELECT sum(base_cost) AS amount, count(*) FILTER (base_cost IS NULL) AS unpriced
    FROM clean_procedures WHERE patient = patient_id AND encounter = encounter_id
) p,
LATERAL (
    SELECT sum(totalcost) AS amount, count(*) FILTER (totalcost IS NULL) AS unpriced
    FROM priced_medications WHERE patient = patient_id AND encounter = encounter_id
) m
