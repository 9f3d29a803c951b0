"""Standard column names and the cohort schema."""

PATIENT_ID = "patient_id"
BIRTHDATE = "birthdate"
DEATHDATE = "deathdate"
GENDER = "gender"
STATE = "state_name"

ENCOUNTER_ID = "encounter_id"
ENCOUNTER_CODE = "encounter_code"
ENCOUNTER_DESCRIPTION = "encounter_description"
ENCOUNTER_CLASS = "encounter_class"
START = "encounter_start_timestamp"
STOP = "encounter_stop_timestamp"
REASON = "encounter_reason"
PROVIDER_ID = "provider_id"

MED_CODE = "medication_code"
MED_DESCRIPTION = "medication_description"
MED_START = "medication_start_date"
MED_STOP = "medication_stop_date"

AGE = "age_at_visit"
DEATH_FLAG = "death_at_visit_ind"
MED_COUNT = "count_current_meds"
OPIOID_FLAG = "current_opioid_ind"
READMIT_90 = "readmission_90_day_ind"
READMIT_30 = "readmission_30_day_ind"
READMITTED_AT = "first_readmission_timestamp"

# A cohort has one row per visit.
VISIT_KEY = [PATIENT_ID, ENCOUNTER_ID]

# Prescriptions have no id column, so corrections identify them by this composite key.
MEDICATION_KEY = [PATIENT_ID, ENCOUNTER_ID, MED_CODE, MED_START]

RESULT_TYPES = {
    PATIENT_ID: "string",
    ENCOUNTER_ID: "string",
    START: "timestamp_ntz",
    STOP: "timestamp_ntz",
    AGE: "bigint",
    DEATH_FLAG: "int",
    MED_COUNT: "bigint",
    OPIOID_FLAG: "int",
    READMIT_90: "int",
    READMIT_30: "int",
    READMITTED_AT: "timestamp_ntz",
}
RESULT_COLUMNS = list(RESULT_TYPES)


def build_result_schema(*names: str) -> str:
    """Build a DDL schema string for the given result columns."""
    return ", ".join(f"{name} {RESULT_TYPES[name]}" for name in names)


RESULT_SCHEMA = build_result_schema(*RESULT_COLUMNS)
