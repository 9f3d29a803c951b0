"""The data dictionary: for each raw column, its CSV header, its declared type and whether it is required."""

from dataclasses import dataclass

PATIENTS = "raw_patients"
ENCOUNTERS = "raw_encounters"
MEDICATIONS = "raw_medications"
ALLERGIES = "raw_allergies"
PROCEDURES = "raw_procedures"
RAW_TABLES = (PATIENTS, ENCOUNTERS, MEDICATIONS, ALLERGIES, PROCEDURES)

# Alternative CSV headers used by source systems.
HEADER_ALIASES = {"BASE_COST": "COST"}


@dataclass(frozen=True)
class Field:
    """The definition of one column in a raw table."""

    name: str
    csv_header: str
    declared_type: str = "text"
    is_required: bool = True


Dictionary = dict[str, tuple[Field, ...]]

# The agreed schemas of the five extracts. A delivery can override them with a `field_dictionary` table.
STANDARD_DICTIONARY: Dictionary = {
    PATIENTS: (
        Field("id", "Id"),
        Field("birthdate", "BIRTHDATE", "date"),
        Field("deathdate", "DEATHDATE", "date", is_required=False),
        Field("ssn", "SSN"),
        Field("drivers", "DRIVERS", is_required=False),
        Field("passport", "PASSPORT", is_required=False),
        Field("name_prefix", "PREFIX", is_required=False),
        Field("first_name", "FIRST"),
        Field("last_name", "LAST"),
        Field("name_suffix", "SUFFIX", is_required=False),
        Field("maiden", "MAIDEN", is_required=False),
        Field("marital", "MARITAL", is_required=False),
        Field("race", "RACE"),
        Field("ethnicity", "ETHNICITY"),
        Field("gender", "GENDER"),
        Field("birthplace", "BIRTHPLACE"),
        Field("address", "ADDRESS"),
        Field("city", "CITY"),
        Field("state_name", "STATE"),
        Field("zip", "ZIP", is_required=False),
    ),
    ENCOUNTERS: (
        Field("id", "Id"),
        Field("start_time", "START", "timestamp"),
        Field("stop_time", "STOP", "timestamp", is_required=False),
        Field("patient", "PATIENT"),
        Field("provider", "PROVIDER"),
        Field("encounterclass", "ENCOUNTERCLASS"),
        Field("code", "CODE"),
        Field("description", "DESCRIPTION"),
        Field("base_cost", "COST", "number"),
        Field("reasoncode", "REASONCODE", is_required=False),
        Field("reasondescription", "REASONDESCRIPTION", is_required=False),
    ),
    MEDICATIONS: (
        Field("start_date", "START", "date"),
        Field("stop_date", "STOP", "date", is_required=False),
        Field("patient", "PATIENT"),
        Field("encounter", "ENCOUNTER"),
        Field("code", "CODE"),
        Field("description", "DESCRIPTION"),
        Field("base_cost", "COST", "number"),
        Field("dispenses", "DISPENSES", "number"),
        Field("totalcost", "TOTALCOST", "number"),
        Field("reasoncode", "REASONCODE", is_required=False),
        Field("reasondescription", "REASONDESCRIPTION", is_required=False),
    ),
    ALLERGIES: (
        Field("start_date", "START", "date"),
        Field("stop_date", "STOP", "date", is_required=False),
        Field("patient", "PATIENT"),
        Field("encounter", "ENCOUNTER"),
        Field("code", "CODE"),
        Field("description", "DESCRIPTION"),
    ),
    PROCEDURES: (
        Field("procedure_date", "DATE", "date"),
        Field("patient", "PATIENT.x"),
        Field("encounter", "ENCOUNTER"),
        Field("code", "CODE.x"),
        Field("description", "DESCRIPTION.x"),
        Field("base_cost", "COST.x", "number"),
        Field("reasoncode", "REASONCODE.x", is_required=False),
        Field("reasondescription", "REASONDESCRIPTION.x", is_required=False),
    ),
}
