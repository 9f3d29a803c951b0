"""Raw test data factories. All people, identity documents and medical records are synthetic."""

import csv
import io
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from wardline.sources.dictionary import STANDARD_DICTIONARY

Record = dict[str, Any]

OVERDOSE = "Drug overdose"

_RAW_SCHEMAS = {
    table: [(field.name, pa.string()) for field in fields]
    for table, fields in STANDARD_DICTIONARY.items()
}
_UPDATE_FIELDS = [
    ("update_id", pa.int64()),
    ("received_at", pa.timestamp("us")),
    ("is_deleted", pa.bool_()),
]
_SCHEMAS = {
    **_RAW_SCHEMAS,
    "patient_updates": _UPDATE_FIELDS + _RAW_SCHEMAS["raw_patients"][:3],
    "encounter_updates": _UPDATE_FIELDS + _RAW_SCHEMAS["raw_encounters"],
    "medication_updates": _UPDATE_FIELDS + _RAW_SCHEMAS["raw_medications"],
    "medication_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("csv_text", pa.string()),
    ],
    "concept_keywords": [("concept", pa.string()), ("keyword", pa.string())],
    "field_dictionary": [
        *(
            (name, pa.string())
            for name in ("dataset", "column_label", "csv_header", "declared_type")
        ),
        ("column_no", pa.int32()),
        ("is_required", pa.bool_()),
    ],
    "study_specs": [
        ("study_id", pa.int64()),
        *(
            (name, pa.string())
            for name in ("study_name", "reason", "concept", "short_anchor")
        ),
        *(
            (name, pa.int32())
            for name in ("min_age", "max_age", "long_days", "short_days")
        ),
        ("earliest_start", pa.date32()),
        ("exclude_self", pa.bool_()),
    ],
}
_DATA_DICTIONARY_ROWS = [
    {
        "dataset": table,
        "column_no": column_no,
        "column_label": field.name,
        "csv_header": field.csv_header,
        "declared_type": field.declared_type,
        "is_required": field.is_required,
    }
    for table, fields in STANDARD_DICTIONARY.items()
    for column_no, field in enumerate(fields, 1)
]


def patient(
    name: str,
    born: str | None = "1990-06-15",
    died: str | None = "NA",
    **more: str | None,
) -> Record:
    return {"id": name, "birthdate": born, "deathdate": died, **more}


def encounter(
    name: str,
    patient_id: str | None,
    start: str | None = "2020-01-10 08:00:00",
    stop: str | None = "2020-01-12 10:00:00",
    reason: str | None = OVERDOSE,
    **more: str | None,
) -> Record:
    return {
        "id": name,
        "patient": patient_id,
        "start_time": start,
        "stop_time": stop,
        "reasondescription": reason,
        **more,
    }


def medication(
    patient_id: str | None,
    start: str | None,
    stop: str | None = "NA",
    code: str | None = "007",
    description: str | None = "aspirin",
    **more: str | None,
) -> Record:
    return {
        "patient": patient_id,
        "start_date": start,
        "stop_date": stop,
        "code": code,
        "description": description,
        **more,
    }


def update(update_id: int, month: int, row: Record, deleted: bool = False) -> Record:
    return {
        "update_id": update_id,
        "received_at": datetime(2026, month, 15),
        "is_deleted": deleted,
        **row,
    }


def make_study_spec(study_id: int, **overrides: Any) -> Record:
    return {
        "study_id": study_id,
        "study_name": f"study {study_id}",
        "reason": OVERDOSE,
        "earliest_start": date(1999, 7, 16),
        "min_age": 18,
        "max_age": 35,
        "concept": "opioid",
        "long_days": 90,
        "short_days": 30,
        "short_anchor": "start",
        "exclude_self": False,
        **overrides,
    }


def write_table(path: Path, table: str, rows: Sequence[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(_SCHEMAS[table])), path)


def write_delivery(root: Path, **tables: Sequence[Record]) -> str:
    """Write all delivery tables as Parquet. Omitted tables are empty, except for the default field dictionary."""
    for table in _SCHEMAS:
        write_table(
            root / f"{table}.parquet",
            table,
            {"field_dictionary": _DATA_DICTIONARY_ROWS, **tables}.get(table, []),
        )
    return str(root)


def write_csv_delivery(root: Path, **tables: Sequence[Record]) -> str:
    """Write each raw table as a single CSV file with its columns in reverse order."""
    root.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        fields = STANDARD_DICTIONARY[table][::-1]
        lines = [
            [field.csv_header for field in fields],
            *([row.get(field.name) for field in fields] for row in rows),
        ]
        (root / f"{table.removeprefix('raw_')}.csv").write_text(
            _to_csv(lines), encoding="utf-8", newline=""
        )
    return str(root)


def generate_dirty_tables(seed: int) -> dict[str, list[Record]]:
    """Generate delivery tables with dirty data, skewed so that one patient has about a third of the rows.

    Timestamps fall on a coarse grid with one second of jitter, so ties and exact window boundaries are common.
    """
    return _DirtyDataGenerator(seed).tables()


class _DirtyDataGenerator(random.Random):
    first_day = datetime(2016, 10, 16)
    people = [f"p{i:02d}" for i in range(40)]
    visits = [f"e{i:03d}" for i in range(700)]
    drugs = [
        "FENTANYL patch",
        "Oxycodone-Acetaminophen",
        "oxycodone 5 mg",
        "norvaphine",
        "2% gel (slow)",
        "20 gel",
    ]
    notes = [
        "Visit",
        " padded ",
        'said "help", left\\',
        "two\nlines\r\nor three",
        "Überdosis 🙂",
    ]

    def tables(self) -> dict[str, list[Record]]:
        medications = [self.medication() for _ in range(350)]
        procedures = [
            self.medication() | {"procedure_date": self.day()} for _ in range(250)
        ]
        updated_patient_ids = [*self.people[1:], "stranger"]
        updated_encounter_ids = [*self.visits[:60], "late-1", "late-2", "late-3"]
        return {
            "raw_patients": [
                patient("p00", "1982-03-01"),
                *map(self.patient, self.people[1:]),
            ],
            "raw_encounters": self.with_repeats(
                [
                    self.encounter(encounter_id)
                    for encounter_id in [*self.visits, 'e,"quoted"']
                ]
            ),
            "raw_medications": self.with_repeats(
                medications + [self.varied(row) for row in medications[:40]]
            ),
            "raw_allergies": self.with_repeats([self.medication() for _ in range(120)]),
            "raw_procedures": self.with_repeats(procedures),
            "patient_updates": self.updates(
                [self.patient(self.choice(updated_patient_ids)) for _ in range(25)]
            ),
            "encounter_updates": self.updates(
                [self.encounter(self.choice(updated_encounter_ids)) for _ in range(110)]
            ),
            "medication_updates": self.updates(
                [self.varied(self.choice(medications[:90])) for _ in range(110)]
            ),
            "medication_files": self.pharmacy_files(),
            "concept_keywords": [
                {"concept": concept, "keyword": keyword}
                for concept, keywords in {
                    "opioid": ["hydromorphone", "fentanyl", "oxycodone-acetaminophen"],
                    "opioid_broad": [
                        "OXYCODONE",
                        "oxycodone-acetaminophen",
                        "norvaphine",
                    ],
                    "recovery_aid": ["norvaphine"],
                    "topical": ["2% gel", "(slow)", "f_ntanyl"],
                }.items()
                for keyword in keywords
            ],
            "study_specs": [
                make_study_spec(1),
                make_study_spec(
                    2,
                    concept="opioid_broad",
                    short_anchor="stop",
                    exclude_self=True,
                    long_days=180,
                ),
                make_study_spec(
                    3,
                    reason="Sprain",
                    concept="unlisted",
                    min_age=0,
                    earliest_start=date(2017, 6, 1),
                ),
                make_study_spec(4, reason="Never seen"),
            ],
        }

    def spoiled(self, value: str, *dirty_values: str) -> str | None:
        return (
            value
            if self.random() > 0.06
            else self.choice([None, "", "NA", "NA", " NA", "na", "N/A", *dirty_values])
        )

    def with_repeats(self, rows: list[Record]) -> list[Record]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def moment(self) -> datetime:
        return self.first_day + timedelta(
            days=5 * self.randrange(130), hours=self.choice([0, 0, 12])
        )

    def day(self) -> str | None:
        day = self.moment() + timedelta(days=self.choice([-1, 0, 0, 1]))
        malformed = ["2017", "2017-02-30", "2017-06-11 approx", "2017-06-11\n"]
        return self.spoiled(f"{day:%Y-%m-%d}", *malformed, "0001-01-01", "9999-12-31")

    def time(self, timestamp: datetime) -> str | None:
        timestamp += timedelta(seconds=self.choice([-1, 0, 0, 0, 1]))
        formats = [
            "%Y-%m-%dT%H:%M:%SZ",
            "%Y-%m-%d %H:%M:%S",
            *([] if timestamp.second else ["%Y-%m-%dT%H:%MZ"]),
        ]
        implausible = ["0001-01-01T00:00Z", "1900-01-01T00:00Z", "9999-12-31 23:59:59"]
        return self.spoiled(
            timestamp.strftime(self.choice(formats)),
            "2017-01-10T24:00Z",
            "2017-01-10",
            *implausible,
        )

    def amount(self) -> str | None:
        return self.spoiled(
            self.choice(["12.5", "12.50", "012", "-3", f"{self.uniform(0, 900):.2f}"]),
            "1,240.50",
        )

    def someone(self) -> str | None:
        return (
            "p00"
            if self.random() < 1 / 3
            else self.spoiled(self.choice([*self.people, "stranger"]))
        )

    def patient(self, name: str) -> Record:
        birthdate = self.choice(
            [
                "1981-06-15",
                "1982-01-14",
                "1990-07-01",
                "1992-02-29",
                "1999-07-02",
                "2000-02-29",
            ]
        )
        return patient(
            name,
            self.spoiled(birthdate, "1987"),
            self.day() if self.random() < 0.4 else "NA",
            ssn=self.spoiled(
                self.choice(["000-00-0000", f"999-00-{self.randrange(40):04d}"])
            ),
            drivers=self.spoiled(f"X{self.randrange(90)}"),
            passport=self.spoiled(f"X{self.randrange(90)}"),
            first_name=self.spoiled(self.choice(["Ann", "Bo", "Ülo"])),
            gender=self.spoiled(self.choice("FMfm")),
            state_name=self.spoiled(self.choice(["North", "South"])),
            zip=self.spoiled(self.choice(["00310", "53350"])),
        )

    def encounter(self, name: str) -> Record:
        start = self.moment()
        return encounter(
            name,
            self.someone(),
            self.time(start),
            self.time(
                start
                + timedelta(hours=self.choice([-120, -12, 0, 0, 12, 96, 120, 240]))
            ),
            self.spoiled(
                self.choice([OVERDOSE, OVERDOSE, OVERDOSE, "Sprain", "NA"]),
                "drug overdose",
            ),
            provider=self.spoiled(self.choice(["east", "west", "central"])),
            encounterclass=self.spoiled(
                self.choice(["emergency", "inpatient", "wellness", "Emergency"])
            ),
            code=self.spoiled(self.choice(["001", "01", "250"])),
            description=self.spoiled(self.choice(self.notes)),
            base_cost=self.amount(),
        )

    def medication(self) -> Record:
        return medication(
            self.someone(),
            self.day(),
            self.day() if self.random() < 0.8 else "NA",
            self.spoiled(self.choice(["007", "7", "11", "12", "13"])),
            self.spoiled(self.choice(self.drugs)),
            encounter=self.spoiled(self.choice(self.visits[:50])),
            base_cost=self.amount(),
            dispenses=self.spoiled(self.choice("123"), "1.5"),
            totalcost=self.amount(),
        )

    def varied(self, row: Record) -> Record:
        replacement = self.medication()
        return row | {
            column: replacement[column]
            for column in self.sample(
                ["stop_date", "description", "totalcost", "code"], 2
            )
        }

    def updates(self, rows: list[Record]) -> list[Record]:
        update_rows = [
            update(update_id, self.randint(1, 3), row, self.random() < 0.2)
            for update_id, row in enumerate(rows)
        ]
        return self.with_repeats(update_rows)

    def pharmacy_files(self) -> list[Record]:
        fields = STANDARD_DICTIONARY["raw_medications"]
        csv_texts: list[str | None] = [None, "", "", "START,PATIENT,CODE,DESCRIPTION"]
        for _ in range(12):
            sampled_fields = self.sample(fields, self.choice([9, 11, 11]))
            header = [
                self.choice([field.csv_header, field.csv_header.title()])
                for field in sampled_fields
            ]
            header = ["BASE_COST" if name == "COST" else name for name in header]
            records = [
                self.medication() | {"reasondescription": 'pain, "severe"'}
                for _ in range(8)
            ]
            lines = [
                [*header, "CODE"],
                *(
                    [*(row.get(field.name) for field in sampled_fields), "second"]
                    for row in records
                ),
            ]
            unclosed_quote_line = "," * len(sampled_fields) + '"open\n'
            csv_texts.append(
                _to_csv(
                    [*lines, [], lines[1][1:], lines[2] + ["x"]],
                    self.choice(["\n", "\r\n"]),
                )
                + unclosed_quote_line
            )
        csv_texts += [csv_texts[-1], csv_texts[-1]]
        return [
            {"file_id": file_id, "file_name": "sent.csv", "csv_text": text}
            for file_id, text in enumerate(csv_texts)
        ]


def _to_csv(lines: Sequence[Sequence[str | None]], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(lines)
    return buffer.getvalue()
