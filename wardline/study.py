"""Cohort study configuration. The defaults describe the overdose study of young adults."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

# Opioids in the overdose study, matched as substrings of the medication description.
OPIOID_KEYWORDS = ("hydromorphone", "fentanyl", "oxycodone-acetaminophen")

# Encounter classes for unplanned hospital care and for follow-up care.
ACUTE_CLASSES = ("emergency", "inpatient")
FOLLOW_UP_CLASSES = ("ambulatory", "outpatient", "wellness")

# Last date covered by the extract. Follow-up is censored at this date unless a job overrides it.
END_OF_DATA = date(2025, 12, 31)


@dataclass(frozen=True)
class Study:
    """Cohort inclusion criteria and feature parameters.

    Attributes:
        reason: Diagnosis of a qualifying encounter (exact match).
        earliest_start: Earliest start date of a qualifying encounter, inclusive from midnight.
        min_age: Minimum age, in completed years, for both cohort visits and readmissions.
        max_age: Maximum age for a cohort visit. Readmissions have no upper age limit.
        keywords: A medication is an exposure if its description contains one of these, ignoring case.
        long_days: A readmission starts after the visit's stop and at most this many days later.
        short_days: A readmission is early if it starts at most this many days after ``short_anchor``.
        short_anchor: Whether the short window is measured from the visit's start or its stop.
        exclude_self: Prevent a visit whose stop precedes its start from matching as its own readmission.
        medications_by_timestamp: Compare medication dates (at midnight) with the visit's start timestamp
            instead of its start date.
    """

    reason: str = "Drug overdose"
    earliest_start: date = date(1999, 7, 16)
    min_age: int = 18
    max_age: int = 35
    keywords: tuple[str, ...] = OPIOID_KEYWORDS
    long_days: int = 90
    short_days: int = 30
    short_anchor: Literal["start", "stop"] = "start"
    exclude_self: bool = False
    medications_by_timestamp: bool = False

    def __post_init__(self) -> None:
        if self.short_anchor not in ("start", "stop"):
            raise ValueError(
                f"short_anchor must be 'start' or 'stop', not {self.short_anchor!r}"
            )
        if isinstance(self.keywords, str):
            raise ValueError("keywords must be a tuple of strings, not one string")


OVERDOSE_STUDY = Study()
