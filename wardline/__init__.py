"""Clinical cohort studies on Apache Spark."""

from wardline.plans.cohort import build_cohort, overdose_cohort
from wardline.session import build_session
from wardline.sources.dataset import Dataset
from wardline.study import OVERDOSE_STUDY, Study

__all__ = [
    "OVERDOSE_STUDY",
    "Dataset",
    "Study",
    "build_cohort",
    "build_session",
    "overdose_cohort",
]
