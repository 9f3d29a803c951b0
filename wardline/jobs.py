"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame

from wardline.analytics import (
    costs,
    exposure,
    history,
    identity,
    outcomes,
    population,
    screening,
    sensitivity,
)
from wardline.maintenance import backfill, merge, refresh
from wardline.models import bootstrap, classifiers, effects, hazard, linkage, segments
from wardline.plans import (
    cohort,
    multi_study,
    normalize,
    patient_timeline,
    pharmacy_files,
    release,
    research_release,
    stages,
)
from wardline.profiling import inference, keys, missing, report, statistics
from wardline.streaming.episodes import HospitalStays, ReadmissionFlags
from wardline.streaming.intake import EncounterIntake, EncounterUpserts
from wardline.streaming.job import StreamJob
from wardline.streaming.surveillance import (
    OpioidOverdoseAlerts,
    PostOverdoseOpioids,
    WeeklyOverdoseCounts,
)
from wardline.validation import (
    audit,
    metrics,
    recompute,
    reconcile,
    source_checks,
    structure,
    suite,
)

_MODULES_BY_PACKAGE = (
    (
        release,
        cohort,
        normalize,
        stages,
        multi_study,
        pharmacy_files,
        research_release,
        patient_timeline,
    ),
    (report, missing, inference, statistics, keys),
    (suite, audit, source_checks, structure, reconcile, metrics, recompute),
    (sensitivity, exposure, screening, outcomes, population, history, costs, identity),
    (merge, refresh, backfill),
    (bootstrap, effects, hazard, classifiers, segments, linkage),
)


def _is_job(function: Callable) -> bool:
    """Check whether a function is a batch job: it is public, takes a session and a source, and returns a DataFrame."""
    signature = inspect.signature(function)
    takes_source = list(signature.parameters)[:2] in (
        ["spark", "source"],
        ["spark", "root"],
    )
    return (
        takes_source
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in chain.from_iterable(_MODULES_BY_PACKAGE)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _is_job(function)
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    f"stream_{job.name}": job
    for job in (
        EncounterIntake,
        EncounterUpserts,
        OpioidOverdoseAlerts,
        WeeklyOverdoseCounts,
        PostOverdoseOpioids,
        ReadmissionFlags,
        HospitalStays,
    )
}
