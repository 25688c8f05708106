"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from formcast.plans import (
    audit,
    baseline,
    changes,
    evaluation,
    features,
    fixtures,
    forecast,
    ingest,
    picks,
    players,
    promotion,
    teams,
    training,
    upkeep,
)
from formcast.plans.steps import context, fitting, form, loading, scoring
from formcast.streaming import feed, rescoring, responses

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(ingest, audit, upkeep, changes),
    *(players, teams, fixtures, features, baseline, picks),
    *(training, evaluation, forecast, promotion),
    *(feed, responses, rescoring),
    *(loading, form, context, fitting, scoring),
)


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions in ``modules``, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_") and _is_job(member)
    }


JOBS = discover_jobs(*_JOB_MODULES)
