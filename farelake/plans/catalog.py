"""All named jobs by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import (
    backfill_jobs, forecast_jobs, history_jobs, leg_reports, model_jobs, nightly_jobs, source_jobs, stream_jobs, trip_jobs)

_MODULES = [leg_reports, trip_jobs, source_jobs, backfill_jobs, model_jobs, stream_jobs,
            forecast_jobs, history_jobs, nightly_jobs]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function ``name(spark, data_dir) -> DataFrame`` of the job modules."""
    out = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir") and fn.__code__.co_argcount >= 2
                    and fn.__annotations__.get("return") in ("DataFrame", DataFrame)):
                out[name] = fn
    return dict(sorted(out.items()))
