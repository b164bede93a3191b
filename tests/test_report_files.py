"""Report files: written once with a header, refused when the target exists, read back typed."""

from __future__ import annotations

import os

import pytest

from farelake.plans import report_files
from farelake.session import work_dir


def test_rejected_rows_are_stored_beside_the_accepted_ones(spark, data_root):
    from farelake.plans import source_jobs, trip_jobs

    data_dir = os.path.join(data_root, "odd")
    out = work_dir(spark, "test-rejects")
    jobs = {
        "undirected": (source_jobs.read_legs_undirected_to, source_jobs.read_legs_undirected),
        "spaced": (source_jobs.read_legs_spaced_to, source_jobs.read_legs_spaced),
        "journeys": (report_files.write_journey_table, trip_jobs.fold_journeys),
        "trips": (report_files.write_clean_trips, trip_jobs.normalize_trips),
    }
    for name, (write, accepted) in jobs.items():
        write(spark, data_dir, os.path.join(out, name))
        stored = spark.read.parquet(os.path.join(out, name))
        assert stored.where("status = 'ok'").count() == accepted(spark, data_dir).count(), name
        assert stored.where("status = 'rejected' and reject_reason is null").isEmpty(), name
