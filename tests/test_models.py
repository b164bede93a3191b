"""Per-route forests and k-means clusters on small hand-built trips."""

from __future__ import annotations

import datetime
from decimal import Decimal
import math
import random

import pytest
from pyspark.sql import functions as F


def test_depth_tuning_picks_one_depth(spark, data_root):
    import os

    from farelake.plans import model_jobs

    rows = model_jobs.tune_price_model(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sorted(r.max_depth for r in rows) == [2, 4, 30]
    assert sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: r.cv_rmse)
    assert best.chosen
