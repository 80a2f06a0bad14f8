"""Inputs that jobs must refuse, list or survive: quoting, absent columns, outages, null members."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import uuid

import pytest
from helpers import tables_dir

from sunfold import catalog
from sunfold.jobs.history import read_history
from sunfold.operators.normalize import MissingColumnsError
from sunfold.sources.tables import read_table


def test_backfill_names_absent_columns(spark, workdir):
    read_table(spark, tables_dir("sf0.001"), "history_exports").drop("temp").write.parquet(f"{workdir}/history_exports.parquet")
    with pytest.raises(MissingColumnsError, match="temp"):
        catalog.run_backfill(spark, workdir)
    assert dict(catalog.consolidate_history_exports(spark, workdir).dtypes)["temp"] == "double"


def _next_job(spark) -> int:
    """The number of a job started now."""
    spark.sparkContext.setJobGroup(group := str(uuid.uuid4()), "count")
    spark.sparkContext.parallelize([1], 1).count()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
