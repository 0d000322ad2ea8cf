"""Queries that run the streaming jobs to completion by replaying a data directory's feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kith.sources.scratch import new_scratch_path
from kith.sources.tables import REPORTING_DATE
