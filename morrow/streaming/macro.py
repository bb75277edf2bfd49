"""Streaming year-over-year changes from macro releases and revisions."""

from pyspark.sql import DataFrame, SparkSession

from morrow.operators.calendars import yearly_change
from morrow.operators.series import OBSERVATIONS, filter_since
from morrow.operators.versions import newest_observations
from morrow.settings import HISTORY_START
from morrow.sources.folders import Folder, resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.streaming.inbox import arriving, replay
from morrow.streaming.refresh import LookBack, SeriesStream

_CHANGES = "series_id string, month_end date, month_value double, yoy double, yoy_lagged double"
# The lagged year-over-year change needs the last known value as of 13 months earlier.
_LOOK_BACK = LookBack(
    1 + 13, "count(DISTINCT month(obs_date)) FILTER (WHERE obs_value IS NOT NULL)"
)


def follow_yearly_changes(inbox: Folder, out: Folder) -> DataFrame:
    """Update ``yearly_changes``. A revision also affects months forward-filled from it, and those a year later."""
    observations = filter_since(
        arriving(inbox, "macro_observations"), OBSERVATIONS, HISTORY_START
    )
    stream = SeriesStream(
        observations, OBSERVATIONS, newest_observations, out, _LOOK_BACK
    )
    return stream.upsert_dates("yearly_changes", _CHANGES, yearly_change, "month_end")


def stream_macro_yoy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the lagged year-over-year changes as macro releases and revisions arrive."""
    landing_zone = LandingZone(spark, data_dir)
    out = resolve_output_folder(spark, output_dir)
    return replay(follow_yearly_changes, landing_zone, ["macro_observations"], out)
