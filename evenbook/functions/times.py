"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenbook.functions.names import column

MICROS_PER_HOUR = 3600 * 10**6
RUN_HOUR = 6


def epoch_micros(timestamp: str | Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion.

    ``unix_micros`` and ``timestampdiff`` would use the session time zone and give wrong results
    around daylight saving time transitions.
    """
    since_epoch = column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.call_function("div", since_epoch, F.expr("INTERVAL '0.000001' SECOND"))


def recording_delay_days() -> Column:
    """Return the calendar days from a ledger row's business date to its ``recorded_at``."""
    return F.datediff(F.to_date("recorded_at"), "business_date")


def is_late_arrival(run_hour: int = RUN_HOUR) -> Column:
    """True for a row recorded at or after ``run_hour`` on the day after its business date."""
    elapsed_hours = 24 * recording_delay_days() + F.hour("recorded_at")
    return F.coalesce(elapsed_hours >= 24 + run_hour, F.lit(False))
