"""Splits a stored table into deliveries, the input batches of an incremental job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, pmod, unix_seconds, xxhash64, zeroifnull

N_DELIVERIES = 3


def delivery_id_by_arrival(rows: DataFrame, n_deliveries: int = N_DELIVERIES) -> Column:
    """Return a zero-based delivery ID by splitting the ``received_at`` range into equal intervals."""
    received_ts = unix_seconds("received_at")
    min_ts, max_ts = rows.agg(
        zeroifnull(F.min(received_ts)), zeroifnull(F.max(received_ts))
    ).first()
    return floor((received_ts - min_ts) * n_deliveries / (max_ts - min_ts + 1))


def delivery_id_by_hash(rows: DataFrame, n_deliveries: int = N_DELIVERIES) -> Column:
    """Return a zero-based delivery ID by hashing all columns, for rows without an arrival time."""
    return pmod(xxhash64(*rows.columns), n_deliveries)
