"""Streaming source for Parquet files arriving in an inbox folder."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderloom.session import configure_session
from orderloom.sources.location import Location
from orderloom.sources.tables import cast_ntz_to_utc


def read_inbox(
    inbox: Location, schema: StructType, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under ``inbox`` as a streaming DataFrame.

    By default a micro-batch reads all pending files, which is cheapest for jobs that scan a table in each batch.
    """
    reader = configure_session(inbox.spark).readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return cast_ntz_to_utc(reader.parquet(str(inbox), recursiveFileLookup=True))
