"""Feed for the statistics API, which returns several price index series per response."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import ArrayType

from closebook.functions.dates import period_start
from closebook.functions.numbers import parse_double
from closebook.schemas import STRING, columns_of_type, struct
from closebook.sources.feeds.base import Feed
from closebook.sources.records import parse_page_bodies

_OBSERVATION_SCHEMA = struct(
    **columns_of_type(STRING, "year", "period", "periodName", "value")
)
_RESPONSE_SCHEMA = struct(
    Results=struct(
        series=ArrayType(struct(seriesID=STRING, data=ArrayType(_OBSERVATION_SCHEMA)))
    )
)


def parse_economic_series(pages: DataFrame) -> DataFrame:
    """Return one row per observation, with null footnotes. Annual and semiannual values are kept, without a month."""
    series = parse_page_bodies(pages, _RESPONSE_SCHEMA).select(
        "request_id", inline("content.Results.series")
    )
    return series.select("request_id", "seriesID", inline("data")).select(
        "request_id",
        col("seriesID").alias("series_id"),
        "year",
        col("periodName").alias("month_name"),
        period_start(col("year"), col("period")).alias("period"),
        parse_double(col("value")).alias("value"),
        lit(None).cast(STRING).alias("footnotes"),
    )


ECONOMIC_SERIES = Feed("economic_series", parse_economic_series)
