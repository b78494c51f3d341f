"""Schemas, keys and constraints for the stored tables and their inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRINGS = ArrayType(STRING)
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(20, 6)
ADJUSTED_DECIMAL = DecimalType(38, 20)

# Initial number of hash buckets for tables that jobs partially rewrite. Compaction can change the count.
NUM_BUCKETS = 4

BAR_KEY = ("secid", "date", "frequency", "intraperiod")
RAW_PRICES = ("open", "low", "high", "close")
ADJUSTED_MEASURES = ("adj_open", "adj_low", "adj_high", "adj_close", "adj_volume")
MEASURES = (*RAW_PRICES, "volume", *ADJUSTED_MEASURES)
PATCHABLE_MEASURES = (*RAW_PRICES, "volume", "adj_close")


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(data_type: DataType, *names: str) -> dict[str, DataType]:
    """Map each column name to `data_type`, for unpacking into `struct`."""
    return dict.fromkeys(names, data_type)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A stored table's schema and constraints. Parquet does not enforce them, so jobs validate before writing.

    Attributes:
        key: primary key columns, which must not be null.
        required: additional non-nullable columns.
        max_length: maximum string length for columns not listed in `max_lengths`.
        parent: the table every row must reference, through foreign key columns named the same as its key.
        time: the time column in the key, along which the table grows; inserts use it to skip old rows.
        buckets: initial number of hash buckets, computed on the first key column.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    max_length: int
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    parent: "TableSpec | None" = None
    time: str | None = None
    buckets: int = 1


EXCHANGES = TableSpec(
    "exchanges",
    struct(
        **columns_of_type(
            STRING,
            "excid",
            "mic",
            "acronym",
            "name",
            "country",
            "country_code",
            "city",
            "website",
        ),
        **columns_of_type(DATE, "first_stock_price_date", "last_stock_price_date"),
    ),
    key=("excid", "mic"),
    max_length=250,
    max_lengths={"excid": 100, "website": 1000},
)

SECURITIES = TableSpec(
    "securities",
    struct(
        **columns_of_type(
            STRING,
            "secid",
            "company_id",
            "name",
            "type",
            "code",
            "share_class",
            "currency",
        ),
        round_lot_size=PRICE,
        **columns_of_type(STRING, "ticker", "exchange_ticker", "composite_ticker"),
        alternate_tickers=STRINGS,
        **columns_of_type(
            STRING, "figi", "cik", "composite_figi", "share_class_figi", "figi_uniqueid"
        ),
        **columns_of_type(
            BOOLEAN, "active", "etf", "delisted", "primary_listing", "primary_security"
        ),
        **columns_of_type(DATE, "first_stock_price", "last_stock_price"),
        **columns_of_type(DATE, "last_stock_price_adjustment", "last_corporate_action"),
        previous_tickers=STRINGS,
        listing_exchange_mic=STRING,
    ),
    key=("secid",),
    max_length=100,
    max_lengths={"name": 250},
)

_BAR_KEY_TYPES = {
    "secid": STRING,
    "date": DATE,
    "frequency": STRING,
    "intraperiod": BOOLEAN,
}

SECURITY_PRICES = TableSpec(
    "security_prices",
    struct(
        **_BAR_KEY_TYPES,
        **columns_of_type(PRICE, *RAW_PRICES),
        volume=LONG,
        **columns_of_type(ADJUSTED_DECIMAL, *ADJUSTED_MEASURES),
    ),
    key=BAR_KEY,
    max_length=50,
    parent=SECURITIES,
    time="date",
    buckets=NUM_BUCKETS,
)

PRICES_LOG = TableSpec(
    "prices_log",
    struct(
        secid=STRING,
        min_date=DATE,
        max_date=DATE,
        update_dt=TIMESTAMP,
        check_dt=TIMESTAMP,
    ),
    key=("secid",),
    max_length=50,
    required=("min_date", "max_date"),
    parent=SECURITIES,
)

RUN_COUNTERS = (
    "num_api_queries",
    "num_api_requests",
    "num_new_records",
    "num_update_records",
    "num_insert_records",
)

UPDATE_LOG = TableSpec(
    "update_log",
    struct(
        id=LONG,
        table_name=STRING,
        start_datetime=TIMESTAMP,
        end_datetime=TIMESTAMP,
        elapsed_seconds=DecimalType(38, 4),
        **columns_of_type(LONG, *RUN_COUNTERS),
    ),
    key=("id",),
    max_length=50,
    required=("table_name", "start_datetime", "end_datetime", "elapsed_seconds"),
)

STORED_TABLES = {
    spec.name: spec
    for spec in (EXCHANGES, SECURITIES, SECURITY_PRICES, PRICES_LOG, UPDATE_LOG)
}

_REQUEST_PARAMS = (
    "identifier",
    "start_date",
    "end_date",
    "frequency",
    "series",
    "tag",
    "next_page",
)

INPUT_SCHEMAS = {
    "raw_payloads": struct(
        payload_id=LONG,
        source=STRING,
        endpoint=STRING,
        request_id=LONG,
        page_no=INT,
        params=struct(**columns_of_type(STRING, *_REQUEST_PARAMS)),
        status=INT,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    "feed_bars": struct(
        bar_id=LONG,
        received_at=TIMESTAMP,
        **columns_of_type(STRING, "ticker", "secid", "company_id", "exchange_mic"),
        date=DATE,
        frequency=STRING,
        intraperiod=BOOLEAN,
        **columns_of_type(DecimalType(38, 10), *RAW_PRICES),
        volume=DOUBLE,
        **columns_of_type(ADJUSTED_DECIMAL, *ADJUSTED_MEASURES),
    ),
    "price_patches": struct(
        patch_id=LONG,
        issued_at=TIMESTAMP,
        **_BAR_KEY_TYPES,
        set_columns=STRINGS,
        **columns_of_type(PRICE, *RAW_PRICES),
        volume=LONG,
        adj_close=ADJUSTED_DECIMAL,
    ),
    "quotes": struct(
        quote_id=LONG,
        **columns_of_type(
            STRING,
            "symbol",
            "name",
            "exchange",
            "mode",
            "day_code",
            "flag",
            "unit_code",
        ),
        **columns_of_type(
            DOUBLE,
            "open",
            "low",
            "high",
            "last_price",
            "close",
            "percent_change",
            "net_change",
        ),
        volume=LONG,
        **columns_of_type(STRING, "trade_timestamp", "server_timestamp"),
    ),
    "cpi_points": struct(
        point_id=LONG,
        **columns_of_type(
            STRING,
            "series_id",
            "year",
            "period",
            "period_name",
            "value",
            "footnotes",
            "latest",
        ),
    ),
    "history_files": struct(path=STRING, modified_at=TIMESTAMP, content=STRING),
    "listings": struct(
        symbol=STRING, exchange=STRING, name=STRING, update_dt=TIMESTAMP
    ),
    "corporate_actions": struct(
        action_id=LONG,
        announced_at=TIMESTAMP,
        secid=STRING,
        date=DATE,
        split_ratio=PRICE,
        ex_dividend=PRICE,
    ),
}


def get_schema(table_name: str) -> StructType:
    """Return the declared schema of a stored or input table."""
    if table_name in STORED_TABLES:
        return STORED_TABLES[table_name].schema
    if table_name in INPUT_SCHEMAS:
        return INPUT_SCHEMAS[table_name]
    raise ValueError(
        f"unknown table {table_name!r}; expected one of {sorted({*STORED_TABLES, *INPUT_SCHEMAS})}"
    )
