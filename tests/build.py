"""Builders for small test tables. All symbols, prices and responses in the tests are synthetic."""

import json
import os
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from closebook.schemas import INPUT_SCHEMAS, STORED_TABLES, get_schema

RUN_AT = datetime(2024, 11, 5, 1, 30, tzinfo=UTC)
EARLIER = datetime(2024, 10, 1, tzinfo=UTC)

day = date.fromisoformat


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(name, records):
    """Build an Arrow table from dicts, allowing missing columns and coercing dates and decimals to the schema."""
    schema = to_arrow_schema(get_schema(name))
    coerced = [
        {
            key: _coerce_value(value, schema.field(key).type)
            for key, value in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(coerced, schema)


def table(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records), get_schema(name))


def write_data_dir(data_dir, **tables):
    """Write every table to a data directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in (*STORED_TABLES, *INPUT_SCHEMAS):
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def seed_warehouse(warehouse, tmp_path, **tables):
    """Initialize all stored tables in a warehouse with the given rows."""
    return warehouse.adopt(
        write_data_dir(tmp_path / "start", **tables), *STORED_TABLES.values()
    )


def write_landing_file(landing_dir, arrow_table):
    """Write an Arrow table to a landing directory as the most recently modified file."""
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    temp_path = landing_dir / ".landing"
    pq.write_table(arrow_table, temp_path)
    os.utime(temp_path, (RUN_AT.timestamp() + file_index,) * 2)
    temp_path.rename(landing_dir / f"{file_index:04d}.parquet")


def make_bar(secid, bar_date, **values):
    return {
        "secid": secid,
        "date": bar_date,
        "frequency": "daily",
        "intraperiod": False,
        **values,
    }


def make_watermark(secid, min_date, max_date):
    return {
        "secid": secid,
        "min_date": min_date,
        "max_date": max_date,
        "update_dt": EARLIER,
        "check_dt": EARLIER,
    }


def with_sequential_ids(id_column, records):
    """Assign sequential ids starting at 1, preserving any id a record already has."""
    return [
        {id_column: record_id, **record} for record_id, record in enumerate(records, 1)
    ]


def make_response(
    endpoint, request_id, body, page_no=1, status=200, fetched_at=RUN_AT, **params
):
    return {
        "source": "vendor",
        "endpoint": endpoint,
        "request_id": request_id,
        "page_no": page_no,
        "params": params,
        "status": status,
        "fetched_at": fetched_at,
        "body": (
            body
            if body is None or isinstance(body, str)
            else json.dumps(body, default=str)
        ),
    }


def make_history_page(request_id, secid, bars, page_no=1, more=False, **overrides):
    """Build one response page of a security's price history."""
    body = {
        "stock_prices": bars,
        "security": {"id": secid},
        "next_page": "more" if more else None,
    }
    return make_response(
        "prices_v2",
        request_id,
        body,
        page_no,
        **{"identifier": secid, "frequency": "daily", **overrides},
    )


def make_snapshot_page(request_id, bars, identifier="USCOMP"):
    """Build a single-page, exchange-wide snapshot response."""
    stock_prices = [{**bar, "security": {"id": bar["secid"]}} for bar in bars]
    return make_response(
        "exchange_prices_v2",
        request_id,
        {"stock_prices": stock_prices},
        identifier=identifier,
    )


def make_payloads_df(spark, *responses):
    return table(spark, "raw_payloads", with_sequential_ids("payload_id", responses))


def _coerce_value(value, arrow_type):
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    return (
        day(value) if isinstance(value, str) and pa.types.is_date(arrow_type) else value
    )


def make_history_file(path, *records, modified_at=EARLIER):
    content = "".join(
        f"{symbol}\t{bar_date} 05:00:00\t{close}\n"
        for symbol, bar_date, close in records
    )
    return {
        "path": path,
        "modified_at": modified_at,
        "content": f"Symbol\tDatetime\tclose\n{content}",
    }
