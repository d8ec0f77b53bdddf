"""Builders for small input tables. All records, locations and amounts in the tests are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.schema import INCIDENT_COLUMNS, SCHEMAS

ASSAULT = "AGGRAVATED ASSAULT, ARMED"
FEED_START = datetime(2025, 1, 1, tzinfo=timezone.utc)

Ring = Sequence[Sequence[float]]


def format_timestamp(year: int, month: int = 6, day: int = 15) -> str:
    return f"{month:02}/{day:02}/{year} 12:00:00 AM"


def incident(dr_no: object, **fields: object) -> dict:
    """Build a raw incident row, using defaults for unspecified fields."""
    defaults = {
        "date_rptd": format_timestamp(2010),
        "date_occ": format_timestamp(2010),
        "time_occ": "1200",
        "area_name": "North",
        "crm_cd_desc": "THEFT",
        "vict_age": 30,
        "status_desc": "Invest Cont",
        "lon": 1.5,
        "lat": 1.5,
    }
    row = dict.fromkeys(INCIDENT_COLUMNS) | defaults | fields | {"dr_no": dr_no}
    return {name: None if value is None else str(value) for name, value in row.items()}


def make_feed_message(
    feed_id: int, dr_no: object, hour: float, *, op="upsert", delay=0.0, **fields
) -> dict:
    """Build a message for a change `hour` hours after `FEED_START`, received `delay` hours later."""
    changed_at = FEED_START + timedelta(hours=hour)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
    }
    row = {"dr_no": str(dr_no)} if op == "delete" else incident(dr_no, **fields)
    return {"feed_id": feed_id, "op": op, **timestamps, **row}


def box(west: float, south: float, east: float, north: float) -> Ring:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: Ring) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon_json(*polygons: Sequence[Ring]) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def feature_collection_json(*features: object) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features}, indent=1)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(source_dir: Path, **tables: Iterable[dict | tuple]) -> Path:
    """Write all input tables to `source_dir` as Parquet. Unspecified tables are written empty."""
    source_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            source_dir / f"{name}.parquet",
        )
    return source_dir
