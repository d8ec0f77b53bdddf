"""Read multi-line GeoJSON FeatureCollections, and read and write newline-delimited GeoJSON.

A FeatureCollection is a single JSON value, so one task has to split it into features. These are
then repartitioned and processed in parallel. Newline-delimited files are natively splittable and
are the preferred format for large datasets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    every,
    explode,
    from_json,
    get,
    lit,
    ltrim,
    make_valid_utf8,
    map_filter,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    schema_of_variant,
    shiftleft,
    struct,
    to_json,
    translate,
    trim,
    try_element_at,
    when,
)

from blotter.functions.planar import STRICT_JSON_OPTIONS, has_valid_nesting, parse_shape
from blotter.operators.ordered import number_rows
from blotter.operators.rows import project_once
from blotter.sources.csv import to_snake_case, make_names_unique
from blotter.sources.files import Location
from blotter.workspace import materialize

LINE_DELIMITED_SUFFIXES = (".geojsonl", ".ndjson", ".jsonl")

# Census properties of a block feature and their SQL types. Column names are the lowercased keys.
BLOCK_PROPERTIES = {
    "COMM": "string",
    "CITY": "string",
    "ZCTA10": "string",
    "POP_2010": "bigint",
    "HOUSING10": "bigint",
}

_COLLECTION_SCHEMA = "struct<type: string, features: array<string>>"
_FEATURE_SCHEMA = "id variant, properties map<string, variant>, geometry string"


def read_files(spark: SparkSession, path: Location) -> DataFrame:
    """Read one row per file as `file_id, file_name, delivered_at, body`, numbered in path order."""
    binary_files = spark.read.format("binaryFile").load(str(path))
    file_ids = number_rows(binary_files.select("path"), ["path"], "file_id")
    body = make_valid_utf8(col("content").cast("string"))
    contents = binary_files.select(
        "path",
        "_metadata.file_name",
        col("modificationTime").alias("delivered_at"),
        ltrim(body, lit("\N{BYTE ORDER MARK}")).alias("body"),
    )
    return file_ids.join(contents, "path").drop("path")


def explode_feature_collections(files_df: DataFrame) -> DataFrame:
    """Explode each `body` into one row per feature, with `feature_no` (1-based) and `feature`.

    A body that is invalid JSON, or is not a FeatureCollection with a features array, yields a
    single row with `usable` set to false.
    """
    # Spark stops parsing after one JSON value. Wrap the body in an array followed by a sentinel
    # element so that trailing content is rejected too.
    wrapped = concat(lit("["), col("body"), lit(',{"type":"end"}]'))
    metadata_cols = [name for name in files_df.columns if name != "body"]
    parsed = project_once(
        files_df,
        *metadata_cols,
        items=from_json(wrapped, f"array<{_COLLECTION_SCHEMA}>", STRICT_JSON_OPTIONS),
    )
    is_collection = col("items.type") == lit(["FeatureCollection", "end"])
    features = when(is_collection, get("items", 0)["features"])
    return (
        parsed.select(
            *metadata_cols,
            features.isNotNull().alias("usable"),
            features.alias("features"),
        )
        .select(
            *metadata_cols,
            "usable",
            posexplode_outer("features").alias("position", "feature"),
        )
        .filter(col("position").isNotNull() | ~col("usable"))
        .select(
            *metadata_cols,
            "usable",
            (col("position") + 1).alias("feature_no"),
            "feature",
        )
        .repartition("file_id", "feature_no")
    )


def parse_features(features: DataFrame) -> DataFrame:
    """Add `id` (if an integer), `properties` (a map of variants) and `geometry` (a JSON string)."""
    parsed_feature = from_json("feature", _FEATURE_SCHEMA, STRICT_JSON_OPTIONS)
    return project_once(features, *features.columns, parts=parsed_feature).select(
        *features.columns,
        cast_variant(col("parts.id"), "bigint").alias("id"),
        "parts.properties",
        "parts.geometry",
    )


def cast_variant(value: Column, sql_type: str) -> Column:
    """Cast a variant to `sql_type`, or null on failure. Only JSON integers are cast to `bigint`."""
    typed = value.try_cast(sql_type)
    return (
        when(schema_of_variant(value) == "BIGINT", typed)
        if sql_type == "bigint"
        else typed
    )


def property_value(key: str, sql_type: str) -> Column:
    """Return a parsed feature's property as `sql_type`, or null if it is missing or not castable."""
    return cast_variant(try_element_at("properties", lit(key)), sql_type)


def block_attributes() -> list[Column]:
    """Return the census properties of a parsed feature as typed columns."""
    return [
        property_value(key, sql_type).alias(key.lower())
        for key, sql_type in BLOCK_PROPERTIES.items()
    ]


def with_shapes(features: DataFrame) -> DataFrame:
    """Add `geometry_type`, and `polygons` for a properly nested Polygon or MultiPolygon."""
    input_cols = features.columns
    geom_type = col("geometry_type")
    typed = project_once(
        features,
        *input_cols,
        geometry_type=from_json("geometry", "type string")["type"],
    )
    shape = parse_shape("geometry", is_multi=geom_type == "MultiPolygon")
    parsed = project_once(
        typed,
        *input_cols,
        "geometry_type",
        polygons=when(geom_type.isin("Polygon", "MultiPolygon"), shape),
    )
    polygons = col("polygons")
    return parsed.withColumn("polygons", when(has_valid_nesting(polygons), polygons))


def infer_extra_property_columns(
    features: DataFrame, known_keys: Sequence[str], reserved_names: Sequence[str]
) -> list[Column]:
    """Return a column for each `properties` key not in `known_keys`, with its type inferred.

    Columns get unique snake_case names that do not collide with `reserved_names`.
    """
    entries = features.select(explode("properties")).filter(
        ~col("key").isin(list(known_keys))
    )
    value_type = schema_of_variant("value")
    sql_type = (
        when(every(value_type == "VOID"), "string")
        .when(every(value_type.isin("VOID", "BOOLEAN")), "boolean")
        .when(every(value_type.isin("VOID", "BIGINT")), "bigint")
        .when(
            every(
                value_type.isin("VOID", "BIGINT", "DOUBLE")
                | value_type.startswith("DECIMAL")
            ),
            "double",
        )
        .otherwise("string")
    )
    types = dict(sorted(entries.groupBy("key").agg(sql_type).collect()))
    names = make_names_unique([to_snake_case(key) for key in types], reserved_names)
    return [
        property_value(key, types[key]).alias(name) for key, name in zip(types, names)
    ]


def with_property_columns(blocks: DataFrame) -> DataFrame:
    """Flatten the `properties` JSON string into one column per property found in any block."""
    base_cols = [name for name in blocks.columns if name != "properties"]
    parsed = project_once(
        blocks, *base_cols, properties=from_json("properties", "map<string, variant>")
    )
    return parsed.select(
        *base_cols, *infer_extra_property_columns(parsed, (), base_cols)
    )


def read_draft_blocks(spark: SparkSession, path: Location) -> DataFrame:
    """Read blocks from GeoJSON, one row per feature. The files are parsed once, eagerly.

    Census properties become columns, and all others stay in the `properties` JSON string. A feature
    without an integer ID gets a negative surrogate ID. Unless the input is newline-delimited, a
    file that is not a FeatureCollection fails the read, since skipping it would silently drop blocks.
    """
    if str(path).rstrip("/").endswith(LINE_DELIMITED_SUFFIXES):
        lines = spark.read.text(str(path)).toDF("feature").filter(trim("feature") != "")
        features = lines.withColumn("serial", monotonically_increasing_id() + 1)
    else:
        error_message = concat(
            col("file_name"), lit(" is not a GeoJSON FeatureCollection")
        )
        features = explode_feature_collections(read_files(spark, path)).select(
            when(col("usable"), col("feature"))
            .otherwise(raise_error(error_message))
            .alias("feature"),
            (shiftleft("file_id", 32) + col("feature_no")).alias("serial"),
        )
    extra_properties = map_filter(
        "properties", lambda key, _: ~key.isin(*BLOCK_PROPERTIES)
    )
    blocks = parse_features(features).select(
        coalesce("id", -col("serial")).alias("block_id"),
        *block_attributes(),
        col("geometry").alias("geom"),
        to_json(extra_properties).alias("properties"),
    )
    return materialize(blocks)


def read_blocks(spark: SparkSession, path: Location) -> DataFrame:
    """Read blocks as in `read_draft_blocks`, with every property flattened into a column."""
    return with_property_columns(read_draft_blocks(spark, path))


def to_multipolygon_json(shape: Column) -> Column:
    """Serialize a shape as a GeoJSON MultiPolygon string."""
    return to_json(
        struct(lit("MultiPolygon").alias("type"), shape.alias("coordinates"))
    )


def to_feature_json(
    geometry: Column, properties: Mapping[str, Column], feature_id: Column | None = None
) -> Column:
    """Build a single-line GeoJSON Feature string from a geometry JSON string and properties."""
    properties_struct = struct(*(value.alias(key) for key, value in properties.items()))
    members = [
        lit('"type":"Feature"'),
        *(
            []
            if feature_id is None
            else [concat(lit('"id":'), feature_id.cast("string"))]
        ),
        concat(
            lit('"properties":'),
            to_json(properties_struct, {"ignoreNullFields": "false"}),
        ),
        concat(lit('"geometry":'), coalesce(geometry, lit("null"))),
    ]
    return concat(lit("{"), translate(concat_ws(",", *members), "\r\n", ""), lit("}"))


def write_features(df: DataFrame, feature: Column, path: Location) -> None:
    """Write one GeoJSON feature per line, overwriting existing output."""
    df.select(feature).write.mode("overwrite").text(str(path))
