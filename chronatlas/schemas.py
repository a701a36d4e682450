"""Schemas and key columns for the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A layer is one region level of one country. Time slices and shared borders are computed per layer.
LAYER_KEYS = ("country", "node_type_slug")
REGION_KEYS = (*LAYER_KEYS, "region_id")
SLICE_KEYS = (*LAYER_KEYS, "slice_start", "slice_end")


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_REGION_COLUMN_TYPES = {
    "region_id": StringType(),
    "name": StringType(),
    "country": StringType(),
    "node_type_slug": StringType(),
    "node_type_name": StringType(),
    "level": DoubleType(),
    "biome": StringType(),
    "parent_name": StringType(),
    "parent_node_type_name": StringType(),
    "year_start": DoubleType(),
    "year_end": DoubleType(),
    "geometry": StringType(),
}
REGION_COLUMNS = tuple(_REGION_COLUMN_TYPES)

REGION_VERSIONS = _table(version_id=LongType(), **_REGION_COLUMN_TYPES)

REGION_CHANGES = _table(
    change_id=LongType(),
    changed_at=TimestampType(),
    version_id=LongType(),
    op=StringType(),
    **_REGION_COLUMN_TYPES,
)

EXPORT_REQUESTS = _table(
    request_id=LongType(),
    requested_at=TimestampType(),
    country=StringType(),
    node_type_slug=StringType(),
    year_start=IntegerType(),
    year_end=IntegerType(),
)

EXPORT_FILES = _table(
    path=StringType(), modified_at=TimestampType(), content=StringType()
)

BUCKET_OBJECTS = _table(
    object_key=StringType(),
    environment=StringType(),
    size_bytes=LongType(),
    etag=StringType(),
    last_modified=TimestampType(),
)

TABLES = {
    "region_versions": REGION_VERSIONS,
    "region_changes": REGION_CHANGES,
    "export_requests": EXPORT_REQUESTS,
    "export_files": EXPORT_FILES,
    "detailed_files": EXPORT_FILES,
    "bucket_objects": BUCKET_OBJECTS,
}
