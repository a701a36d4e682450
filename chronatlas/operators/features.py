"""Build GeoJSON features from clean versions, and parse features from files into typed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chronatlas.functions import file_names, geojson, json_text
from chronatlas.operators import base
from chronatlas.operators.geometry import inspect_geometries, normalize_geometries
from chronatlas.operators.slicing import build_time_slices
from chronatlas.plans.grouping import summarize
from chronatlas.plans.tasks import evaluate_once
from chronatlas.schemas import LAYER_KEYS, SLICE_KEYS

# Feature properties in serialization order.
_LEADING_PROPERTIES = ("name", "biome", "country", "region_id")
_YEAR_PROPERTIES = ("year_end", "year_start")
_TRAILING_PROPERTIES = (
    "parent_name",
    "node_type_name",
    "node_type_slug",
    "parent_node_type_name",
)

# The same properties in feature table column order.
PROPERTIES = (
    "region_id",
    "name",
    "biome",
    "country",
    "node_type_slug",
    "node_type_name",
    "parent_name",
    "parent_node_type_name",
    "year_start",
    "year_end",
)

# Whether a feature read from a file has a null or absent geometry.
IS_GEOMETRY_MISSING = "(coalesce(geometry, 'null') = 'null')"

_SLICE_YEARS = (
    """concat(', "year_end": ', slice_end, ', "year_start": ', slice_start, ', ')"""
)
_FEATURE = f"concat(before_years, {_SLICE_YEARS}, after_years)"
_ENDPOINT = file_names.endpoint_path(
    "country_code", "node_type_slug", "slice_start", "slice_end"
)
_PATH = f"{_ENDPOINT} AS path"
_IS_WRITABLE = " AND ".join(map(file_names.is_safe, ("country_code", "node_type_slug")))


def _with_feature_templates(df: DataFrame) -> DataFrame:
    """Normalize ``geometry`` and render the parts of the feature JSON shared by all slices."""
    geometry_json = "coalesce(replace(replace(geometry, ',', ', '), ':', ': '), 'null')"
    return evaluate_once(
        normalize_geometries(df),
        before_years=f"""
            concat('{{"id": ', {json_text.quote("region_id")}, ', "type": "Feature", "geometry": ',
                   {geometry_json}, ', "properties": {{', {json_text.members(_LEADING_PROPERTIES)})""",
        after_years=f"concat({json_text.members(_TRAILING_PROPERTIES)}, '}}}}')",
    )


def build_endpoints(
    versions: DataFrame, country_codes: Sequence[str] | None = None
) -> DataFrame:
    """Map slices to output paths, with an ``is_writable`` flag for each ``path``.

    Countries that share a path are merged into one file. ``country_codes`` restricts the result to
    the paths for those codes, matched exactly.
    """
    catalog_slices = base.get_slices_with_geometry(versions, ["country_code"])
    if country_codes is not None:
        catalog_slices = catalog_slices.filter(
            col("country_code").isin(list(country_codes))
        )
    return summarize(
        catalog_slices, [*SLICE_KEYS, _PATH], f"bool_or({_IS_WRITABLE}) AS is_writable"
    )


def render_feature_records(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Render the JSON ``text`` of every feature in the ``targets`` slices, with its ``path``.

    The result is partitioned for ``write_documents`` and sorted by id within each file. Versions
    are partitioned before they fan out to their slices, so each geometry is shuffled and rendered
    once regardless of how many files include it.
    """
    sort_keys = ["region_id", "version_id"]
    templates = _with_feature_templates(
        base.with_slices(versions, targets.select(*SLICE_KEYS, "path"))
    )
    records = base.explode_slices(templates).selectExpr(
        "path", *sort_keys, f"{_FEATURE} AS text", "copies"
    )
    return base.explode_copies(records.sortWithinPartitions("path", *sort_keys))


def get_features_for_request(
    versions: DataFrame, country: str, slug: str, first_year: int, last_year: int
) -> DataFrame:
    """Return a layer's base rows, with ``feature`` JSON, for slices containing the year range."""
    layer = versions.filter(
        (col("country") == country) & (col("node_type_slug") == slug)
    )
    contains_years = f"slice_start <= {first_year:d} AND slice_end >= {last_year:d}"
    base_rows = base.explode_slices(
        base.with_slices(
            layer, build_time_slices(layer).filter(contains_years).select(*SLICE_KEYS)
        )
    )
    return base.explode_copies(
        _with_feature_templates(base_rows).selectExpr("*", f"{_FEATURE} AS feature")
    )


def compute_slice_digests(versions: DataFrame) -> DataFrame:
    """Summarize the expected output per slice and writable ``path``, rendering each feature once.

    Returns ``n_features``, their total ``n_bytes`` and an order-independent ``checksum``.
    """
    writable_code_expr = f"IF(geometry IS NOT NULL AND {_IS_WRITABLE}, country_code, NULL) AS claimed_code"
    feature_stats = _with_feature_templates(
        versions.selectExpr("*", writable_code_expr)
    ).selectExpr(
        *LAYER_KEYS,
        "claimed_code",
        "region_id",
        "year_start",
        "exported_until",
        "octet_length(before_years) + octet_length(after_years) AS n_bytes",
        "xxhash64(before_years, after_years) AS hash",
    )
    digests = summarize(
        base.build_weighted_base(versions, feature_stats),
        SLICE_KEYS,
        "sum(copies) AS n_features",
        f"sum(copies * n_bytes) + sum(copies) * length({_SLICE_YEARS}) AS n_bytes",
        "sum(copies * CAST(xxhash64(hash, slice_start, slice_end) AS decimal(19, 0))) AS checksum",
        "collect_set(claimed_code) AS codes",
    )
    return (
        digests.selectExpr("* EXCEPT (codes)", "explode(codes) AS country_code")
        .selectExpr("* EXCEPT (country_code)", _PATH)
        .distinct()
    )


def feature_json_expr(
    geometry: str = "geometry", properties: str = "properties"
) -> str:
    """Build SQL to serialize a parsed feature, optionally overriding its geometry or properties."""
    return f"""
        concat('{{', concat_ws(', ', concat('"id": ', id), others,
                               concat('"geometry": ', {geometry}),
                               concat('"properties": ', {properties})), '}}')"""


def with_properties(
    features: DataFrame, names: Sequence[str] = PROPERTIES
) -> DataFrame:
    """Extract the named properties into columns. Values of the wrong JSON type become null."""
    object_or_null = "IF(startswith(properties, '{'), properties, NULL)"
    parsed = evaluate_once(
        features, parsed=json_text.parse_members(object_or_null, names)
    )

    def build_property_expr(name: str) -> str:
        parse_value = (
            json_text.integer_value
            if name in _YEAR_PROPERTIES
            else json_text.string_value
        )
        return f"{parse_value(f'parsed.{name}')} AS {name}"

    return parsed.selectExpr(*features.columns, *map(build_property_expr, names))


def to_typed_features(features: DataFrame) -> DataFrame:
    """Convert features read from files to a table with typed properties and normalized geometry."""
    decoded_id = "from_json(concat('[', id, ']'), 'array<string>')[0]"
    return normalize_geometries(with_properties(features)).selectExpr(
        "path",
        "int(feature_no) AS feature_no",
        f"""IF(startswith(id, '"'), {decoded_id}, NULL) AS feature_id""",
        *PROPERTIES,
        "geometry",
    )


def compute_file_statistics(features: DataFrame) -> DataFrame:
    """Return record, region, null geometry and position counts and the id range per ``path``."""
    return summarize(
        inspect_geometries(with_properties(features, ["region_id"])),
        ["path"],
        "count(*) AS n_records",
        "count(DISTINCT region_id) AS n_regions",
        "min(region_id) AS first_id",
        "max(region_id) AS last_id",
        f"count_if({IS_GEOMETRY_MISSING}) AS n_null_geometry",
        f"coalesce(sum({geojson.count_positions('compact')}), 0) AS n_positions",
    )
