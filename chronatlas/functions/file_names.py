"""File naming conventions for the export folder."""

from string import ascii_lowercase, ascii_uppercase

# The folder layout that map clients rely on.
CATALOG_FILE = "metadata.json"
COMBINED_FOLDER = "all/"
GEOJSON_SUFFIX = ".geo.json"
JSON_CONTENT_TYPE = "application/json"


def endpoint_path(code: str, slug: str, first_year: str, last_year: str) -> str:
    """Build the path ``code/slug-first-last.geo.json``, with the country code in lowercase."""
    # Spark's Unicode case tables take seconds to load, and codes are nearly always ASCII.
    folder = f"""
        IF(octet_length({code}) = length({code}),
           translate({code}, '{ascii_uppercase}', '{ascii_lowercase}'), lower({code}))"""
    return f"concat({folder}, '/', {slug}, '-', {first_year}, '-', {last_year}, '{GEOJSON_SUFFIX}')"


def combined_path(level: str) -> str:
    """Build the path of the file that combines a level's features across all countries."""
    return f"concat('{COMBINED_FOLDER}', {level}, '{GEOJSON_SUFFIX}')"


def is_safe(name: str) -> str:
    """Check whether a code or slug can be used in file names and URLs without escaping."""
    return rf"{name} RLIKE r'^[A-Za-z0-9_-]+\z'"


def is_geojson(path: str) -> str:
    """Check whether a path has the GeoJSON file suffix."""
    return f"endswith({path}, '{GEOJSON_SUFFIX}')"


def is_country_file(path: str) -> str:
    """Check whether a path is directly inside a country code folder."""
    return f"(size(split({path}, '/')) = 2 AND NOT startswith({path}, '{COMBINED_FOLDER}'))"


def parse_level(path: str) -> str:
    """Extract the level from a feature file name by stripping the year range and suffix."""
    suffix = GEOJSON_SUFFIX.replace(".", r"\.")
    return rf"regexp_replace(substring_index({path}, '/', -1), r'(-\d+-\d+)?{suffix}\z', '')"


def candidate_slugs(path: str) -> str:
    """Return an array of an endpoint file's possible slugs; negative years make it ambiguous."""
    suffix = GEOJSON_SUFFIX.replace(".", r"\.")
    slugs = (
        rf"regexp_extract({path}, r'([^/]+){years_pattern}{suffix}\z')"
        for years_pattern in (r"--\d+--?\d+", r"-\d+--\d+")
    )
    return f"array_union(array({parse_level(path)}), array_remove(array({', '.join(slugs)}), ''))"


def content_type(path: str) -> str:
    """Return the content type to serve a file with, based on its extension."""
    return f"IF(endswith({path}, '.json'), '{JSON_CONTENT_TYPE}', 'application/octet-stream')"


def kind(path: str) -> str:
    """Classify an extract output file as 'catalog', 'combined' or 'endpoint'."""
    return f"""
        CASE WHEN {path} = '{CATALOG_FILE}' THEN 'catalog'
             WHEN startswith({path}, '{COMBINED_FOLDER}') THEN 'combined' ELSE 'endpoint' END"""
