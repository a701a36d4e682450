"""Reference implementations of the relational queries in DuckDB SQL.

The statements read from views named after the input tables and define the expected results
without regard to performance. Tests compare the Spark results against them.
"""


def _with_ctes(statement: str, **ctes: str) -> str:
    return f"WITH {', '.join(f'{name} AS ({sql})' for name, sql in ctes.items())} {statement}"


def _with_edited_source(statement: str) -> str:
    rewritten_sql = statement.replace("region_versions", "edited")
    return _with_ctes(f"SELECT * FROM ({rewritten_sql})", edited=EDITED_SOURCE)


EDITED_SOURCE = """
    SELECT * EXCLUDE (change_id, changed_at, op), change_id AS last_change_id
    FROM (SELECT * FROM region_versions UNION ALL BY NAME SELECT * FROM region_changes)
    QUALIFY op IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
        PARTITION BY version_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)"""

MERGED_CHANGES = f"""
    SELECT * EXCLUDE (last_change_id),
           CASE WHEN last_change_id IS NULL THEN 'kept'
                WHEN version_id IN (SELECT version_id FROM region_versions) THEN 'updated'
                ELSE 'inserted' END AS origin
    FROM ({EDITED_SOURCE})"""


def _whole_year(year_expr: str) -> str:
    return f"""
        CASE WHEN abs({year_expr}) < 1e10 THEN TRY_CAST(round_even({year_expr}, 0) AS INTEGER) END"""


_VERSIONS = f"""
    SELECT * FROM (
        SELECT v.* EXCLUDE (level, year_start, year_end),
               substring(region_id, 1, 2) AS country_code,
               CAST(TRY_CAST(trunc(v.level) AS BIGINT) AS VARCHAR) AS level,
               {_whole_year("coalesce(v.year_start, 1)")} AS year_start,
               {_whole_year("coalesce(v.year_end, 10000)")} AS year_end,
               v.year_end IS NULL AS is_open
        FROM region_versions v)
    WHERE COLUMNS(['country', 'node_type_slug', 'year_start', 'year_end']) IS NOT NULL"""

CLEAN_VERSIONS = f"""
    SELECT version_id, country, node_type_slug, region_id, country_code, level, year_start, year_end
    FROM ({_VERSIONS})"""

SLICE_BOUNDARIES = f"""
    SELECT country, node_type_slug, boundary,
           count(*) FILTER (side = 'year_start') AS n_starts,
           count(*) FILTER (side = 'year_end') AS n_ends
    FROM (UNPIVOT ({_VERSIONS}) ON year_start, year_end INTO NAME side VALUE boundary)
    GROUP BY ALL"""


def _slices_sql(keys: str) -> str:
    return f"""
        SELECT {keys}, boundary AS slice_start,
               lead(boundary) OVER (PARTITION BY {keys} ORDER BY boundary) - 1 AS slice_end
        FROM (SELECT DISTINCT {keys}, boundary FROM ({SLICE_BOUNDARIES}))
        QUALIFY slice_end IS NOT NULL"""


_IS_ACTIVE = "year_start <= slice_start AND slice_end <= year_end"
_VERSION_SLICE_JOIN = (
    f"({_VERSIONS}) NATURAL JOIN ({_slices_sql('country, node_type_slug')})"
)
_ACTIVE_VERSION_SLICES = f"SELECT * FROM {_VERSION_SLICE_JOIN} WHERE {_IS_ACTIVE}"
_REGION_SLICE_WINDOW = "PARTITION BY country, node_type_slug, region_id, slice_start"

TIME_SLICES = f"""
    SELECT country, node_type_slug, slice_start, slice_end, count(*) FILTER ({_IS_ACTIVE}) AS n_active
    FROM {_VERSION_SLICE_JOIN} GROUP BY ALL"""

SLICE_CONTENTS = f"""
    SELECT version_id, slice_start, slice_end, country, node_type_slug, region_id
    FROM ({_ACTIVE_VERSION_SLICES})"""

CROSS_COUNTRY_SLICES = f"""
    SELECT node_type_slug, slice_start, slice_end, count(*) AS n_versions,
           count(DISTINCT (country, region_id)) AS n_regions, count(DISTINCT country) AS n_countries
    FROM ({_VERSIONS}) NATURAL JOIN ({_slices_sql("node_type_slug")})
    WHERE {_IS_ACTIVE} AND region_id IS NOT NULL GROUP BY ALL"""

ONE_VERSION_PER_SLICE = f"""
    SELECT country, node_type_slug, slice_start, slice_end, region_id, version_id, name,
           count(*) OVER ({_REGION_SLICE_WINDOW}) AS n_versions
    FROM ({_ACTIVE_VERSION_SLICES}) WHERE region_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        {_REGION_SLICE_WINDOW} ORDER BY year_start DESC, version_id DESC)"""

REGION_BASE = _with_ctes(
    """
    SELECT version_id, region_id, name, biome, country, node_type_slug, node_type_name, parent_name,
           parent_node_type_name, slice_start AS year_start, slice_end AS year_end, level, geometry
    FROM (SELECT *, unnest(range(copies)) FROM counted)
    WHERE region_id IS NOT NULL AND NOT (is_open AND slice_end > 9999)""",
    counted=f"SELECT *, count(*) OVER ({_REGION_SLICE_WINDOW}) AS copies FROM ({_ACTIVE_VERSION_SLICES})",
)

REGION_BASE_ONCE = f"SELECT *, count(*) AS copies FROM ({REGION_BASE}) GROUP BY ALL"

_SLICE_SIZES = f"""
    SELECT country, node_type_slug, year_start, year_end,
           count(*) AS n_features, count(geometry) AS n_drawn
    FROM ({REGION_BASE}) GROUP BY ALL"""

_REQUEST_JOIN_CONDITION = """
    s.country = r.country AND s.node_type_slug = r.node_type_slug
    AND s.year_start <= r.year_start AND s.year_end >= r.year_end"""

ANSWERED_REQUESTS = f"""
    SELECT request_id, count(s.year_start) AS n_slices,
           min(s.year_start) AS slice_start, max(s.year_end) AS slice_end,
           CAST(coalesce(sum(s.n_features), 0) AS BIGINT) AS n_features,
           CAST(coalesce(sum(n_drawn), 0) AS BIGINT) AS n_with_geometry
    FROM (SELECT DISTINCT * FROM export_requests) r LEFT JOIN ({_SLICE_SIZES}) s ON {_REQUEST_JOIN_CONDITION}
    GROUP BY request_id"""

REQUEST_DEMAND = f"""
    SELECT * EXCLUDE (request_id), count(*) AS n_requests FROM (
        SELECT request_id, CAST(make_timestamp(epoch_us(requested_at)) AS DATE) AS request_day,
               r.country, r.node_type_slug,
               min(s.year_start) AS slice_start, min(s.year_end) AS slice_end
        FROM export_requests r LEFT JOIN ({_SLICE_SIZES}) s ON {_REQUEST_JOIN_CONDITION} AND n_drawn > 0
        GROUP BY ALL)
    GROUP BY ALL"""

_CATALOG = f"""
    SELECT *, format('{{}}/{{}}-{{}}-{{}}.geo.json',
                     lower(country_code), node_type_slug, year_start, year_end) AS endpoint_geojson
    FROM (SELECT country, substring(region_id, 1, 2) AS country_code, level, node_type_slug,
                 node_type_name, year_start, year_end, count(geometry) AS regions_count
          FROM ({REGION_BASE}) GROUP BY ALL HAVING regions_count > 0)"""

REGION_CATALOG = f"""
    SELECT row_number() OVER (ORDER BY country, country_code, level NULLS LAST, node_type_slug,
                              node_type_name NULLS LAST, year_start, year_end) AS row_no,
           *, 'https://files.example/data/regions/' || endpoint_geojson AS path_geojson
    FROM ({_CATALOG})"""

EDITED_CATALOG = _with_edited_source(_CATALOG)

LEVEL_SUMMARY = f"""
    SELECT node_type_slug, count(DISTINCT country) AS n_countries,
           count(DISTINCT endpoint_geojson) AS n_endpoints,
           CAST(sum(regions_count) AS BIGINT) AS regions_count,
           min(year_start) AS first_year, max(year_end) AS last_year,
           list_sort(list_distinct(list(node_type_name))) AS type_names
    FROM ({_CATALOG}) GROUP BY ALL"""

ENDPOINT_COLLISIONS = f"""
    SELECT endpoint_geojson, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
           list_sort(list(DISTINCT country)) AS countries,
           CAST(sum(regions_count) AS BIGINT) AS regions_count
    FROM ({_CATALOG}) GROUP BY ALL HAVING n_rows > 1"""

CATALOG_COUNT_GAPS = f"""
    SELECT c.* EXCLUDE (endpoint_geojson), n_features, n_features - n_drawn AS n_null_geometry,
           n_drawn - regions_count AS n_other_rows
    FROM ({_CATALOG}) c NATURAL JOIN ({_SLICE_SIZES}) WHERE regions_count != n_features"""

CATALOG_CHANGE_IMPACT = _with_ctes(
    """
    SELECT * EXCLUDE (count_before, count_after),
           CASE WHEN count_before IS NULL THEN 'added'
                WHEN count_after IS NULL THEN 'removed' ELSE 'recounted' END AS change,
           count_before, count_after
    FROM compared WHERE count_before IS DISTINCT FROM count_after""",
    compared=f"""
        SELECT * EXCLUDE (regions_count, endpoint_geojson, is_new),
               max(regions_count) FILTER (NOT is_new) AS count_before,
               max(regions_count) FILTER (is_new) AS count_after
        FROM (SELECT *, false AS is_new FROM ({_CATALOG})
              UNION ALL SELECT *, true FROM ({EDITED_CATALOG}))
        GROUP BY ALL""",
)

_PARTITIONS = f"""
    SELECT substring(region_id, 1, 2) AS country_code, node_type_slug, year_start, year_end,
           count(*) AS n_rows, count(DISTINCT region_id) AS n_regions
    FROM ({REGION_BASE}) GROUP BY ALL"""

REFRESHED_PARTITIONS = f"""
    SELECT * FROM (
        SELECT *, 1 AS written_in FROM ({_PARTITIONS})
        UNION ALL
        SELECT *, 2 FROM ({_with_edited_source(_PARTITIONS)})
        WHERE country_code IN ('XA', 'XC', 'HB'))
    QUALIFY written_in = max(written_in) OVER (
        PARTITION BY country_code, node_type_slug, year_start, year_end)"""

UNEXPORTED_VERSIONS = _with_ctes(
    f"""
    SELECT version_id, country, node_type_slug, region_id,
           CASE WHEN country IS NULL OR node_type_slug IS NULL THEN 'no_layer'
                WHEN version_id NOT IN (SELECT version_id FROM ({_VERSIONS})) THEN 'bad_year'
                WHEN region_id IS NULL THEN 'no_id'
                WHEN n_drawn IS NULL THEN 'no_slice' ELSE 'no_catalog_row' END AS reason
    FROM region_versions LEFT JOIN exported USING (version_id) WHERE coalesce(n_drawn, 0) = 0""",
    exported=f"""
        SELECT version_id, max(n_drawn) AS n_drawn
        FROM ({REGION_BASE}) NATURAL JOIN ({_SLICE_SIZES}) GROUP BY ALL""",
)

OVERLAPPING_VERSIONS = _with_ctes(
    """
    SELECT a.version_id AS version_a, b.version_id AS version_b, country, node_type_slug, region_id,
           count(*) AS n_slices, min(slice_start) AS first_year, max(slice_end) AS last_year,
           bool_and(a.twin = b.twin) AS identical
    FROM active a JOIN active b USING (country, node_type_slug, region_id, slice_start, slice_end)
    WHERE a.version_id < b.version_id GROUP BY ALL""",
    twins="""
        SELECT unnest(list(version_id)) AS version_id, min(version_id) AS twin FROM region_versions
        GROUP BY region_id, name, country, node_type_slug, node_type_name, level, biome,
                 parent_name, parent_node_type_name, year_start, year_end, geometry""",
    active=f"SELECT * FROM ({_ACTIVE_VERSION_SLICES}) NATURAL JOIN twins",
)

VALIDITY_GAPS = _with_ctes(
    """
    SELECT *, NOT EXISTS (
        SELECT 1 FROM active a
        WHERE a.country = g.country AND a.node_type_slug = g.node_type_slug
          AND a.slice_start BETWEEN gap_start AND gap_end) AS layer_empty
    FROM gaps g WHERE gap_start <= gap_end""",
    active=SLICE_CONTENTS,
    gaps="""
        SELECT country, node_type_slug, region_id, slice_end + 1 AS gap_start,
               lead(slice_start) OVER (
                   PARTITION BY country, node_type_slug, region_id ORDER BY slice_start
               ) - 1 AS gap_end
        FROM (SELECT DISTINCT * EXCLUDE (version_id) FROM active WHERE region_id IS NOT NULL)""",
)

RESOLVED_PARENTS = _with_ctes(
    """
    SELECT c.version_id,
           CASE WHEN c.parent_name IS NULL THEN 'root'
                ELSE ['orphan', 'resolved', 'ambiguous'][1 + least(count(p.version_id), 2)]
                END AS status,
           count(p.version_id) AS n_candidates,
           CASE count(p.version_id) WHEN 1 THEN min(p.version_id) END AS parent_version_id
    FROM shown c LEFT JOIN shown p
      ON p.country = c.country AND p.name = c.parent_name
     AND p.node_type_name = c.parent_node_type_name AND p.version_id != c.version_id
    GROUP BY c.version_id, c.parent_name""",
    shown=f"""
        SELECT * FROM region_versions WHERE version_id IN (
            SELECT version_id FROM ({ONE_VERSION_PER_SLICE})
            WHERE 2020 BETWEEN slice_start AND slice_end)""",
)

REGION_ANCESTRY = f"""
    WITH RECURSIVE links AS ({RESOLVED_PARENTS}),
    chains AS (
        SELECT [version_id] AS chain FROM links
        UNION ALL
        SELECT list_append(chain, parent_version_id)
        FROM chains JOIN links ON version_id = chain[-1]
        WHERE parent_version_id IS NOT NULL AND NOT list_contains(chain, parent_version_id))
    SELECT chain[1] AS version_id, chain[-1] AS ancestor_version_id,
           node_type_slug AS ancestor_slug, CAST(len(chain) - 1 AS INTEGER) AS distance,
           parent_version_id IS NULL AS is_top
    FROM chains JOIN links l ON l.version_id = chain[-1]
    JOIN region_versions v ON v.version_id = l.version_id WHERE len(chain) > 1"""

_FILES = """
    SELECT path, modified_at, octet_length(encode(content)) AS size_bytes, md5(content) AS md5
    FROM export_files"""

FOLDER_MANIFEST = f"""
    SELECT path, size_bytes, md5, ends_with(path, '.geo.json') AS is_geojson,
           is_geojson AND size_bytes >= 6500000 AS oversize
    FROM ({_FILES})"""

ENVIRONMENT_DRIFT = """
    SELECT object_key,
           max(etag) FILTER (environment = 'production') AS production_etag,
           max(etag) FILTER (environment = 'staging') AS staging_etag,
           max(etag) FILTER (environment = 'review') AS review_etag,
           if(count(DISTINCT etag) > 1, 'differs', 'incomplete') AS drift,
           first(environment ORDER BY last_modified DESC, environment) AS newest_in
    FROM bucket_objects
    WHERE environment IN ('production', 'staging', 'review')
      AND starts_with(object_key, 'data/regions/')
    GROUP BY object_key HAVING count(DISTINCT etag) > 1 OR count(DISTINCT environment) < 3"""


def _files_objects_join_sql(environment: str) -> str:
    return f"""
        (SELECT *, 'data/regions/' || path AS object_key
         FROM ({_FILES}) WHERE path != '.DS_Store') f
        FULL JOIN (SELECT * FROM bucket_objects WHERE environment = '{environment}') o
        USING (object_key)"""


PUBLISH_DIFF = f"""
    SELECT substring(object_key, length('data/regions/') + 1) AS path,
           CASE WHEN etag IS NULL THEN 'new' WHEN md5 IS NULL THEN 'removed'
                WHEN f.size_bytes != o.size_bytes THEN 'changed'
                WHEN etag LIKE '%-%' THEN 'unverified'
                WHEN etag = md5 THEN 'unchanged' ELSE 'changed' END AS change,
           f.size_bytes AS local_bytes, o.size_bytes AS remote_bytes
    FROM {_files_objects_join_sql("staging")} WHERE starts_with(object_key, 'data/regions/')"""


def _published_objects_sql(environment: str) -> str:
    return f"""
        SELECT object_key,
               CASE WHEN md5 IS NULL THEN 'untouched' WHEN o.etag IS NULL THEN 'new'
                    WHEN f.size_bytes != o.size_bytes THEN 'resized'
                    WHEN modified_at > last_modified THEN 'newer' ELSE 'skipped' END AS action,
               coalesce(f.size_bytes, o.size_bytes) AS size_bytes,
               if(action IN ('untouched', 'skipped'), o.etag, md5) AS etag
        FROM {_files_objects_join_sql(environment)}"""


PUBLISHED_OBJECTS = _published_objects_sql("production")

UPLOAD_LOG = f"""
    SELECT * FROM ({_published_objects_sql("review")})
    WHERE action IN ('new', 'resized', 'newer') AND ends_with(object_key, '.geo.json')"""
