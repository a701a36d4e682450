"""Reference implementations of the export, export directory and publishing jobs."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from functools import cache

from tests.model import geometry, slices
from tests.model.borders import Borders
from tests.model.slices import YEAR_COLUMNS
from tests.model.tables import (
    LAYER_KEY,
    REGION_KEY,
    distinct,
    drop_nulls,
    group_by,
    select_columns,
    sessionize,
    values,
)

NAME_COLUMNS = (
    "name",
    "biome",
    "node_type_name",
    "parent_name",
    "parent_node_type_name",
)
OBJECT_KEY_PREFIX = "data/regions/"
SAFE_NAME_PATTERN = re.compile(r"[\w-]+", re.ASCII)


def feature(row):
    return {
        "id": row["region_id"],
        "type": "Feature",
        "geometry": geometry.parse(geometry.normal(row["geometry"])),
        "properties": select_columns(row, *REGION_KEY, *NAME_COLUMNS, *YEAR_COLUMNS),
    }


def export(source, country_codes=None):
    """Return the base rows for each exported endpoint."""
    rows = group_by(slices.build_base_rows(source), *LAYER_KEY, *YEAR_COLUMNS)
    export_targets = {
        (row["endpoint_geojson"], values(row, LAYER_KEY + YEAR_COLUMNS))
        for row in slices.catalog(source)
        if country_codes is None or row["country_code"] in country_codes
        if SAFE_NAME_PATTERN.fullmatch(row["country_code"])
        and SAFE_NAME_PATTERN.fullmatch(row["node_type_slug"])
    }
    files = defaultdict(list)
    for endpoint, key in export_targets:
        files[endpoint] += rows[key]
    return dict(files)


def extract(source):
    files = export(source)
    for rows in list(files.values()):
        files.setdefault(f"all/{rows[0]['node_type_slug']}.geo.json", []).extend(rows)
    return files


def parse_level(path):
    return re.sub(
        r"-[0-9]+-[0-9]+\Z", "", path.split("/")[-1].removesuffix(".geo.json")
    )


def validate_file(path, content):
    document = geometry.parse_strict_json(content)
    status, features = "broken", None
    if isinstance(document, dict) and document.get("type") == "FeatureCollection":
        raw_features = [] if document.get("features") is None else document["features"]
        if isinstance(raw_features, list) and all(
            isinstance(item, dict) for item in raw_features
        ):
            crs_name = (
                _get_typed_member(
                    _get_typed_member(document.get("crs"), "properties", dict),
                    "name",
                    str,
                )
                or ""
            )
            is_wgs84 = document.get("crs") is None or crs_name.endswith(
                (":4326", ":CRS84")
            )
            status = "ok" if is_wgs84 else "other_crs"
            features = raw_features
    return {
        "path": path,
        "level": parse_level(path),
        "is_country_file": path.count("/") == 1 and not path.startswith("all/"),
        "status": status,
        "features": features,
    }


def _get_typed_member(value, name, kind):
    return (
        value[name]
        if isinstance(value, dict) and type(value.get(name)) is kind
        else None
    )


@cache
def checked(t):
    return [
        validate_file(path, text)
        for path, text in t.contents.items()
        if path.endswith(".geo.json")
    ]


def _country_files(t):
    return [file for file in checked(t) if file["is_country_file"]]


def _statistics(rows):
    return {
        "n_regions": distinct(rows, "region_id"),
        "n_null_geometry": sum(geometry.parse(row["geometry"]) is None for row in rows),
    }


def _size_and_md5(content):
    return len(content.encode()), hashlib.md5(content.encode()).hexdigest()


def export_feature_collections(t):
    for endpoint, rows in export(t.source).items():
        for row in rows:
            geom = geometry.parse(row["geometry"])
            yield select_columns(row, *REGION_KEY, *NAME_COLUMNS, *YEAR_COLUMNS) | {
                "endpoint": endpoint,
                "geometry_type": geom and geom["type"],
                "n_positions": geom and len(geometry.get_positions(row["geometry"])),
            }


def collections_by_country(t):
    for endpoint, endpoint_rows in export(t.source).items():
        for (country,), rows in group_by(endpoint_rows, "country").items():
            ids = [row["region_id"] for row in rows]
            summary = {
                "endpoint_geojson": endpoint,
                "country": country,
                "n_features": len(rows),
            }
            yield summary | _statistics(rows) | {
                "first_id": min(ids),
                "last_id": max(ids),
            }


def estimate_endpoint_sizes(t):
    for endpoint, rows in export(t.source).items():
        features_without_geometry = [feature(row) | {"geometry": None} for row in rows]
        text = json.dumps(
            {"type": "FeatureCollection", "features": features_without_geometry},
            ensure_ascii=False,
        )
        shapes = filter(None, (geometry.normal(row["geometry"]) for row in rows))
        size = len(text.encode()) + sum(
            len(s) + s.count(",") + s.count(":") - 4 for s in shapes
        )
        size_stats = {"estimated_bytes": size, "oversize": size >= 6_500_000}
        yield {"endpoint": endpoint, "n_features": len(rows)} | size_stats


def extract_all_regions(t):
    catalog_entry = {
        "path": "metadata.json",
        "kind": "catalog",
        "n_records": len(slices.catalog(t.source)),
    }
    yield catalog_entry | dict.fromkeys(("n_regions", "n_null_geometry", "n_positions"))
    for path, rows in extract(t.source).items():
        yield _statistics(rows) | {
            "path": path,
            "kind": "combined" if path.startswith("all/") else "endpoint",
            "n_records": len(rows),
            "n_positions": sum(
                len(geometry.get_positions(row["geometry"])) for row in rows
            ),
        }


def _matches_level(slug, path):
    year_range_match = re.search(
        rf"/{re.escape(slug)}(--?[0-9]+){{2}}\.geo\.json\Z", path
    )
    return year_range_match or parse_level(path) == slug


def export_topojson(t):
    for path, rows in export(t.source).items():
        shapes = {row["version_id"]: geometry.normal(row["geometry"]) for row in rows}
        topology = Borders({id_: text for id_, text in shapes.items() if text})
        n_refs = Counter(id_ for id_, *_ in topology.arcs)
        for row in rows:
            text = shapes[row["version_id"]]
            yield select_columns(row, "region_id", "name") | {
                "path": path.removesuffix(".geo.json") + ".topo.json",
                "geometry_type": text and geometry.parse(text)["type"],
                "n_arc_refs": text and n_refs[row["version_id"]],
                "area": text and geometry.area(text),
                "length": text and geometry.length(text),
                "n_file_arcs": len(topology.users),
            }


def extract_selected_countries(t):
    country_codes = ("XA", "XC", "HB", "ZZ")
    catalog = slices.catalog(t.source)
    exported = export(t.source, country_codes)
    written_counts = {"metadata.json": len(catalog)} | {
        path: len(rows) for path, rows in exported.items()
    }
    for slug in {
        row["node_type_slug"] for row in catalog if row["country_code"] in country_codes
    }:
        existing_files = [
            f
            for f in _country_files(t)
            if _matches_level(slug, f["path"]) and f["path"] not in exported
        ]
        new_files = [
            rows for path, rows in exported.items() if _matches_level(slug, path)
        ]
        if (existing_files or new_files) and all(
            file["status"] == "ok" for file in existing_files
        ):
            written_counts[f"all/{slug}.geo.json"] = sum(
                map(len, new_files + [f["features"] for f in existing_files])
            )
    for path in t.contents | written_counts:
        action = (
            "kept"
            if path not in written_counts
            else "replaced" if path in t.contents else "created"
        )
        yield {"path": path, "action": action, "n_records": written_counts.get(path)}


def incremental_export(t):
    def get_comparison_key(row):
        return *values(row, REGION_KEY + NAME_COLUMNS + YEAR_COLUMNS), geometry.normal(
            row["geometry"]
        )

    old, new = (
        {
            path: Counter(map(get_comparison_key, rows))
            for path, rows in export(snapshot).items()
        }
        for snapshot in (t.source, slices.apply_changes(t))
    )
    for path in old | new:
        matched_action = "unchanged" if old.get(path) == new.get(path) else "rewritten"
        yield {
            "endpoint": path,
            "action": (
                "created"
                if path not in old
                else "stale" if path not in new else matched_action
            ),
            "n_before": old[path].total() if path in old else None,
            "n_after": new[path].total() if path in new else None,
        }


def refresh_country_partitions(t):
    partition_cols = ("country_code", "node_type_slug", *YEAR_COLUMNS)
    initial_rows = [row | {"written_in": 1} for row in slices.build_base_rows(t.source)]
    updated_rows = [
        row | {"written_in": 2}
        for row in slices.build_base_rows(slices.apply_changes(t))
    ]
    overwrite_rows = [
        row for row in updated_rows if row["country_code"] in ("XA", "XC", "HB")
    ]
    for rows in (
        group_by(initial_rows, *partition_cols)
        | group_by(overwrite_rows, *partition_cols)
    ).values():
        counts = {"n_rows": len(rows), "n_regions": distinct(rows, "region_id")}
        yield select_columns(rows[0], *partition_cols, "written_in") | counts


def folder_manifest(t):
    for path, content in t.contents.items():
        (size, md5), is_geojson = _size_and_md5(content), path.endswith(".geo.json")
        flags = {"is_geojson": is_geojson, "oversize": is_geojson and size >= 6_500_000}
        yield {"path": path, "size_bytes": size, "md5": md5} | flags


def check_feature_files(t):
    for file in checked(t):
        count = None if file["features"] is None else len(file["features"])
        yield select_columns(file, "path", "level", "is_country_file", "status") | {
            "n_features": count
        }


def read_feature_files(t):
    for file in checked(t):
        for feature_no, item in enumerate(
            file["features"] if file["status"] == "ok" else []
        ):
            properties = item.get("properties")
            yield (
                {
                    "path": file["path"],
                    "feature_no": feature_no,
                    "feature_id": _get_typed_member(item, "id", str),
                }
                | {
                    name: _get_typed_member(properties, name, str)
                    for name in REGION_KEY + NAME_COLUMNS
                }
                | {
                    name: _int32_or_none(_get_typed_member(properties, name, int))
                    for name in YEAR_COLUMNS
                }
                | {"geometry": geometry.normal(json.dumps(item.get("geometry")))}
            )


def _int32_or_none(number):
    return number if number is not None and -(2**31) <= number < 2**31 else None


def catalog_file_audit(t):
    catalog_counts = Counter()
    for row in slices.catalog(t.source):
        catalog_counts[row["endpoint_geojson"]] += row["regions_count"]
    file_counts = {
        file["path"]: (
            sum(item.get("geometry") is not None for item in file["features"])
            if file["status"] == "ok"
            else None
        )
        for file in _country_files(t)
    }
    for path in catalog_counts.keys() | file_counts.keys():
        verdicts = {
            "missing": path not in file_counts,
            "stale": path not in catalog_counts,
            "unusable": file_counts.get(path) is None,
            "count_differs": file_counts.get(path) != catalog_counts[path],
        }
        verdict = next(
            (name for name, applies in verdicts.items() if applies), "matches"
        )
        counts = {
            "catalog_count": catalog_counts.get(path),
            "file_count": file_counts.get(path),
        }
        yield {"path": path, "verdict": verdict} | counts


def exported_feature_drift(t):
    source_by_region = group_by(slices.clean_source_rows(t.source), *REGION_KEY)
    latest_by_region = group_by(slices.get_latest_slice_versions(t.source), *REGION_KEY)
    for item in read_feature_files(t):
        region_key, year = values(item, REGION_KEY), item["year_end"]
        versions = latest_by_region.get(region_key, []) if year is not None else []
        row = next(
            (r for r in versions if r["slice_start"] <= year <= r["slice_end"]), {}
        )
        verdicts = {
            "unidentified": None in (*region_key, year),
            "unknown": region_key not in source_by_region,
            "inactive": not row,
            "reshaped": geometry.normal(row.get("geometry")) != item["geometry"],
            "renamed": row.get("name") != item["name"],
        }
        verdict = next(
            (name for name, applies in verdicts.items() if applies), "current"
        )
        yield select_columns(item, "path", "feature_no") | {
            "verdict": verdict,
            "version_id": row.get("version_id"),
        }


def rebuild_versions_from_files(t):
    group_cols = (*REGION_KEY, "name", "geometry")
    valid_rows = [
        r
        for r in drop_nulls(read_feature_files(t), *REGION_KEY, *YEAR_COLUMNS)
        if r[YEAR_COLUMNS[0]] <= r[YEAR_COLUMNS[1]]
    ]
    for rows in group_by(valid_rows, *group_cols).values():
        for session in sessionize(rows, *YEAR_COLUMNS):
            yield select_columns(session[0], *group_cols, "year_start") | {
                "year_end": max(row["year_end"] for row in session),
                "n_features": len(session),
                "n_files": distinct(session, "path"),
            }


def combine_levels(t):
    for (level,), files in group_by(_country_files(t), "level").items():
        n_bad = sum(file["status"] != "ok" for file in files)
        features = [item for file in files for item in file["features"] or []]
        properties = [
            _get_typed_member(item, "properties", dict) or {} for item in features
        ]
        counts = {
            "n_features": len(features),
            "n_null_geometry": sum(item.get("geometry") is None for item in features),
            "n_regions": len(
                {_get_typed_member(props, "region_id", str) for props in properties}
                - {None}
            ),
            "n_properties": len(set().union(*properties)),
        }
        result = {"level": level, "status": "failed" if n_bad else "written"}
        file_counts = {"n_files": len(files), "n_bad_files": n_bad}
        yield result | file_counts | (dict.fromkeys(counts) if n_bad else counts)


def stream_combine_levels(t):
    levels = {file["path"]: file["level"] for file in _country_files(t)}
    rows = [
        r | {"level": levels[r["path"]]}
        for r in read_feature_files(t)
        if r["path"] in levels
    ]
    for group in group_by(rows, "level", "country").values():
        yield select_columns(group[0], "level", "country") | {
            "n_files": distinct(group, "path"),
            "n_features": len(group),
            "n_null_geometry": sum(row["geometry"] is None for row in group),
        }


def get_objects_by_key(t, environment):
    return {
        row["object_key"]: row for row in t.objects if row["environment"] == environment
    }


def environment_drift(t):
    environments = ("production", "review", "staging")
    objects = {env: get_objects_by_key(t, env) for env in environments}
    for key in {
        key
        for keys in objects.values()
        for key in keys
        if key.startswith(OBJECT_KEY_PREFIX)
    }:
        copies = [objects[env][key] for env in environments if key in objects[env]]
        etags_differ = distinct(copies, "etag") > 1
        if etags_differ or len(copies) < 3:
            yield {
                f"{env}_etag": objects[env].get(key, {}).get("etag")
                for env in environments
            } | {
                "object_key": key,
                "drift": "differs" if etags_differ else "incomplete",
                "newest_in": max(copies, key=lambda row: row["last_modified"])[
                    "environment"
                ],
            }


def publish_diff(t):
    local = {
        path: _size_and_md5(text)
        for path, text in t.contents.items()
        if path != ".DS_Store"
    }
    remote = {
        key.removeprefix(OBJECT_KEY_PREFIX): (row["size_bytes"], row["etag"])
        for key, row in get_objects_by_key(t, "staging").items()
        if key.startswith(OBJECT_KEY_PREFIX)
    }
    for path in local | remote:
        (local_size, md5), (remote_size, etag) = local.get(
            path, (None, "")
        ), remote.get(path, (None, ""))
        changes = {
            "new": path not in remote,
            "removed": path not in local,
            "changed": local_size != remote_size,
            "unverified": "-" in etag,
            "unchanged": etag == md5,
        }
        change = next((name for name, applies in changes.items() if applies), "changed")
        yield {
            "path": path,
            "change": change,
            "local_bytes": local_size,
            "remote_bytes": remote_size,
        }


def publish_files(t, environment="production"):
    remote = get_objects_by_key(t, environment)
    local = {
        OBJECT_KEY_PREFIX + file["path"]: file
        for file in t.files
        if file["path"] != ".DS_Store"
    }
    for key in remote.keys() - local.keys():
        yield select_columns(remote[key], "object_key", "size_bytes", "etag") | {
            "action": "untouched"
        }
    for key, file in local.items():
        size, etag = _size_and_md5(file["content"])
        if key not in remote:
            action = "new"
        elif size != remote[key]["size_bytes"]:
            action = "resized"
        elif file["modified_at"] > remote[key]["last_modified"]:
            action = "newer"
        else:
            action, etag = "skipped", remote[key]["etag"]
        yield {"object_key": key, "action": action, "size_bytes": size, "etag": etag}


def invalidate_published_paths(t):
    actions = {row["object_key"]: row["action"] for row in publish_files(t)}
    unchanged_keys = [
        key for key, action in actions.items() if action in ("skipped", "untouched")
    ]
    unchanged_prefixes = {
        key[:length] for key in unchanged_keys for length in range(len(key) + 1)
    }
    keys_by_prefix = defaultdict(list)
    for key in actions.keys() - unchanged_keys:
        prefixes = (
            key[:length] for length in range(len(OBJECT_KEY_PREFIX), len(key) + 1)
        )
        keys_by_prefix[
            next((p for p in prefixes if p not in unchanged_prefixes), key)
        ].append(key)
    for prefix, keys in keys_by_prefix.items():
        path = f"/{prefix}*" if len(keys) > 1 else f"/{keys[0]}"
        yield {"path": path, "is_wildcard": len(keys) > 1, "n_keys": len(keys)}


def stream_publish_files(t):
    for row in publish_files(t, "review"):
        is_uploaded = row["action"] not in ("skipped", "untouched")
        if is_uploaded and row["object_key"].endswith(".geo.json"):
            yield row
