"""Reference model for the time slice, catalog and region history jobs."""

import math
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from operator import itemgetter

from tests.model import geometry
from tests.model.tables import (
    LAYER_KEY,
    REGION_KEY,
    distinct,
    drop_nulls,
    group_by,
    select_columns,
    sessionize,
    values,
    drop_columns,
)

YEAR_COLUMNS = ("year_start", "year_end")
CATALOG_KEY = (
    "country",
    "country_code",
    "level",
    "node_type_slug",
    "node_type_name",
    *YEAR_COLUMNS,
)


def _normalize_year(value, default):
    if value is None:
        return default
    return (
        round(value)
        if math.isfinite(value) and -(2**31) <= round(value) < 2**31
        else None
    )


def clean_source_rows(source):
    rows = []
    for raw in drop_nulls(source, *LAYER_KEY):
        level = raw["level"]
        has_level = level is not None and -(2**63) <= level < 2**63
        rows.append(
            raw
            | {
                "country_code": raw["region_id"] and raw["region_id"][:2],
                "level": str(int(level)) if has_level else None,
                "year_start": _normalize_year(raw["year_start"], 1),
                "year_end": _normalize_year(raw["year_end"], 10000),
                "raw": raw,
            }
        )
    return drop_nulls(rows, *YEAR_COLUMNS)


def _iter_slices(rows):
    boundaries = sorted({row[column] for row in rows for column in YEAR_COLUMNS})
    for start, next_start in pairwise(boundaries):
        bounds = {"slice_start": start, "slice_end": next_start - 1}
        active = [
            r | bounds
            for r in rows
            if r["year_start"] <= start < next_start <= r["year_end"] + 1
        ]
        yield bounds, active


def contents(source):
    layers = group_by(clean_source_rows(source), *LAYER_KEY).values()
    return [
        row for layer in layers for _, active in _iter_slices(layer) for row in active
    ]


def build_base_rows(source):
    regions = group_by(clean_source_rows(source), *REGION_KEY)
    return [
        version | {"year_start": row["slice_start"], "year_end": row["slice_end"]}
        for row in drop_nulls(contents(source), "region_id")
        for version in regions[values(row, REGION_KEY)]
        if version["year_start"] <= row["slice_start"]
        and _normalize_year(version["raw"]["year_end"], 9999) >= row["slice_end"]
    ]


def catalog(source):
    rows = []
    for group in group_by(
        drop_nulls(build_base_rows(source), "geometry"), *CATALOG_KEY
    ).values():
        row = select_columns(group[0], *CATALOG_KEY)
        name = "/{node_type_slug}-{year_start}-{year_end}.geo.json".format(**row)
        endpoint = row["country_code"].lower() + name
        rows.append(row | {"regions_count": len(group), "endpoint_geojson": endpoint})
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in values(row, CATALOG_KEY)]
    )


def get_latest_slice_versions(source):
    groups = group_by(
        drop_nulls(contents(source), "region_id"), *REGION_KEY, "slice_start"
    ).values()
    return [
        max(group, key=itemgetter("year_start", "version_id"))
        | {"n_versions": len(group)}
        for group in groups
    ]


def get_year_snapshot(source):
    return [
        row
        for row in get_latest_slice_versions(source)
        if row["slice_start"] <= 2020 <= row["slice_end"]
    ]


def apply_changes(t):
    state = {row["version_id"]: row | {"last_change_id": None} for row in t.source}
    for change in sorted(
        t.changes, key=lambda row: (row["changed_at"], row["change_id"])
    ):
        state.pop(change["version_id"], None)
        if change["op"] != "delete":
            payload = drop_columns(change, "change_id", "changed_at", "op")
            state[change["version_id"]] = payload | {
                "last_change_id": change["change_id"]
            }
    return list(state.values())


def clean_versions(t):
    return [
        select_columns(
            r, "version_id", *REGION_KEY, "country_code", "level", *YEAR_COLUMNS
        )
        for r in clean_source_rows(t.source)
    ]


def slice_boundaries(t):
    for rows in group_by(clean_source_rows(t.source), *LAYER_KEY).values():
        starts, ends = (Counter(row[column] for row in rows) for column in YEAR_COLUMNS)
        for year in starts + ends:
            counts = {"boundary": year, "n_starts": starts[year], "n_ends": ends[year]}
            yield select_columns(rows[0], *LAYER_KEY) | counts


def time_slices(t):
    for rows in group_by(clean_source_rows(t.source), *LAYER_KEY).values():
        for bounds, active in _iter_slices(rows):
            yield select_columns(rows[0], *LAYER_KEY) | bounds | {
                "n_active": len(active)
            }


def slice_contents(t):
    return [
        select_columns(r, "version_id", "slice_start", "slice_end", *REGION_KEY)
        for r in contents(t.source)
    ]


def region_base(t):
    return [
        drop_columns(row, "raw", "country_code") for row in build_base_rows(t.source)
    ]


def one_version_per_slice(t):
    columns = (
        *REGION_KEY,
        "slice_start",
        "slice_end",
        "version_id",
        "name",
        "n_versions",
    )
    return [
        select_columns(row, *columns) for row in get_latest_slice_versions(t.source)
    ]


def cross_country_slices(t):
    for (slug,), rows in group_by(
        clean_source_rows(t.source), "node_type_slug"
    ).items():
        for bounds, active in _iter_slices(rows):
            if active := drop_nulls(active, "region_id"):
                yield bounds | {
                    "node_type_slug": slug,
                    "n_versions": len(active),
                    "n_regions": distinct(active, "country", "region_id"),
                    "n_countries": distinct(active, "country"),
                }


def _match_requests_to_slices(t, rows):
    layers = group_by(rows, *LAYER_KEY)
    slices_by_layer = {
        layer: group_by(rows, *YEAR_COLUMNS) for layer, rows in layers.items()
    }
    for request, *_ in group_by(t.requests, "request_id").values():
        start, end = values(request, YEAR_COLUMNS)
        candidates = (
            slices_by_layer.get(values(request, LAYER_KEY), {})
            if None not in (start, end)
            else {}
        )
        yield request, {
            s: rows for s, rows in candidates.items() if s[0] <= start and s[1] >= end
        }


def answer_export_requests(t):
    for request, slices in _match_requests_to_slices(t, build_base_rows(t.source)):
        rows = [row for rows in slices.values() for row in rows]
        yield {
            "request_id": request["request_id"],
            "n_slices": len(slices),
            "slice_start": min((start for start, _ in slices), default=None),
            "slice_end": max((end for _, end in slices), default=None),
            "n_features": len(rows),
            "n_with_geometry": sum(row["geometry"] is not None for row in rows),
        }


def region_catalog(t):
    for row_no, row in enumerate(catalog(t.source), 1):
        url = f"https://files.example/data/regions/{row['endpoint_geojson']}"
        yield {"row_no": row_no} | row | {"path_geojson": url}


def level_summary(t):
    for (slug,), rows in group_by(catalog(t.source), "node_type_slug").items():
        yield {
            "node_type_slug": slug,
            "n_countries": distinct(rows, "country"),
            "n_endpoints": distinct(rows, "endpoint_geojson"),
            "regions_count": sum(row["regions_count"] for row in rows),
            "first_year": min(row["year_start"] for row in rows),
            "last_year": max(row["year_end"] for row in rows),
            "type_names": sorted({row["node_type_name"] for row in rows} - {None}),
        }


def endpoint_collisions(t):
    for (endpoint,), rows in group_by(catalog(t.source), "endpoint_geojson").items():
        if len(rows) > 1:
            yield {
                "endpoint_geojson": endpoint,
                "n_rows": len(rows),
                "n_countries": distinct(rows, "country"),
                "countries": sorted({row["country"] for row in rows}),
                "regions_count": sum(row["regions_count"] for row in rows),
            }


def catalog_count_gaps(t):
    slices = group_by(build_base_rows(t.source), *LAYER_KEY, *YEAR_COLUMNS)
    for row in catalog(t.source):
        exported = slices[values(row, LAYER_KEY + YEAR_COLUMNS)]
        with_geometry = drop_nulls(exported, "geometry")
        if len(exported) != row["regions_count"]:
            yield drop_columns(row, "endpoint_geojson") | {
                "n_features": len(exported),
                "n_null_geometry": len(exported) - len(with_geometry),
                "n_other_rows": sum(
                    values(r, CATALOG_KEY) != values(row, CATALOG_KEY)
                    for r in with_geometry
                ),
            }


def catalog_change_impact(t):
    before, after = (
        {values(row, CATALOG_KEY): row["regions_count"] for row in catalog(state)}
        for state in (t.source, apply_changes(t))
    )
    for key in before | after:
        if before.get(key) != after.get(key):
            existing_key_change = "recounted" if key in after else "removed"
            change = existing_key_change if key in before else "added"
            counts = {"count_before": before.get(key), "count_after": after.get(key)}
            yield dict(zip(CATALOG_KEY, key)) | {"change": change} | counts


def slice_extents(t):
    in_range_geometries = {
        row["geometry"] for row in t.source if geometry.in_range(row["geometry"])
    }
    rows = [
        row
        for row in build_base_rows(t.source)
        if row["geometry"] in in_range_geometries
    ]
    for group in group_by(rows, *LAYER_KEY, *YEAR_COLUMNS).values():
        xs, ys = zip(
            *(p for row in group for p in geometry.get_positions(row["geometry"]))
        )
        bbox = {"min_x": min(xs), "min_y": min(ys), "max_x": max(xs), "max_y": max(ys)}
        counts = {"n_features": len(group), "n_positions": len(xs)}
        yield select_columns(group[0], *LAYER_KEY, *YEAR_COLUMNS) | bbox | counts


def unexported_versions(t):
    cleaned_ids = {row["version_id"] for row in clean_source_rows(t.source)}
    catalog_slices = group_by(catalog(t.source), *LAYER_KEY, *YEAR_COLUMNS)
    rows_by_version = group_by(build_base_rows(t.source), "version_id")
    for row in t.source:
        version_rows = rows_by_version.get((row["version_id"],), [])
        reasons = {
            "no_layer": None in values(row, LAYER_KEY),
            "bad_year": row["version_id"] not in cleaned_ids,
            "no_id": row["region_id"] is None,
            "no_slice": not version_rows,
            "no_catalog_row": all(
                values(r, LAYER_KEY + YEAR_COLUMNS) not in catalog_slices
                for r in version_rows
            ),
        }
        if reason := next((name for name, applies in reasons.items() if applies), None):
            yield select_columns(row, "version_id", *REGION_KEY) | {"reason": reason}


def overlapping_versions(t):
    active = drop_nulls(contents(t.source), "region_id")
    overlaps = [
        a | {"other": b["version_id"], "other_raw": b["raw"]}
        for rows in group_by(active, *REGION_KEY, "slice_start").values()
        for a, b in combinations(sorted(rows, key=lambda row: row["version_id"]), 2)
    ]
    for (a, b), rows in group_by(overlaps, "version_id", "other").items():
        payload_a, payload_b = (
            repr(drop_columns(rows[0][side], "version_id"))
            for side in ("raw", "other_raw")
        )
        yield select_columns(rows[0], *REGION_KEY) | {
            "version_a": a,
            "version_b": b,
            "n_slices": len(rows),
            "first_year": min(row["slice_start"] for row in rows),
            "last_year": max(row["slice_end"] for row in rows),
            "identical": payload_a == payload_b,
        }


def validity_gaps(t):
    for layer in group_by(contents(t.source), *LAYER_KEY).values():
        nonempty_slices = group_by(layer, "slice_start", "slice_end")
        for rows in group_by(drop_nulls(layer, "region_id"), "region_id").values():
            for prev_run, next_run in pairwise(
                sessionize(rows, "slice_start", "slice_end")
            ):
                start, end = (
                    prev_run[-1]["slice_end"] + 1,
                    next_run[0]["slice_start"] - 1,
                )
                layer_empty = not any(
                    start <= first and last <= end for first, last in nonempty_slices
                )
                gap = {"gap_start": start, "gap_end": end, "layer_empty": layer_empty}
                yield select_columns(rows[0], *REGION_KEY) | gap


def coalesce_versions(t):
    rows = [
        r | {"shape": geometry.normal(r["geometry"])}
        for r in drop_nulls(contents(t.source), "region_id")
    ]
    attribute_columns = (
        "name",
        "biome",
        "node_type_name",
        "parent_name",
        "parent_node_type_name",
    )
    for group in group_by(
        rows, *REGION_KEY, *attribute_columns, "level", "shape"
    ).values():
        for run in sessionize(group, "slice_start", "slice_end"):
            yield select_columns(run[0], *REGION_KEY, "name") | {
                "first_version_id": min(row["version_id"] for row in run),
                "first_year": run[0]["slice_start"],
                "last_year": run[-1]["slice_end"],
                "n_versions": distinct(run, "version_id"),
            }


def slice_turnover(t):
    snapshots = group_by(get_latest_slice_versions(t.source), *LAYER_KEY, "slice_start")
    for layer, slices in group_by(time_slices(t), *LAYER_KEY).items():
        for pair in pairwise(slices):
            old, new = (
                {
                    row["region_id"]: row
                    for row in snapshots.get((*layer, s["slice_start"]), [])
                }
                for s in pair
            )
            matched = [(old[id_], new[id_]) for id_ in old.keys() & new.keys()]
            yield select_columns(pair[1], *LAYER_KEY, "slice_start") | {
                "n_added": len(new.keys() - old.keys()),
                "n_removed": len(old.keys() - new.keys()),
                "n_kept": len(matched),
                "n_renamed": sum(a["name"] != b["name"] for a, b in matched),
                "n_reshaped": sum(
                    geometry.normal(a["geometry"]) != geometry.normal(b["geometry"])
                    for a, b in matched
                ),
            }


def merge_region_changes(t):
    existing_ids = {row["version_id"] for row in t.source}
    for row in apply_changes(t):
        change_type = "updated" if row["version_id"] in existing_ids else "inserted"
        origin = "kept" if row["last_change_id"] is None else change_type
        yield drop_columns(row, "last_change_id") | {"origin": origin}


def stream_merge_changes(t):
    return apply_changes(t)


def stream_region_catalog(t):
    return catalog(apply_changes(t))


def stream_export_triggers(t):
    deduplicated = [
        group[0]
        for group in group_by(drop_nulls(t.changes, *LAYER_KEY), "change_id").values()
    ]
    for changes in group_by(deduplicated, *LAYER_KEY).values():
        for session in sessionize(
            changes, "changed_at", "changed_at", timedelta(minutes=30)
        ):
            yield select_columns(session[0], *LAYER_KEY) | {
                "first_at": session[0]["changed_at"],
                "last_at": session[-1]["changed_at"],
                "n_changes": len(session),
                "n_deletes": sum(change["op"] == "delete" for change in session),
                "n_versions": distinct(session, "version_id"),
            }


def stream_request_demand(t):
    null_slice = (None, None)
    counts = Counter(
        (
            request["requested_at"].date(),
            *values(request, LAYER_KEY),
            *min(slices, default=null_slice),
        )
        for request, slices in _match_requests_to_slices(t, catalog(t.source))
    )
    columns = ("request_day", *LAYER_KEY, "slice_start", "slice_end", "n_requests")
    return [dict(zip(columns, (*key, count))) for key, count in counts.items()]
