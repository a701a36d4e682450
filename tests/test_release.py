"""End-to-end CLI tests for the publish and release workflows."""

import hashlib
import json
import math

import pytest

from chronatlas.cli import main
from tests.helpers import (
    closed_ring,
    read_folder_files,
    write_files,
    save,
    shape,
    read_parquet_rows,
    make_version,
)
from tests.model import files


def test_release_uploads_simplified_files_and_reports_oversize_files(
    spark, place, tmp_path
):
    angles = [math.pi * step / 500 for step in range(1000)]
    circle = shape(
        "Polygon", [closed_ring(*((math.cos(a), math.sin(a)) for a in angles))]
    )
    source = [
        make_version(1, geometry=circle),
        make_version(2, geometry=None),
        make_version(3, region_id="XB-3"),
    ]
    source += [make_version(n, node_type_slug="silo") for n in range(10, 30)]
    save(tmp_path, "region_versions", source)
    source, export_dir, log_dir, bucket = (
        str(tmp_path / name)
        for name in ("region_versions.parquet", "export", "log", "bucket")
    )
    options = ["--max-bytes", "3000", "--country-codes", "XA"]
    assert (
        main(["release", source, export_dir, log_dir, "review", bucket, *options]) == 0
    )

    published = read_folder_files(place / "bucket/data/regions")
    del published["metadata.json"]
    feature_counts = {
        path: len(json.loads(text)["features"]) for path, text in published.items()
    }
    assert feature_counts == {
        **dict.fromkeys(["xa/shire-1-9999.geo.json", "all/shire.geo.json"], 3),
        **dict.fromkeys(["xa/silo-1-9999.geo.json", "all/silo.geo.json"], 20),
    }
    oversize_paths = {path for path, text in published.items() if len(text) > 3000}
    assert len(circle) > 3000 and oversize_paths == {
        path for path in published if "silo" in path
    }
    assert {
        row["path"] for row in read_parquet_rows(place / "log/runs/1/oversize_files")
    } == oversize_paths
    [wildcard] = read_parquet_rows(place / "log/runs/1/paths_to_invalidate")
    assert (wildcard["path"], wildcard["n_keys"]) == ("/data/regions/*", 5)

    # This file is deliberately malformed.
    write_files(place / "export", {"xc/mill.geo.json": "{" * 9000})
    assert main(["simplify", export_dir, f"{log_dir}-2", "--max-bytes", "9000"]) == 1


def test_extract_publish_and_combine_commands(spark, place, tmp_path, capsys):
    save(
        tmp_path,
        "region_versions",
        [make_version(1), make_version(2, region_id="XB-1", country="BOREA")],
    )
    source, export_dir, log_dir, bucket = (
        str(tmp_path / name)
        for name in ("region_versions.parquet", "export", "log", "bucket")
    )
    assert main(["extract", source, export_dir, log_dir, "--country-codes", "XB"]) == 0
    assert main(["publish", export_dir, "staging", bucket]) == 0
    published = read_folder_files(place / "bucket/data/regions")
    assert published.keys() == {
        "metadata.json",
        "xb/shire-1-9999.geo.json",
        "all/shire.geo.json",
    }
    assert len(json.loads(published["metadata.json"])) == 2

    write_files(place / "export", {"xc/mill-1-9999.geo.json": ""})
    assert main(["combine", export_dir, log_dir]) == 1
    assert capsys.readouterr().out.splitlines() == [
        "3 files, 0 levels failed",
        "3 new",
        "1 failed, 1 written",
    ]
