"""Indentation and JSON key order do not make geometry validation fall back to the parser."""

import json

from chronatlas.functions import geojson
from tests.helpers import shape, square


def test_only_potentially_malformed_geometries_are_parsed(spark, monkeypatch):
    polygon = {"type": "Polygon", "coordinates": [square(12, -3.5)]}
    noncanonical = [
        f" {json.dumps(polygon, indent=1)}\r\n",
        json.dumps(polygon, sort_keys=True),
    ]
    # Synthetic test data: whitespace that corrupts a number or a key.
    corruptions = [
        ("12", "1  2"),
        ("-3", "- 3"),
        (".5", ". 5"),
        ('"type', '" type'),
        (":", ":\f"),
    ]
    texts = [
        *noncanonical,
        *(noncanonical[0].replace(*corruption) for corruption in corruptions),
    ]
    stub_expr = "named_struct('status', 'parsed', 'compact', string(NULL))"
    monkeypatch.setattr(geojson, "_inspect_by_parsing", lambda _: stub_expr)
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    results = [
        tuple(row[0])
        for row in df.selectExpr(geojson.validate_geometry("text")).collect()
    ]
    assert results == [("valid", shape(*polygon.values()))] * 2 + [
        ("parsed", None)
    ] * len(corruptions)
