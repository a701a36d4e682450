"""Check that tasks parse incoming files in batches of at most a few megabytes."""

from chronatlas.sources import feature_files


def test_contents_are_parsed_from_small_batches(spark, monkeypatch):
    original_texts = feature_files._texts

    def iter_texts_with_size_check(folder, batches):
        for batch in batches:
            if batch.nbytes > 5 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_texts(folder, [batch])

    monkeypatch.setattr(feature_files, "_texts", iter_texts_with_size_check)
    content_expr = (
        """rpad('{"type":"FeatureCollection","features":[{}]}', 100000 + int(id))"""
    )
    files_df = (
        spark.newSession().range(0, 120, 1, 1).selectExpr("string(id)", content_expr)
    )
    status_df, features_df = feature_files.parse_contents(
        files_df.toDF("path", "content")
    )
    assert status_df.filter("status = 'ok'").count() == features_df.count() == 120
