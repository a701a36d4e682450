"""String properties are detected without inferring a schema for each value."""

from chronatlas.operators.features import with_properties
from tests.helpers import get_plan


def test_extracts_only_json_strings_without_schema_inference(spark):
    values = ['"é\\n"', '""', '"1"', "1", "1.5", "1e3", "true", "null", "{}", '["a"]']
    df = spark.createDataFrame(
        [(f'{{"name": {v}}}',) for v in values], "properties string"
    )
    result_df = with_properties(df, ["name"])
    assert "SchemaOfVariant" not in get_plan(
        result_df
    ) and "schema_of_variant" not in get_plan(result_df)
    assert [row.name for row in result_df.collect()] == ["é\n", "", "1", *[None] * 7]
