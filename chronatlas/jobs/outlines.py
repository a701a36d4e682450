"""Export of dissolved outlines as GeoJSON line geometries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronatlas.functions import file_names, geojson, json_text, planar
from chronatlas.operators.neighbours import SEGMENT_COLUMNS
from chronatlas.sinks.documents import DocumentLayout, sort_for_write, write_documents
from chronatlas.sinks.tables import write_table
from chronatlas.storage import Folder

_MULTILINESTRING_LAYOUT = DocumentLayout(
    '{"type":"MultiLineString","coordinates":[', ",", "]}"
)


def write_outlines(
    dissolved_df: DataFrame, group_cols: Sequence[str], output: Folder
) -> DataFrame:
    """Stream each group's outline, regardless of size, into a single MultiLineString file.

    Files are written to ``outline_files`` under ``output``. Also writes and returns the
    ``outlines`` table under ``output``, which maps each group to its ``path``.
    """
    path_expr = f"concat(lower(hex({json_text.digest(*group_cols)})), '{file_names.GEOJSON_SUFFIX}') AS path"
    a, b = (
        geojson.write_position(planar.position(f"{end}x", f"{end}y")) for end in "ab"
    )
    segments_df = dissolved_df.filter("on_outline")
    sorted_df = sort_for_write(
        segments_df.selectExpr(path_expr, *SEGMENT_COLUMNS), SEGMENT_COLUMNS
    )
    records_df = sorted_df.selectExpr(
        "path", f"concat('[', {a}, ',', {b}, ']') AS text"
    )
    write_documents(records_df, output / "outline_files", _MULTILINESTRING_LAYOUT)
    group_paths_df = (
        segments_df.select(*group_cols).distinct().selectExpr("*", path_expr)
    )
    return write_table(group_paths_df, output / "outlines")
