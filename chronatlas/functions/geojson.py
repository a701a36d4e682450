"""Validation, parsing and serialization of GeoJSON geometries.

A geometry has three representations:

* *compact* text: valid and minified, with the type first and no extra members;
* *normalized* text: compact, with every number in plain notation with at most nine decimals;
* *paths*: an array with one struct per point, line and ring, holding ``part_no``, ``ring_no``,
  ``member_no`` and ``type`` (of the collection member) and ``positions``, an array of ``(x, y)``.
"""

from collections.abc import Callable

from chronatlas.functions import json_text, numbers, planar
from chronatlas.functions.binding import let

DECIMALS = 9
SIMPLE_TYPES = (
    "Point",
    "MultiPoint",
    "LineString",
    "MultiLineString",
    "Polygon",
    "MultiPolygon",
)
COLLECTION = "GeometryCollection"
PATH_KEY_FIELDS = ("part_no", "ring_no", "member_no", "type")

_COLLECTION_PREFIX = '{"type":"GeometryCollection","geometries":['


def _list_pattern(item: str, min_items: int = 1) -> str:
    # Possessive quantifiers keep Java's regex engine from recursing once per item.
    return rf"\[(?:{item}(?:,(?!\])|(?=\]))){{{min_items},}}+\]"


def _position_pattern(number: str) -> str:
    return rf"\[{number},{number}(?:,{number})?+\]"


def _simple_geometry_pattern(
    position: str, line: str, ring: Callable[[int], str]
) -> str:
    patterns = (
        position,
        _list_pattern(position),
        line,
        _list_pattern(line),
        _list_pattern(ring(1)),
        _list_pattern(_list_pattern(ring(2))),
    )
    alternatives = "|".join(
        f'{name}","coordinates":{p}' for name, p in zip(SIMPLE_TYPES, patterns)
    )
    return rf'^\{{"type":"(?:{alternatives})\}}\z'


_PLAIN_POSITION_PATTERN = _position_pattern(r"-?+(?:0|[1-9]\d{0,19}+)(?:\.\d{1,40}+)?+")
_PARSED_POSITION_PATTERN = _position_pattern(r"[-\d.E]++")

_VALID_PLAIN_GEOMETRY_PATTERN = _simple_geometry_pattern(
    _PLAIN_POSITION_PATTERN,
    _list_pattern(_PLAIN_POSITION_PATTERN, 2),
    lambda group: rf"\[({_PLAIN_POSITION_PATTERN})(?:,{_PLAIN_POSITION_PATTERN}(?=,)){{2,}}+,\{group}\]",
)
_VALID_NESTING_PATTERN = _simple_geometry_pattern(
    _PARSED_POSITION_PATTERN,
    _list_pattern(_PARSED_POSITION_PATTERN),
    lambda _: _list_pattern(_PARSED_POSITION_PATTERN),
)
_VALID_PATH_LENGTH_PATTERN = _simple_geometry_pattern(
    _PARSED_POSITION_PATTERN,
    _list_pattern(_PARSED_POSITION_PATTERN, 2),
    lambda _: _list_pattern(_PARSED_POSITION_PATTERN, 4),
)


def validate_geometry(text: str, is_plain: str = "false") -> str:
    """Validate a geometry and return a struct of its ``status`` and, if 'valid', ``compact`` text.

    Most stored geometries are already compact, or are after minification, so a single regex
    validates them without parsing any numbers. Only the rest fall back to JSON parsing. Rows where
    ``is_plain`` is true skip the regex, since ``plain_geometry`` has already validated them.
    """
    fallback = let(
        "tidy",
        _compact_text("tight"),
        f"""IF(tidy RLIKE r'{_VALID_PLAIN_GEOMETRY_PATTERN}', {_validation_result("'valid'", "tidy")},
               {_inspect_by_parsing(text)})""",
    )
    return let(
        "tight",
        f"""IF(contains({text}, ' '), replace(replace({text}, ', ', ','), '": ', '":'), {text})""",
        f"""
        CASE WHEN tight IS NULL THEN {_validation_result("'missing'")}
             WHEN {is_plain} OR tight RLIKE r'{_VALID_PLAIN_GEOMETRY_PATTERN}' THEN {_validation_result("'valid'", "tight")}
             ELSE {fallback} END""",
    )


def _compact_text(text: str) -> str:
    """Strip whitespace around punctuation and move the type before the coordinates."""
    whitespace = r"[ \t\r\n]++"
    token_char = r'[\w."+-]'
    minified = f"regexp_replace({text}, r'(?<!{token_char}){whitespace}|{whitespace}(?!{token_char})', '')"
    type_last_pattern = r'^\{("coordinates":[^"]*\]),("type":"\w++")\}\z'
    return f"regexp_replace({minified}, r'{type_last_pattern}', '{{$2,$1}}')"


def _validation_result(status: str, compact: str = "string(NULL)") -> str:
    return f"named_struct('status', {status}, 'compact', {compact})"


def _inspect_by_parsing(text: str) -> str:
    simple_type_literals = ", ".join(f"""'"{name}"'""" for name in SIMPLE_TYPES)
    is_collection_type = f"""to_json(doc.type) = '"{COLLECTION}"'"""
    member_schema = "struct<type: variant, coordinates: variant>"
    members = f"""
        transform(
            IF({is_collection_type},
               try_cast(doc.geometries AS array<{member_schema}>),
               array(named_struct('type', doc.type, 'coordinates', doc.coordinates))),
            member -> concat('{{"type":', to_json(member.type),
                             ',"coordinates":', to_json(member.coordinates), '}}'))"""
    compact = f"""
        IF({is_collection_type}, concat('{_COLLECTION_PREFIX}', array_join(texts, ','), ']}}'), texts[0])"""
    result = let(
        "statuses",
        f"array_distinct(transform(texts, member -> {_validate_simple_geometry('member')}))",
        f"""
        CASE WHEN statuses = array('valid') THEN {_validation_result("'valid'", compact)}
             WHEN {is_collection_type} THEN {_validation_result("'bad_shape'")}
             ELSE {_validation_result("statuses[0]")} END""",
    )
    return let(
        "doc",
        json_text.parse_object(text, ("type", "coordinates", "geometries")),
        f"""
        CASE WHEN doc IS NULL THEN {_validation_result("'not_json'")}
             WHEN {is_collection_type} OR to_json(doc.type) IN ({simple_type_literals})
             THEN {let("texts", members, result)}
             ELSE {_validation_result("'bad_type'")} END""",
    )


def _validate_simple_geometry(text: str) -> str:
    rings = f"""
        transform(regexp_extract_all({text}, r'{_list_pattern(_PARSED_POSITION_PATTERN)}', 0),
                  ring -> from_json(ring, 'array<array<double>>'))"""
    is_open = "ring -> slice(ring[0], 1, 2) != slice(element_at(ring, -1), 1, 2)"
    return f"""
        CASE WHEN {text} IS NULL OR {text} NOT RLIKE r'{_VALID_NESTING_PATTERN}' THEN 'bad_shape'
             WHEN {text} NOT RLIKE r'{_VALID_PATH_LENGTH_PATTERN}' THEN 'short_path'
             WHEN {is_ring(geometry_type(text))} AND exists({rings}, {is_open}) THEN 'open_ring'
             ELSE 'valid' END"""


def geometry_type(compact: str) -> str:
    """Extract the GeoJSON type from the start of compact text."""
    return f"""substring_index(substring_index({compact}, '"', 4), '"', -1)"""


def is_collection(compact: str) -> str:
    """Check whether compact text is a GeometryCollection."""
    return f"startswith({compact}, '{_COLLECTION_PREFIX}')"


def has_rings(compact: str) -> str:
    """Check whether compact text contains any polygon."""
    return f"contains({compact}, 'Polygon')"


def is_point(type_name: str) -> str:
    """Check whether the paths of this simple type are points."""
    return f"endswith({type_name}, 'Point')"


def is_ring(type_name: str) -> str:
    """Check whether the paths of this simple type are rings."""
    return f"endswith({type_name}, 'Polygon')"


def count_positions(compact: str) -> str:
    """Count the positions in compact text as the number of separators between them plus one."""
    without_separators = f"replace(replace({compact}, '],', ']'), '}},', '}}')"
    return f"(1L + octet_length({compact}) - octet_length({without_separators}))"


def normalize(compact: str) -> str:
    """Normalize compact text. Numbers are parsed only if one of them may need rounding."""
    tokens = f"split(replace(replace({compact}, '[', '[,'), ']', ',]'), ',')"
    formatted_tokens = f"""
        transform({tokens}, token -> IF(token BETWEEN '-' AND ':',
                                        {numbers.format_decimal("double(token)", DECIMALS)}, token))"""
    trimmed = (
        rf"regexp_replace({compact}, r'[.0]0*+(?=[,\]])(?<=\.\d{{1,{DECIMALS}}})', '')"
    )
    # A number with at most 15 digits is already in its shortest form, apart from trailing zeros.
    short_number_pattern = rf"\d{{1,{15 - DECIMALS}}}+(?:\.\d{{1,{DECIMALS}}}+)?+"
    return rf"""
        IF({compact} RLIKE r'^\D*+(?:{short_number_pattern}[,\]]\D*+)*+\z',
           IF(contains({compact}, '0,') OR contains({compact}, '0]'),
              replace(replace({trimmed}, '-0,', '0,'), '-0]', '0]'), {compact}),
           replace(replace(array_join({formatted_tokens}, ','), '[,', '['), ',]', ']'))"""


def read_paths(compact: str) -> str:
    """Parse compact text into paths, dropping z coordinates and normalizing negative zeros."""
    members = rf"""
        IF({is_collection(compact)},
           split(substring({compact}, {len(_COLLECTION_PREFIX) + 1}), r',(?=\{{)'),
           array({compact}))"""
    # Nest every type to MultiPolygon depth, so a single schema can parse them all.
    coordinates = "btrim(substring_index(member, ':', -1), '[]}')"
    nested_coordinates = f"""
        concat('[[[[',
               CASE {geometry_type("member")}
                   WHEN 'MultiPoint' THEN replace({coordinates}, '],[', ']]],[[[')
                   WHEN 'MultiLineString' THEN replace({coordinates}, ']],[[', ']]],[[[')
                   ELSE {coordinates} END,
               ']]]]')"""
    parts = f"""
        flatten(transform({members}, (member, member_no) -> transform(
            from_json({nested_coordinates}, 'array<array<array<array<double>>>>'),
            rings -> named_struct(
                'member_no', member_no, 'type', {geometry_type("member")}, 'rings', rings))))"""
    position = planar.position("p[0] + 0D", "p[1] + 0D")
    return f"""
        flatten(transform({parts}, (part, part_no) -> transform(part.rings, (ring, ring_no) ->
            named_struct(
                'part_no', part_no, 'ring_no', ring_no,
                'member_no', part.member_no, 'type', part.type,
                'positions', transform(ring, p -> {position})))))"""


def map_positions(paths: str, positions: str) -> str:
    """Replace each path's positions with ``positions``, an expression over ``path``."""
    key_fields = ", ".join(f"'{field}', path.{field}" for field in PATH_KEY_FIELDS)
    return f"transform({paths}, path -> named_struct({key_fields}, 'positions', {positions}))"


def normalize_paths(paths: str) -> str:
    """Round the coordinates in ``paths`` to match their normalized text."""
    scale = f"1e{DECIMALS}"
    is_rounded = (
        f"value -> abs(value) < 1e5 AND rint(value * {scale}) / {scale} = value"
    )
    is_normalized = f"forall(path.positions.x, {is_rounded}) AND forall(path.positions.y, {is_rounded})"
    rounded = planar.round_positions("path.positions", DECIMALS)
    return map_positions(paths, f"IF({is_normalized}, path.positions, {rounded})")


def drop_orphan_holes(paths: str) -> str:
    """Drop the holes of polygons whose exterior ring is missing from ``paths``."""
    orphaned_parts = f"""
        filter({paths}, (path, i) ->
            path.ring_no > 0 AND NOT path.part_no <=> get({paths}, i - 1).part_no).part_no"""
    return let(
        "orphaned",
        orphaned_parts,
        f"filter({paths}, path -> NOT array_contains(orphaned, path.part_no))",
    )


def write_position(position: str) -> str:
    """Serialize an ``(x, y)`` position as normalized text."""
    x, y = (numbers.format_decimal(f"{position}.{axis}", DECIMALS) for axis in "xy")
    return f"concat('[', {x}, ',', {y}, ']')"


def write_paths(paths: str, in_collection: str) -> str:
    """Serialize sorted paths as normalized text, or return null if there are none."""
    depth = """
        CASE WHEN path.type = 'MultiPolygon' THEN 2
             WHEN path.type IN ('Point', 'LineString') THEN 0 ELSE 1 END"""
    prefix = f"""
        CASE WHEN NOT path.member_no <=> get({paths}, i - 1).member_no
             THEN concat(IF(i > 0, ',', ''), '{{"type":"', path.type, '","coordinates":',
                         repeat('[', {depth}))
             WHEN path.type = 'MultiPolygon' AND path.ring_no = 0 THEN '],['
             ELSE ',' END"""
    suffix = f"""
        IF(path.member_no <=> get({paths}, i + 1).member_no, '',
           concat(repeat(']', {depth}), '}}'))"""
    members = f"""
        array_join(transform({paths}, (path, i) -> concat(
            {prefix},
            IF({is_point("path.type")}, '', '['),
            array_join(transform(path.positions, p -> {write_position("p")}), ','),
            IF({is_point("path.type")}, '', ']'),
            {suffix})), '')"""
    return f"""
        IF(size({paths}) > 0,
           concat(IF({in_collection}, '{_COLLECTION_PREFIX}', ''), {members},
                  IF({in_collection}, ']}}', '')),
           NULL)"""
