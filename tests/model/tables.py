"""Input tables loaded as lists of dictionaries, with helpers to select, filter and group rows."""

from collections import defaultdict

from tests.helpers import load_table_rows

LAYER_KEY = ("country", "node_type_slug")
REGION_KEY = (*LAYER_KEY, "region_id")


class Tables:
    def __init__(self, data_dir):
        self.data_dir = str(data_dir)
        self.source = load_table_rows(data_dir, "region_versions")
        self.changes = load_table_rows(data_dir, "region_changes")
        self.requests = load_table_rows(data_dir, "export_requests")
        self.files = load_table_rows(data_dir, "export_files")
        self.objects = load_table_rows(data_dir, "bucket_objects")
        self.contents = {file["path"]: file["content"] for file in self.files}


def values(row, columns):
    return tuple(row[column] for column in columns)


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def drop_columns(row, *columns):
    return {column: value for column, value in row.items() if column not in columns}


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[values(row, columns)].append(row)
    return dict(groups)


def distinct(rows, *columns):
    return len(group_by(rows, *columns))


def drop_nulls(rows, *columns):
    return [row for row in rows if None not in values(row, columns)]


def sessionize(rows, start_column, end_column, gap=1):
    """Group rows into sessions in which each row starts at most ``gap`` after an earlier one ends."""
    sessions, session_end = [], None
    for row in sorted(rows, key=lambda row: row[start_column]):
        if session_end is None or row[start_column] > session_end + gap:
            sessions.append([])
            session_end = row[end_column]
        sessions[-1].append(row)
        session_end = max(session_end, row[end_column])
    return sessions
