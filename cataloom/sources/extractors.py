"""Extractors: functions that parse a model from an open file.

An extractor returns an `Extract`. Any exception it raises fails only that file.
"""

from __future__ import annotations

import json
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import BinaryIO, NamedTuple

from cataloom.tables import FRAME_TABLES, LIVE_CONNECTION_KIND, METADATA, NO_MODEL_KIND

Cells = Sequence[tuple[str, str | None]]


class Extract(NamedTuple):
    """Extraction result for one file. A frame is an iterable of records, each a list of (name, text) cells."""

    frames: Mapping[str, Iterable[Cells]] | None = None
    table_names: Sequence[str | None] | None = None
    metadata: Cells | None = None
    error_kind: str | None = None
    error_text: str | None = None
    connection_type: str | None = None
    database_name: str | None = None


Extractor = Callable[[BinaryIO], Extract]


def live_connection(connection_type: object, database_name: object) -> Extract:
    """Build the result for a report that connects to a remote model."""
    return Extract(
        error_kind=LIVE_CONNECTION_KIND,
        connection_type=_to_text(connection_type),
        database_name=_to_text(database_name),
    )


def no_model(message: str) -> Extract:
    """Build the result for a valid file that contains no model."""
    return Extract(error_kind=NO_MODEL_KIND, error_text=message)


def read_package(file: BinaryIO) -> Extract:
    """Extract a model package: a ZIP archive with a `Model.json`, a `Connection.json` or neither."""
    with zipfile.ZipFile(file) as archive:
        members = archive.namelist()
        if "Model.json" in members:
            return _read_model(archive.read("Model.json").decode())
        if "Connection.json" in members:
            return _read_connection(archive)
    return no_model("the package holds neither a model nor a connection")


def _read_model(text: str) -> Extract:
    # Parse JSON objects as tuples of pairs to preserve cell order and duplicate keys.
    document = dict(
        _require_type(json.loads(text, object_pairs_hook=tuple), tuple, "the document")
    )
    frames = dict(_require_type(document.get("frames"), tuple, "frames"))
    for name, records in frames.items():
        for record in _require_type(records, list, f"frame {name}"):
            _require_type(record, tuple, f"a record of frame {name}")
    return Extract(
        frames, _require_type(document.get("table_names"), list, "table_names")
    )


def _require_type(value: object, kind: type, label: str):
    if not isinstance(value, kind):
        raise ValueError(
            f"Model.json: {label} is not {'an object' if kind is tuple else 'an array'}"
        )
    return value


def _read_connection(archive: zipfile.ZipFile) -> Extract:
    # The presence of Connection.json indicates a live connection, even if it can't be parsed.
    try:
        connection_info = json.loads(archive.read("Connection.json"))
        return live_connection(
            connection_info.get("connection_type"), connection_info.get("database_name")
        )
    except Exception:
        return live_connection(None, None)


def from_parsed_model(model: object) -> Extract:
    """Convert a parser library's model object to an `Extract`, for use in custom extractors.

    The object lists its table names in `tables` and has a pandas DataFrame attribute for each frame;
    its metadata may be a dict instead. Attributes that are missing or of another type are ignored.
    """
    attrs = {table.frame: getattr(model, table.frame, None) for table in FRAME_TABLES}
    table_names = getattr(model, "tables", None)
    metadata = attrs[METADATA.frame]
    return Extract(
        frames={
            name: _frame_to_records(frame)
            for name, frame in attrs.items()
            if hasattr(frame, "itertuples")
        },
        table_names=(
            None if table_names is None else [_to_text(name) for name in table_names]
        ),
        metadata=(
            [(_to_text(k), _to_text(v)) for k, v in metadata.items()]
            if isinstance(metadata, dict)
            else None
        ),
    )


def _frame_to_records(frame) -> list[Cells]:
    column_names = [str(name) for name in frame.columns]
    rows = (
        frame.astype(object)
        .where(frame.notna(), None)
        .itertuples(index=False, name=None)
    )
    return [list(zip(column_names, map(_to_text, row))) for row in rows]


def _to_text(value: object) -> str | None:
    return None if value is None else str(value)
