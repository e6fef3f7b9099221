"""Extractor for real report files. Decoding the embedded model requires the optional `pbixray` parser."""

from __future__ import annotations

from contextlib import ExitStack
from typing import BinaryIO

from cataloom.sources.extractors import (
    Extract,
    Extractor,
    from_parsed_model,
    live_connection,
    no_model,
)


def report_extractor(on_disk: bool = False) -> Extractor:
    """Return an extractor for report files. Set `on_disk` to keep very large models out of memory.

    The parser must be installed on every executor. If it is missing, the job fails fast rather than
    marking every file as an error.
    """
    try:
        import pbixray
    except ImportError as error:
        raise ImportError(
            "Reading report files needs the parser: pip install 'cataloom[reports]'"
        ) from error

    def read_report(file: BinaryIO) -> Extract:
        try:
            with ExitStack() as stack:
                model = pbixray.PBIXRay(file, on_disk=on_disk)
                if hasattr(model, "close"):
                    stack.callback(model.close)
                return from_parsed_model(model)
        except pbixray.LiveConnectionError as connection_error:
            return live_connection(
                connection_error.connection_type,
                getattr(connection_error, "database_name", None),
            )
        except pbixray.NoEmbeddedModelError as no_model_error:
            return no_model(str(no_model_error))

    return read_report
