"""A model package builder and a minimal reference parser for tests."""

import io
import json
import zipfile


def make_package(**members: str | bytes | dict) -> bytes:
    """Build a ZIP archive with a version entry and the given members, each stored as `<name>.json`."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("Version", "2.0")
        for name, content in members.items():
            archive.writestr(
                f"{name}.json",
                json.dumps(content) if isinstance(content, dict) else content,
            )
    return buffer.getvalue()


def parse_package(content: bytes | None) -> tuple[str, dict]:
    """Return a package's status and model. Assumes the model is either well-formed or not valid JSON."""
    empty_model = {"table_names": [], "frames": {}}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        if "Model.json" in archive.namelist():
            return "Success", json.loads(archive.read("Model.json"))
    except (zipfile.BadZipFile, ValueError):
        return "Error", empty_model
    return (
        "LiveConnection" if "Connection.json" in archive.namelist() else "NoModel"
    ), empty_model
