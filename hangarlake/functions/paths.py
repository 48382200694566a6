"""Expressions that derive metadata and URLs from staged file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarlake.functions.text import ascii_lower

# File extensions by media class.
MEDIA_EXTENSIONS = {
    "image": ("jpg", "jpeg", "png"),
    "video": ("mp4", "mov"),
    "pdf": ("pdf",),
}


def extract_report_id(path: Column | str) -> Column:
    """Extract the report id, which is the path up to the first underscore; null if that prefix is empty."""
    return F.nullif(F.substring_index(path, "_", 1), F.lit(""))


def extension(path: Column | str) -> Column:
    """Return the lowercase file extension, or null if there is none."""
    return F.nullif(ascii_lower(F.regexp_extract(path, r"\.([^./]*+)\z", 1)), F.lit(""))


def media_class(file_extension: Column) -> Column:
    """Classify a lowercase file extension as ``image``, ``video``, ``pdf`` or ``other``."""
    classes = [
        F.when(file_extension.isin(*extensions), name)
        for name, extensions in MEDIA_EXTENSIONS.items()
    ]
    return F.coalesce(*classes, F.lit("other"))


def build_url_path(stage: Column | str, path: Column | str) -> Column:
    """Build ``<stage>/<path>``, percent-encoded so that different files never collide."""
    encoded_path = F.replace(F.url_encode(path), F.lit("%2F"), F.lit("/"))
    return F.replace(
        F.concat(F.url_encode(stage), F.lit("/"), encoded_path),
        F.lit("+"),
        F.lit("%20"),
    )


def file_url(stage: Column | str, path: Column | str) -> Column:
    """Return the permanent URL of a staged file, independent of where its stage is mounted."""
    return F.concat(F.lit("stage://"), build_url_path(stage, path))
