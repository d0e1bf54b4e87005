"""String helpers for file names, lines, logins and repository names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, instr, lit, substring_index, when

PLACEHOLDER_SUFFIX = ".placeholder"
BOT_SUFFIX = "[bot]"
BYTES_PER_MB = 1_048_576


def is_placeholder(file_name: Column) -> Column:
    """Check whether a file is a placeholder that preserves an empty folder in object storage."""
    return file_name.endswith(PLACEHOLDER_SUFFIX)


def last_path_segment(path: Column) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def to_megabytes(size_bytes: Column) -> Column:
    """Convert bytes to binary megabytes (MiB), without rounding."""
    return size_bytes / BYTES_PER_MB


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"^[ \t]*+\z")


def first_line(text: Column) -> Column:
    """Return the text before the first line feed or carriage return."""
    return substring_index(substring_index(text, "\n", 1), "\r", 1)


def is_bot(login: Column) -> Column:
    """Check whether a lowercase login has the ``[bot]`` suffix. False for a null login."""
    return coalesce(login.endswith(BOT_SUFFIX), lit(False))


def owner_of(repo_name: Column) -> Column:
    """Extract the owner from ``owner/short-name``. Null if there is no slash or the owner is empty."""
    return when(instr(repo_name, "/") > 1, substring_index(repo_name, "/", 1))
