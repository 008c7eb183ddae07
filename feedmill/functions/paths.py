"""Column expressions for parsing '/'-separated relative file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_path(file_uri: Column, root_depth: int) -> Column:
    """Convert a file URI to a decoded path relative to a root that is ``root_depth`` directories deep."""
    path = F.regexp_replace(
        file_uri, rf"\A[^:/]++:(?://[^/]*+)?(?:/[^/]++){{{root_depth}}}/", ""
    )
    return percent_decode(path)


def percent_decode(uri_part: Column) -> Column:
    """Decode the percent escapes in part of a file URI."""
    return F.when(
        uri_part.contains("%"),
        F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B"))),
    ).otherwise(uri_part)


def folder_names(path: Column) -> Column:
    """Return the directory segments of ``path``, excluding the file name."""
    segments = F.split(path, "/")
    return F.slice(segments, 1, F.size(segments) - 1)


def parent_folder(path: Column) -> Column:
    """Return the parent directory of ``path``, or '' for a file at the root."""
    return F.array_join(folder_names(path), "/")


def first_folder(path: Column) -> Column:
    """Return the top-level directory of ``path``, or null for a file at the root."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def partition_value(dir_name: Column) -> Column:
    """Return the text after the first '=' of a Hive-style ``name=value`` directory. Other names are unchanged."""
    return F.substr(dir_name, F.instr(dir_name, "=") + 1)
