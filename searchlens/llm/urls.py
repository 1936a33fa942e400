"""Column expressions for parsing URLs. All components are empty if the URL is null or has no ``://``."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER_PATTERN = r"(?<=[?&])(?:utm_\w+|fbclid|gclid|msclkid)=[^&]*&?"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Return the text from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def extract_address(url: Column) -> Column:
    """Return the URL from ``://`` onwards without its fragment, or null if it has no host."""
    return F.when(
        _extract_url_part(url, 1) != "",
        F.concat(
            F.lit("://"),
            extract_host(url),
            extract_path(url),
            _extract_url_part(url, 3),
        ),
    )


def extract_normalized_address(url: Column) -> Column:
    """Return the address without user info, default port, trailing host dot or tracking parameters.

    An empty path becomes ``/``.
    """
    host = F.regexp_replace(extract_host(url), r"^.*@|\.?(?::(?:80|443)?)?\z", "")
    path = F.when(extract_path(url) == "", "/").otherwise(extract_path(url))
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMETER_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return F.when(host != "", F.concat(F.lit("://"), host, path, query))
