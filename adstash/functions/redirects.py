"""Where a link really leads, when it goes through a redirect page that carries the address."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Path of the page that forwards to the address in its parameter ``u``.
REDIRECT_PATH = "/l.php"

_URL = re.compile(r"(?i:https?)://([^/?#]*)([^?#]*)(?:\?([^#]*))?")
# Escapes of one whole character in UTF-8; others stay as written.
_ESCAPED = re.compile(
    "%[0-7][0-9a-f]|%[cd][0-9a-f]%[89ab][0-9a-f]|%e[0-9a-f](?:%[89ab][0-9a-f]){2}|%f[0-7](?:%[89ab][0-9a-f]){3}",
    re.IGNORECASE)


def _character(escape: re.Match) -> str:
    try:
        return bytes.fromhex(escape[0].replace("%", "")).decode()
    except UnicodeDecodeError:
        return escape[0]


def _parts(url: str) -> re.Match | None:
    """Host part, path and query of an absolute http or https URL."""
    parts = _URL.match(url)
    if parts:
        host = parts[1].rpartition("@")[2]
        if re.search(r"\[[^\]]", host) if "[" in host else host.partition(":")[0]:
            return parts
    return None


def destination(url: str) -> str:
    """The address that ``url`` leads to, after all redirects that carry one; ``url`` itself if there are none."""
    parts = _parts(url)
    while parts and parts[2] == REDIRECT_PATH:
        carried = next((p[2:] for p in (parts[3] or "").split("&") if p.startswith("u=") or p == "u"), "")
        target = _ESCAPED.sub(_character, carried)
        parts = _parts(target)
        if parts:
            url = target
    return url


@F.pandas_udf(StringType())
def _destinations(urls: pd.Series) -> pd.Series:
    return urls.map(destination, na_action="ignore")


def link_destination(url: Column) -> Column:
    """:func:`destination` of each link; null where the link is no redirect."""
    # Only links to the redirect page are sent to Python, and only once, though filters use the result.
    found = _destinations.asNondeterministic()(F.when(url.contains(REDIRECT_PATH + "?"), url))
    return F.nullif(found, url)
