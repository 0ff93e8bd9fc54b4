"""Column expressions shared by the jobs.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.  Text parsing is strict: a value
that is not written exactly in the expected form becomes null rather than
being guessed at, and ANSI casts are always guarded (``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed message texts of the collection log.
RATE_LIMIT_MESSAGE = (
    "Got the message about being suspended for too many requests. Terminating..."
)
NO_MEDIA_PREFIX = "Ad "
NO_MEDIA_SUFFIX = " did not have any media"

# Phrase whose presence in a rendered page means the site suspended us.
RATE_LIMIT_PHRASE = "too many requests"

# Where the media store lives, as written in the paths of the files table.
STORE_ROOT = "file:/srv/adstore"

# Render endpoint of the external page fetcher.
RENDER_URL = "https://render.adlibrary.example/render_ad/?id="

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Text written exactly ``yyyy-MM-dd`` as a date; anything else is null."""
    c = _c(c)
    return F.when(c.rlike(_DATE_RE), c.try_cast("date"))


def parse_timestamp(c: Column | str) -> Column:
    """Text written exactly ``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp."""
    c = _c(c)
    return F.when(c.rlike(_TS_RE), c.try_cast("timestamp_ntz"))


def parse_long(c: Column | str) -> Column:
    """Base-10 integer made of digits only, else null (also on overflow)."""
    c = _c(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Digits with an optional fraction as a double, else null."""
    c = _c(c)
    return F.when(c.rlike(r"^[0-9]+(\.[0-9]+)?\z"), c.try_cast("double"))


def dims_width(c: Column | str) -> Column:
    """Width from dims written exactly ``<digits>x<digits>``."""
    c = _c(c)
    return F.when(c.rlike(r"^[0-9]+x[0-9]+\z"),
                  F.regexp_extract(c, r"^([0-9]+)x", 1).try_cast("int"))


def dims_height(c: Column | str) -> Column:
    c = _c(c)
    return F.when(c.rlike(r"^[0-9]+x[0-9]+\z"),
                  F.regexp_extract(c, r"x([0-9]+)\z", 1).try_cast("int"))


def dims_text(width: Column | str, height: Column | str) -> Column:
    """``<w>x<h>``, or '' when either side is missing."""
    w, h = _c(width), _c(height)
    return F.when(w.isNull() | h.isNull(), F.lit("")).otherwise(F.concat_ws("x", w, h))


def month_folder(c: Column | str) -> Column:
    """Month folder name of a date or timestamp, for example ``m07_2023``."""
    return F.date_format(_c(c).cast("date"), "'m'MM_yyyy")


def second_text(ts: Column | str) -> Column:
    """A zone-less timestamp written ``yyyy-MM-dd HH:mm:ss``, cut to the second.

    ``date_format`` would pass through the session's time zone, which moves
    times that its daylight-saving change skips.
    """
    return F.substring(_c(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def is_cutoff(ts: Column | str) -> Column:
    """True from 21:00:00 through 21:04:59.999999 local time."""
    ts = _c(ts)
    return (F.hour(ts) == 21) & (F.minute(ts) < 5)


def is_rate_limited(html: Column | str, phrase: str = RATE_LIMIT_PHRASE) -> Column:
    """Case-sensitive search for the suspension phrase anywhere in the page."""
    return F.coalesce(_c(html).contains(phrase), F.lit(False))


def query_encode(c: Column | str) -> Column:
    """Percent-encode for a URL query: letters, digits and ``-_.~`` stay.

    ``url_encode`` follows form encoding (space as '+', '*' kept, '~'
    escaped); the replacements turn it into strict query encoding.
    """
    e = F.url_encode(_c(c))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def request_url(ad_id: Column | str, base: str = RENDER_URL) -> Column:
    """Render URL for an ad; null for a null id (no credential is added)."""
    a = _c(ad_id)
    return F.when(a.isNotNull(), F.concat(F.lit(base), query_encode(a)))


def asset_file_name(ad_id: Column | str, kind: Column | str, n: Column | str | None = None) -> Column:
    """File name of an asset: ``x_<id>.mp4|.wav|.png`` or ``x_<id>_<n>.jpg``."""
    a, k = _c(ad_id), _c(kind)
    ordinal = F.lit(None).cast("int") if n is None else _c(n)
    return (
        F.when(k == "video", F.concat(F.lit("x_"), a, F.lit(".mp4")))
        .when(k == "audio", F.concat(F.lit("x_"), a, F.lit(".wav")))
        .when(k == "screenshots", F.concat(F.lit("x_"), a, F.lit(".png")))
        .when(k == "image", F.concat(F.lit("x_"), a, F.lit("_"), ordinal.cast("string"), F.lit(".jpg")))
    )


def asset_path(kind: Column | str, month: Column | str, file_name: Column | str,
               root: str = STORE_ROOT) -> Column:
    """``<root>/<kind>/<month>/<file>``."""
    return F.concat(F.lit(root.rstrip("/") + "/"), _c(kind), F.lit("/"), _c(month),
                    F.lit("/"), _c(file_name))


def path_part(path: Column | str, from_end: int) -> Column:
    """The ``from_end``-th '/'-separated part of a path, counted from 1 at the end."""
    parts = F.split(_c(path), "/")
    return F.get(parts, F.size(parts) - F.lit(from_end))


def url_host(url: Column | str) -> Column:
    """Lower-cased host of an absolute http(s) URL, without user info or port.

    Null for any other URL and for an empty host.  The authority ends at the
    first '/', '?' or '#'; user info ends at its last '@'; a bracketed IPv6
    host keeps its inner text.
    """
    # One match finds the scheme, skips user info (the greedy group ends at
    # the authority's last '@') and captures host and port; any other
    # scheme captures ''.  Links are the most numerous values in the
    # catalog, so this is kept to one regular expression per link.
    hostinfo = F.regexp_extract(_c(url), r"^(?i:https?)://(?:[^/?#]*@)?([^/?#]*)", 1)
    bracketed = F.regexp_extract(hostinfo, r"\[([^\]]*)", 1)
    host = F.lower(
        F.when(hostinfo.contains("["), bracketed)
        .otherwise(F.substring_index(hostinfo, ":", 1))
    )
    return F.when(host != "", host)


def sha256_hex(content: Column | str) -> Column:
    """Lower-case SHA-256 hex of binary content."""
    return F.sha2(_c(content), 256)
