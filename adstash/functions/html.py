"""Reading anchors, images and videos out of rendered ad pages.

Spark's ``xpath`` needs well-formed XML, which rendered pages are not, and a
regular expression would also match tags inside scripts and comments.  The
standard-library HTML parser reads pages as a browser tokenizer does: tag
and attribute names ignore case, values may be quoted or bare, character
references are decoded, and nothing inside comments, ``<script>`` or
``<style>`` counts.  Links resolve against the page URL like relative
references, without adding percent-encoding.

The parser runs once per page inside an Arrow UDF, which turns few pages of a
batch at a time into Python objects; every later step (numbering, link lists,
file names) is a Spark expression.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's parser to the Python workers with the UDF itself, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Result of reading one page: anchors' resolved hrefs (null when an anchor has
# none), images' resolved srcs (null when missing), whether a video element
# exists, and the resolved src of the first video element.
PAGE_SCHEMA = T.StructType([
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("has_video", T.BooleanType()),
    T.StructField("video_src", T.StringType()),
])


class _PageReader(HTMLParser):
    def __init__(self, base: str | None):
        super().__init__(convert_charrefs=True)
        self.base = base or ""
        self.links: list[str | None] = []
        self.images: list[str | None] = []
        self.has_video = False
        self.video_src: str | None = None

    def parse_html_declaration(self, i):
        """Skip ``<![...`` as browsers do: as a comment that ends at the next ``>``, or with the page."""
        if self.rawdata.startswith("<![", i):
            return self.rawdata.find(">", i) + 1 or len(self.rawdata)
        return super().parse_html_declaration(i)

    def _attr(self, attrs, name):
        for key, value in attrs:
            if key == name:
                try:
                    return urljoin(self.base, value or "")
                except ValueError:  # a malformed address, such as an open bracket, stays as written
                    return value
        return None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links.append(self._attr(attrs, "href"))
        elif tag == "img":
            self.images.append(self._attr(attrs, "src"))
        elif tag == "video" and not self.has_video:
            self.has_video = True
            self.video_src = self._attr(attrs, "src")


def read_page(html: str | None, url: str | None) -> tuple:
    """``(links, images, has_video, video_src)`` of one page."""
    reader = _PageReader(url)
    if html:
        reader.feed(html)
        reader.close()
    return reader.links, reader.images, reader.has_video, reader.video_src


#: Pages that are held as Python objects at a time.
PAGES_AT_ONCE = 100


@F.arrow_udf(PAGE_SCHEMA)
def _read_pages(html: pa.Array, url: pa.Array) -> pa.Array:
    text = pa.list_(pa.string())
    page = pa.struct([("links", text), ("images", text), ("has_video", pa.bool_()), ("video_src", pa.string())])
    parts = []
    for at in range(0, max(len(html), 1), PAGES_AT_ONCE):
        some = zip(html.slice(at, PAGES_AT_ONCE).to_pylist(), url.slice(at, PAGES_AT_ONCE).to_pylist())
        parts.append(pa.array([dict(zip(page.names, read_page(h, u))) for h, u in some], page))
    return pa.concat_arrays(parts)


def page_elements(html: Column | str, url: Column | str) -> Column:
    """Struct of :data:`PAGE_SCHEMA` for each page (one parse per row)."""
    h = F.col(html) if isinstance(html, str) else html
    u = F.col(url) if isinstance(url, str) else url
    # Spark may repeat a deterministic function for every filter and branch that uses its result.
    return _read_pages.asNondeterministic()(h, u)


def links_before_first_missing(links: Column) -> Column:
    """The links up to, not including, the first anchor without href."""
    first_missing = F.array_position(F.transform(links, lambda x: x.isNull()), True)
    return F.when(first_missing == 0, links).otherwise(
        F.slice(links, 1, first_missing - 1)
    )


def space_joined(links: Column) -> Column:
    """Each link followed by one space; '' for an empty list."""
    return F.array_join(F.transform(links, lambda u: F.concat(u, F.lit(" "))), "")
