"""Field extraction from release-page HTML with Spark's regular expressions.

This is not a general HTML parser; it covers the markup release pages use:
tag anchors ``<a class="... tag ...">`` in either quote style and attribute
order, the first ``<meta name="description">`` and item IDs in comments.
Comments and scripts are removed before anchors and meta tags are read, in one
pass from left to right, so a ``<!--`` in a script opens no comment and a
``<script>`` in a comment opens no script.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>"
# One step inside a tag: a quoted value (which may contain ">"), a word or a white space.
_STEP = r"""(?:"[^"]*+"|'[^']*+'|[^\s>"']++|\s)"""
# An <a> whose class attribute has the whole token "tag"; group 1 is its content.
_TAG_ANCHOR = (
    rf"(?is)<a\b(?={_STEP}*?\sclass\s*=\s*"
    r"""(?:"(?:[^"]*\s)?tag(?:\s[^"]*)?"|'(?:[^']*\s)?tag(?:\s[^']*)?'))"""
    rf"{_STEP}*>(.*?)</a\s*>"
)
_META_DESCRIPTION = rf"""(?is)<meta\b(?={_STEP}*?\sname\s*=\s*(?:"description"|'description')){_STEP}*>"""
_CONTENT_ATTR = rf"""(?is)^<meta\b{_STEP}*?\scontent\s*=\s*(?:"([^"]*)"|'([^']*)')"""
# A script or a comment; group 1 is the comment's text.
_COMMENT_BODY = r"(?is)<script\b.*?</script\s*>|<!--(.*?)-->"

# HTML entities decoded in extracted text; &amp; goes last so "&amp;lt;" stays "&lt;".
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def decode_entities(text: Column) -> Column:
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def visible_markup(html: Column) -> Column:
    """HTML without comments and scripts."""
    return F.regexp_replace(html, _HIDDEN, "")


def tag_texts(html: Column) -> Column:
    """Text of every tag anchor, in document order, markup removed, not trimmed."""
    anchors = F.regexp_extract_all(visible_markup(html), F.lit(_TAG_ANCHOR), 1)
    return F.transform(anchors, lambda a: decode_entities(F.regexp_replace(a, r"<[^>]*>", "")))


def meta_description(html: Column) -> Column:
    """The decoded content of the first ``<meta name="description">``, or null."""
    meta = F.nullif(F.regexp_extract(visible_markup(html), _META_DESCRIPTION, 0), F.lit(""))
    # Only the group of the quote style in use holds text.
    content = F.concat(F.regexp_extract(meta, _CONTENT_ATTR, 1), F.regexp_extract(meta, _CONTENT_ATTR, 2))
    return F.when(meta.rlike(_CONTENT_ATTR), decode_entities(content))


def comment_item_id(html: Column) -> tuple[Column, Column]:
    """``(item_id, id_kind)`` from HTML comments: an album ID beats a track ID."""
    comments = F.array_join(F.regexp_extract_all(html, F.lit(_COMMENT_BODY), 1), "\u0000")
    album = F.nullif(F.regexp_extract(comments, r"album id (\d+)", 1), F.lit(""))
    track = F.nullif(F.regexp_extract(comments, r"track id (\d+)", 1), F.lit(""))
    item_id = F.coalesce(album.try_cast("bigint"), track.try_cast("bigint"))
    kind = F.when(album.isNotNull(), F.lit("album")).when(track.isNotNull(), F.lit("track"))
    return item_id, kind
