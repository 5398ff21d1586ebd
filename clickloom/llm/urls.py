"""Column expressions for parsing and normalizing URLs and extracting URL aliases from HTML."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAM = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid)="
# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*+))"
)


def host_of(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _part(url, 2)


def normal_address(url: Column) -> Column:
    """Normalize a URL, returning null if it has no host.

    Removes the scheme, user info, default port, dot segments, tracking parameters and fragment.
    """
    host = F.regexp_replace(host_of(url), r"^.*@|\.?(?::(?:80|443))?\z", "")
    segments = F.aggregate(
        F.split(F.substring(path_of(url), 2, 2**31 - 2), "/"),
        F.array().cast("array<string>"),
        lambda acc, segment: F.when(segment == ".", acc)
        .when(segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.array_append(acc, segment)),
    )
    parameters = F.filter(
        F.split(_part(url, 3), "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM)
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat_ws("/", host, segments), query))


def resolve(reference: Column, base_url: Column) -> Column:
    """Resolve ``reference`` against ``base_url`` to an absolute URL."""

    def prepend_base(prefix_pattern: str) -> Column:
        return F.concat(F.regexp_extract(base_url, prefix_pattern, 0), reference)

    base_dir = F.regexp_extract(base_url, r"^([^/]*//[^/?#]*(?:[^?#]*(?=/))?)", 1)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), prepend_base("^[^/]*"))
        .when(reference.startswith("/"), prepend_base("^[^/]*//[^/?#]*"))
        .when(reference.startswith("?"), prepend_base("^[^?#]*"))
        .when(reference.startswith("#"), prepend_base("^[^#]*"))
        .otherwise(F.concat(base_dir, F.lit("/"), reference))
    )


def head_tags(html: Column) -> Column:
    """Extract the ``link`` and ``meta`` tags from anywhere in a page."""
    return F.array_remove(F.regexp_extract_all(html, F.lit(_HEAD_TAGS), 1), "")


def extract_alias_url(tag: Column) -> Column:
    """Return the target of a canonical link or meta refresh redirect, or null for other tags."""
    is_canonical = _attribute(tag, "rel").rlike(r"(?i)\bcanonical\b")
    is_refresh = _attribute(tag, "http-equiv").rlike("(?i)^refresh$")
    content = _attribute(tag, "content")
    redirect_url = F.regexp_extract(content, r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1)
    target = F.when(is_canonical, _attribute(tag, "href")).when(
        is_refresh, redirect_url
    )
    return F.nullif(F.trim(F.replace(target, F.lit("&amp;"), F.lit("&"))), F.lit(""))


def _attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return F.regexp_replace(value, "^[\"']", "")


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)
