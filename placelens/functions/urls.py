"""URL keys and link hosts as Spark column expressions.

Links in an email and tracked URLs in a click report name the same target in
different forms (host case, ``www.``, trailing slashes, tracking parameters).
``url_key`` reduces both to one canonical form so they can be equi-joined:

1. Strip leading control characters and spaces (up to U+0020); delete tabs,
   CR and LF anywhere.
2. Split into scheme (a letter, then letters, digits, ``+-.``), authority
   after ``//``, path, query after ``?`` and fragment after ``#`` (dropped).
3. Lower-case scheme and authority (port kept), then strip every leading
   ``w`` and ``.`` from the authority, so ``www.x`` and ``web.x`` give ``x``
   and ``eb.x``.
4. Drop ``;params`` from the last path segment, then all trailing ``/``.
5. Keep the query parameters ``id``, ``utm_source``, ``utm_medium`` and
   ``utm_campaign`` (case-sensitive): pairs without ``=`` or with a blank
   value are dropped, ``+`` and valid ``%XX`` are decoded, each name keeps its
   first value, names in order of first appearance, values not re-encoded.
6. Reassemble as ``scheme:`` + ``//authority`` (if non-empty) + path +
   ``?pairs`` (if any).  An authority with unbalanced brackets (or a
   bracketed host that is not an IP literal) cannot be parsed; the key is then
   the input unchanged.

Everything is built from built-in functions, so it runs inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Query parameters that identify a target; all others are tracking noise.
KEPT_QUERY_PARAMS = ["id", "utm_source", "utm_medium", "utm_campaign"]

_SPLIT = r"^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
_SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def _decode(c: Column) -> Column:
    """Form decoding: '+' is a space and valid %XX sequences are UTF-8 bytes."""
    return F.try_url_decode(F.regexp_replace(c, _STRAY_PERCENT, "%25"))


def _kept_pairs(query: Column) -> Column:
    """Decoded (k, v) pairs of the query with a non-blank value and a kept name, in order."""
    pairs = F.transform(F.split(query, "&"), lambda p: F.split(p, "=", 2))
    valued = F.filter(pairs, lambda nv: (F.size(nv) == 2) & (F.length(nv[1]) > 0))
    decoded = F.transform(valued, lambda nv: F.struct(_decode(nv[0]).alias("k"), _decode(nv[1]).alias("v")))
    return F.filter(decoded, lambda kv: kv["k"].isin(KEPT_QUERY_PARAMS))


def _first_values(kept: Column) -> Column:
    """'name=value' of each name's first pair, names in order of first appearance, joined by '&'."""
    firsts = F.filter(kept, lambda kv, i: ~F.exists(F.slice(kept, 1, i), lambda x: x["k"] == kv["k"]))
    return F.array_join(F.transform(firsts, lambda kv: F.concat(kv["k"], F.lit("="), kv["v"])), "&")


def _bad_authority(auth: Column) -> Column:
    opened, closed = auth.contains("["), auth.contains("]")
    host = F.regexp_extract(auth, r"\[([^\]]*)\]", 1)
    ip_literal = (host.rlike(r"^v[a-fA-F0-9]+\..+$")
                  | (host.rlike(r"^[0-9A-Fa-f:.]+(%.+)?$") & host.contains(":")))
    return (opened != closed) | (opened & closed & ~ip_literal)


def with_url_key(df: DataFrame, url_col: str = "url", out_col: str = "url_key") -> DataFrame:
    """Append the canonical key of ``url_col`` as ``out_col``.

    Each step is its own column over a few projections, so every
    intermediate value (the cleaned text, each URL part, the decoded query
    pairs) is computed once per row and the optimizer does not inline it
    into the places that use it.
    """
    t = {name: f"__uk_{name}" for name in
         ["clean", "scheme", "auth_raw", "path_raw", "query_raw", "auth", "path", "pairs", "bad", "query"]}
    c = {name: F.col(col) for name, col in t.items()}
    url = F.col(url_col)
    staged = df.withColumn(t["clean"], F.regexp_replace(F.regexp_replace(url, r"^[\x00-\x20]+", ""), "[\t\r\n]", ""))
    staged = staged.withColumns({
        t["scheme"]: F.lower(F.regexp_extract(c["clean"], _SPLIT, 1)),
        t["auth_raw"]: F.regexp_extract(c["clean"], _SPLIT, 2),
        t["path_raw"]: F.regexp_extract(c["clean"], _SPLIT, 3),
        t["query_raw"]: F.regexp_extract(c["clean"], _SPLIT, 4)})
    staged = staged.withColumns({
        t["auth"]: F.regexp_replace(F.lower(c["auth_raw"]), r"^[w.]+", ""),
        t["path"]: F.regexp_replace(F.regexp_replace(c["path_raw"], r";[^/]*$", ""), r"/+$", ""),
        t["pairs"]: _kept_pairs(c["query_raw"]),
        t["bad"]: _bad_authority(c["auth_raw"])})
    staged = staged.withColumn(t["query"], _first_values(c["pairs"]))
    key = F.concat(
        F.when(c["scheme"] != "", F.concat(c["scheme"], F.lit(":"))).otherwise(F.lit("")),
        F.when(c["auth"] != "", F.concat(F.lit("//"), c["auth"])).otherwise(F.lit("")),
        c["path"],
        F.when(c["query"] != "", F.concat(F.lit("?"), c["query"])).otherwise(F.lit("")))
    return (staged.withColumn(out_col, F.when(url.isNull(), F.lit(None).cast("string"))
                              .when(c["bad"], url).otherwise(key))
            .drop(*t.values()))


def link_host(url: Column) -> Column:
    """Host of an href for blocklist tests: the authority after a leading
    ``scheme://``, lower-cased, with every ``www.`` removed; '' when the href
    has no such prefix."""
    return F.replace(F.lower(F.regexp_extract(url, _SCHEME_AUTHORITY, 1)), F.lit("www."), F.lit(""))
