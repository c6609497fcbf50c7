"""Column expressions for URLs and HTTP response heads (status line and headers)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltloom.llm.expressions import let

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|$)"
DEFAULT_PORTS = {"http": 80, "https": 443}

# Captures scheme, authority, path and query. Early WARC files wrap the URL in angle brackets.
_URL = r"(?s)^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://([^/?#>\s]+)([^?#>]*)\??([^#>]*)"
_UNRESERVED_ESCAPE = r"(?i)^%(?:2D|2E|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of an absolute URL (RFC 3986, 6.2), or null for other input.

    Lowercases the scheme and host, normalizes percent-encoding and resolves dot segments. Removes
    the default port, fragment and tracking parameters, and sorts the remaining parameters by name.
    URLs that differ in scheme or by a trailing slash remain distinct.
    """
    scheme, authority, path, query = (
        F.regexp_extract(url, _URL, group) for group in range(1, 5)
    )
    userinfo = F.regexp_extract(authority, "^.*@", 0)
    host = F.substring_index(authority, "@", -1)
    origin = F.concat(F.lower(scheme), F.lit("://"), userinfo, F.lower(host))
    for name, port in DEFAULT_PORTS.items():
        origin = F.regexp_replace(origin, f"^({name}://.*):(?:{port})?$", "$1")
    path, query = (let(F.rtrim(part), _normalize_escapes) for part in (path, query))
    canonical_url = F.concat(
        origin, let(path, _remove_dot_segments), _sort_query_params(query)
    )
    return F.when(scheme != "", canonical_url)


def parse_status_code(head: Column | str) -> Column:
    """Extract the HTTP status code, or null if `head` does not start with a status line."""
    return F.regexp_extract(head, r"^HTTP/[\d.]+ +(\d{3})\b", 1).try_cast("int")


def parse_header_fields(head: Column | str) -> Column:
    """Parse response headers into an ordered array of (name, value), with lowercase names."""
    unfolded = F.regexp_replace(head, r"\r?\n[ \t]+", " ")
    lines = F.regexp_extract_all(unfolded, F.lit(r"\n([^:\s]+:[^\r\n]*)"))

    def parse_field(line: Column) -> Column:
        name = F.lower(F.substring_index(line, ":", 1))
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(name.alias("name"), value.alias("value"))

    return F.transform(lines, parse_field)


def get_header_values(fields: Column, name: str) -> Column:
    """Return all values for the lowercase header `name` from `parse_header_fields` output."""
    return F.filter(fields, lambda field: field["name"] == name)["value"]


def _normalize_escapes(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_chunk(chunk: Column) -> Column:
        escape = F.substring(chunk, 1, 3)
        rest = F.substr(chunk, F.lit(4))
        return (
            F.when(
                chunk.rlike(_UNRESERVED_ESCAPE), F.concat(F.url_decode(escape), rest)
            )
            .when(chunk.rlike(r"^%\p{XDigit}{2}"), F.concat(F.upper(escape), rest))
            .otherwise(chunk)
        )

    normalized = F.array_join(F.transform(F.split(text, "(?=%)"), normalize_chunk), "")
    return F.when(text.contains("%"), normalized).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"/\.\.?$", "$0/")
    resolved = F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return F.when(path.contains("/.") | (path == ""), resolved).otherwise(path)


def _sort_query_params(query: Column) -> Column:
    """Drop empty and tracking parameters, stable-sort by name, and prepend "?" if any remain."""

    def add_sort_key(parameter: Column, position: Column) -> Column:
        name = F.substring_index(parameter, "=", 1)
        return F.struct(
            name.alias("name"), position.alias("place"), parameter.alias("parameter")
        )

    params = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
    )
    sorted_query = F.array_join(
        F.sort_array(F.transform(params, add_sort_key))["parameter"], "&"
    )
    return F.regexp_replace(sorted_query, "(?s)^(?=.)", "?")
