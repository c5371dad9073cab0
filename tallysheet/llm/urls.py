"""URL canonicalisation: map equivalent URLs to a single normal form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallysheet.llm.expressions import let

# Captures scheme, userinfo, host with port, path and query, per RFC 3986.
_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*+)://([^/?#@]*+@|)([^/?#]*+)([^?#]*+)\??([^#]*+)"
)
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z_]+|gclid|fbclid|msclkid)(=|$)"


def canonicalise_url(url: Column) -> Column:
    """Normalise a URL per RFC 3986, sort its query parameters, and drop the fragment and tracking parameters.

    The scheme and host are lowercased, default ports and dot segments are removed, and percent-encodings are
    uppercased, or decoded for unreserved characters. ``http`` and ``https`` remain distinct, as do hosts with and
    without ``www``, because a cache validator applies to only one resource. Strings that do not parse as URLs are
    returned unchanged, and empty strings become null.
    """

    def build_url(text: Column) -> Column:
        scheme, userinfo, host, path, query = (
            F.regexp_extract(text, _URL_PATTERN, group) for group in range(1, 6)
        )
        origin = F.concat(F.lower(scheme), F.lit("://"), userinfo, F.lower(host))
        origin = F.regexp_replace(
            origin, r"^(http://.*):(?:80)?$|^(https://.*):(?:443)?$", "$1$2"
        )
        base_url = F.concat(origin, let(path, _remove_dot_segments))
        return F.when(
            text.rlike(_URL_PATTERN),
            F.concat_ws("?", base_url, _normalise_query_params(query)),
        ).otherwise(url)

    return F.when(url != "", let(_normalise_percent_encoding(F.trim(url)), build_url))


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise(part: Column) -> Column:
        hex_code = F.upper(F.substring(part, 2, 2))
        rest = F.substr(part, F.lit(4))
        character = F.decode(F.unhex(hex_code), "ISO-8859-1")
        escape = F.when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(
            F.concat(F.lit("%"), hex_code)
        )
        return F.when(part.rlike("^%[0-9A-Fa-f]{2}"), F.concat(escape, rest)).otherwise(
            part
        )

    return F.when(
        text.contains("%"),
        F.array_join(F.transform(F.split(text, "(?=%)"), normalise), ""),
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        appended = F.when(segment == ".", acc).otherwise(F.concat_ws("/", acc, segment))
        return F.when(segment == "..", F.regexp_replace(acc, "/[^/]*$", "")).otherwise(
            appended
        )

    segments = F.split(
        F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)(\.\.?)$", "$1$2/"), "/"
    )
    return F.when(
        (path == "") | path.contains("/."),
        F.aggregate(segments, F.lit(""), apply_segment),
    ).otherwise(path)


def _normalise_query_params(query: Column) -> Column:
    """Drop empty and tracking parameters and stable-sort the rest by name. Return null if none remain."""
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    keyed_params = F.transform(
        params,
        lambda param, index: F.struct(
            F.substring_index(param, "=", 1), index, param.alias("part")
        ),
    )
    return let(
        F.array_join(F.sort_array(keyed_params).part, "&"),
        lambda joined: F.when(joined != "", joined),
    )
