"""Parse WARC records (ISO 28500) and resolve "server not modified" revisit records to their original payloads.

On a 304 response, a crawler stores only the headers. The payload comes from the latest earlier full response
for the same URL, provided that the cache validators match. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm.expressions import let
from tallysheet.llm.sizing import broadcast_if_small
from tallysheet.llm.urls import canonicalise_url
from tallysheet.operators.columns import where_computed
from tallysheet.operators.joins import no_broadcast, lookup
from tallysheet.sources.workspace import Scratch, materialize, new_temp_path

# Connection-specific headers, which are never cached (RFC 9111, section 3.1).
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Headers that describe the stored payload, which a later response must not overwrite (section 3.2).
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_HEADER_TERMINATOR = "\r\n\r\n"


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the binary column ``record``, which holds one uncompressed WARC record per row.

    Returns ``(record_id, warc_type, target_uri, date, profile, payload_digest, truncated, status, headers,
    payload)``, where ``headers`` is an array of the HTTP message's ``(name, value)`` pairs. Missing or malformed
    fields are null. If a record has no HTTP message, its whole content block is the payload.
    """
    record, warc_header, block, http_header = map(
        F.col, ("record", "head", "block", "http_head")
    )

    def extract_field(name: str) -> Column:
        value = F.regexp_extract(
            warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*[^\s])", 1
        )
        return F.nullif(value, F.lit(""))

    def extract_header(data: Column) -> Column:
        return F.substring_index(data.cast("string"), _HEADER_TERMINATOR, 1)

    def extract_body(header: Column, data: Column, length: Column) -> Column:
        return F.substring(
            data, F.octet_length(header) + len(_HEADER_TERMINATOR) + 1, length
        )

    block_length = F.coalesce(
        extract_field("Content-Length").try_cast("int"), F.length(record)
    )
    parts = raw_records.select(record, extract_header(record).alias("head")).withColumn(
        "block", extract_body(warc_header, record, block_length)
    )
    parts = parts.withColumn(
        "http_head", F.when(F.startswith(block, F.lit(b"HTTP/")), extract_header(block))
    )
    unfolded = F.regexp_replace(
        F.decode(http_header.cast("binary"), "ISO-8859-1"), r"\r\n[ \t]+", " "
    )
    headers = F.transform(
        F.regexp_extract_all(unfolded, F.lit(r"\r\n([^:\s]+:[^\r\n]*)")),
        lambda line: F.struct(
            F.substring_index(line, ":", 1).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")).alias(
                "value"
            ),
        ),
    )
    return parts.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        F.lower(extract_field("WARC-Type")).alias("warc_type"),
        F.btrim(extract_field("WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
        extract_field("WARC-Date").try_cast("timestamp_ntz").alias("date"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Payload-Digest").alias("payload_digest"),
        extract_field("WARC-Truncated").alias("truncated"),
        F.regexp_extract(http_header, r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        headers.alias("headers"),
        F.coalesce(extract_body(http_header, block, F.length(block)), block).alias(
            "payload"
        ),
    )


def resolve_revisits(
    records: DataFrame, *, revisits_per_task: int = 2_000
) -> DataFrame:
    """Match each not-modified revisit in the parsed records to its original response, keeping duplicate revisits.

    Returns ``(record_id, url, date, outcome, response_id, response_date, headers, payload)``. The response is the
    latest strictly earlier one for the canonical URL that has status 200, a payload and no truncation. Timestamp
    ties are broken by the greatest record id. ``outcome`` is the first of these that applies:

    - ``incomplete``: the revisit has no URL or no date.
    - ``no_response``: there is no such response.
    - ``digest_mismatch``: both have payload digests that use the same algorithm but differ.
    - ``etag_mismatch``: the revisit has an ETag that does not match the response's. A weak ETag matches a strong
      one with the same value, but a strong one matches only itself (RFC 9111, section 4.3.4).
    - ``date_mismatch``: the revisit has no ETag, and has a ``Last-Modified`` that does not match the response's.
    - ``no_validator``: neither record has either header, so no validation can have taken place.
    - ``resolved``: the only outcome with ``headers`` and ``payload`` set. The revisit's headers overwrite those of
      the same name, except for ``HOP_BY_HOP_HEADERS``, ``PAYLOAD_HEADERS`` and those listed in its ``Connection``.

    Records with a null type count as neither revisits nor responses. Empty and large payloads are restored in
    full, extra columns are ignored, and empty input returns no rows.

    Payloads are shuffled once. To limit skew, a response is replicated once per ``revisits_per_task`` revisits
    that refer to it.
    """
    spark = records.sparkSession
    warc_type = F.col("warc_type")
    is_revisit = (warc_type == "revisit") & F.col("profile").endswith(
        "/server-not-modified"
    )
    is_full_response = (
        (warc_type == "response")
        & (F.col("status") == 200)
        & F.isnull("truncated")
        & F.isnotnull("payload")
    )
    url = canonicalise_url(F.col("target_uri")).alias("url")
    metadata_columns = ("record_id", "payload_digest", "headers")

    with Scratch(spark) as scratch:
        captures = where_computed(records, is_revisit | is_full_response)
        captures = scratch.keep(
            captures.select(
                url,
                "date",
                F.when(is_revisit, F.struct(*metadata_columns)).alias("revisit"),
            )
        )
        revisits = lookup(
            captures.filter(F.isnotnull("revisit")),
            no_broadcast(_asof_join_response_dates(captures)),
            ["url", "date"],
        )
        revisits = materialize(revisits, "revisits")

    join_keys = ["url", "response_date"]
    salt_counts = (
        revisits.dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(F.ceil(F.count("*") / revisits_per_task).alias("copies"))
    )
    hot_keys = broadcast_if_small(
        salt_counts.filter(F.col("copies") > 1),
        new_temp_path(spark, "popular-responses"),
    )
    num_salts = F.coalesce("copies", F.lit(1))
    keyed_response = F.struct(
        url,
        F.col("date").alias("response_date"),
        F.struct(*metadata_columns, "payload").alias("response"),
    )
    # The generator blocks pushdown of filters on the join keys, which would otherwise parse each record again.
    responses = (
        where_computed(records, is_full_response)
        .select(F.inline(F.array(keyed_response)))
        .dropna(subset=join_keys)
        .join(hot_keys, join_keys, "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .groupBy(*join_keys, "copy")
        .agg(F.max("response").alias("response"))
    )
    # Revisits without a response match nothing, so salt them with the full hash to spread them across tasks.
    revisit_hash = F.xxhash64("date", "revisit")
    salt = F.when(F.isnull("response_date"), revisit_hash).otherwise(
        F.pmod(revisit_hash, num_salts)
    )
    salted_revisits = revisits.join(hot_keys, join_keys, "left").withColumn(
        "copy", salt
    )
    joined = salted_revisits.join(no_broadcast(responses), [*join_keys, "copy"], "left")

    revisit = F.col("revisit")
    response = F.col("response")
    is_resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", _classify_revisit(revisit, response)).select(
        "revisit.record_id",
        "url",
        "date",
        "outcome",
        response.record_id.alias("response_id"),
        "response_date",
        F.when(is_resolved, _merge_headers(response.headers, revisit.headers)).alias(
            "headers"
        ),
        F.when(is_resolved, response.payload).alias("payload"),
    )


def _asof_join_response_dates(captures: DataFrame) -> DataFrame:
    """As-of join each distinct ``(url, date)`` to the latest strictly earlier ``response_date``.

    Each URL is partitioned by hour and sorted separately. The window that forward-fills response dates across
    hours processes only one row per hour.
    """
    timestamps = (
        captures.dropna(subset=["url", "date"])
        .groupBy("url", "date")
        .agg(F.max(F.when(F.isnull("revisit"), F.col("date"))).alias("answered"))
        .withColumn("hour", F.unix_date(F.to_date("date")) * 24 + F.hour("date"))
    )
    prior_hours_window = (
        Window.partitionBy("url")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_hour_window = (
        Window.partitionBy("url", "hour")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_latest = timestamps.groupBy("url", "hour").agg(
        F.max("answered").alias("answered")
    )
    forward_filled = hourly_latest.select(
        "url", "hour", F.max("answered").over(prior_hours_window).alias("carried")
    )
    response_date = F.coalesce(F.max("answered").over(within_hour_window), "carried")
    return timestamps.join(no_broadcast(forward_filled), ["url", "hour"]).select(
        "url", "date", response_date.alias("response_date")
    )


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _classify_revisit(revisit: Column, response: Column) -> Column:
    etag, stored_etag, last_modified, stored_last_modified = (
        F.get(_values(record.headers, name), 0)
        for name in ("etag", "last-modified")
        for record in (revisit, response)
    )
    digest = F.lower(revisit.payload_digest)
    stored_digest = F.lower(response.payload_digest)
    is_same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    is_etag_match = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        F.concat(F.lit("W/"), stored_etag)
    )
    return (
        F.when(F.isnull("url") | F.isnull("date"), "incomplete")
        .when(response.isNull(), "no_response")
        .when(is_same_algorithm & (digest != stored_digest), "digest_mismatch")
        .when(
            etag.isNotNull(),
            F.when(is_etag_match, "resolved").otherwise("etag_mismatch"),
        )
        .when(
            last_modified.isNotNull(),
            F.when(last_modified == stored_last_modified, "resolved").otherwise(
                "date_mismatch"
            ),
        )
        .when(stored_etag.isNull() & stored_last_modified.isNull(), "no_validator")
        .otherwise("resolved")
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers that the revisit does not overwrite, followed by the revisit's allowed headers."""
    stored_headers, revisit_headers = F.coalesce(stored_headers, F.array()), F.coalesce(
        revisit_headers, F.array()
    )
    connection_options = F.split(
        F.lower(F.array_join(_values(revisit_headers, "connection"), ",")), r"\s*,\s*"
    )
    excluded_names = F.concat(
        connection_options, F.lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS])
    )
    allowed_headers = let(
        excluded_names,
        lambda names: F.filter(
            revisit_headers, lambda new: ~F.array_contains(names, F.lower(new["name"]))
        ),
    )

    def merge(updates: Column) -> Column:
        def is_retained(old: Column) -> Column:
            return ~F.exists(
                updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
            )

        return F.concat(F.filter(stored_headers, is_retained), updates)

    return let(allowed_headers, merge)
