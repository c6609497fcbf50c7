"""Resolve "not modified" revisit records in a web archive to their original content.

When a server answers a conditional request with 304, a crawler writes a WARC revisit record with no
payload. The payload comes from the latest prior full response for the same URL, provided their
validators match. The headers come from that response, updated by the 304 (RFC 9111, 3.2
and 4.3.4).

Input records have the following columns, all but the last two of which are WARC header fields:
`record_id`, `warc_type`, `target_uri`, `warc_date` (a timestamp), `profile`, `truncated`,
`http_head` (the status line and header lines) and `payload`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import period_index
from voltloom.llm.corpus import deduplicate_by_key
from voltloom.llm.expressions import let
from voltloom.llm.web import (
    canonicalize_url,
    parse_header_fields,
    get_header_values,
    parse_status_code,
)
from voltloom.operators.joins import lookup
from voltloom.sources.scratch import checkpointed

# Connection-specific headers, dropped from both responses.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)
# Headers that describe the archived payload. A 304 must not override them.
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)
BLOCK_DURATION = timedelta(hours=1)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, with one of these `outcome` values:

    - `resolved`: `headers` and `payload` hold the reconstructed response;
    - `validator_mismatch`: the latest prior response is a different version of the page;
    - `no_common_validator`: only one of the two has validators, or their validator types differ;
    - `no_earlier_response`: no prior response exists, or the revisit has no date or usable URL.

    The other columns are `record_id`, `target_uri`, `canonical_url`, `warc_date`, and the matched
    response's `original_id` and `original_date`. That response must be strictly earlier, have
    status 200 and not be truncated; its payload may be null or empty. Timestamp ties are broken by
    the greatest record id, and duplicate responses by the greatest payload. Duplicate revisits each
    produce a row. Other records and columns are ignored.

    The as-of join uses only record metadata. Payloads are shuffled once, for the final join.
    """
    warc_type = F.lower("warc_type")
    status = parse_status_code("http_head")
    is_full = (warc_type == "response") & (status == 200) & F.col("truncated").isNull()
    not_modified = F.coalesce(
        F.col("profile").endswith("/server-not-modified"), status == 304
    )
    metadata_cols = ["record_id", "target_uri", "warc_date", "http_head"]
    key_fields = F.struct(*metadata_cols, "warc_type", F.unix_micros("warc_date"))
    join_key = F.unhex(F.md5(F.to_json(key_fields))).alias("key")

    metadata = checkpointed(
        records.where(is_full | (warc_type == "revisit") & not_modified).select(
            *metadata_cols,
            join_key,
            canonicalize_url("target_uri").alias("canonical_url"),
            (warc_type == "response").alias("is_full"),
        )
    )
    revisits = lookup(
        metadata.where(~F.col("is_full")),
        _find_latest_prior_responses(metadata),
        ["canonical_url", "warc_date"],
    )
    revisits = revisits.withColumns(
        {
            "stored": parse_header_fields("original.http_head"),
            "fresh": parse_header_fields("http_head"),
        }
    )
    stored_headers = F.col("stored")
    new_headers = F.coalesce("fresh", F.array())
    is_resolved = F.col("outcome") == "resolved"
    outcome = F.when(stored_headers.isNull(), "no_earlier_response").otherwise(
        _check_validators(stored_headers, new_headers)
    )
    classified_revisits = revisits.withColumn("outcome", outcome).select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.warc_date").alias("original_date"),
        F.when(is_resolved, _merge_headers(stored_headers, new_headers)).alias(
            "headers"
        ),
        # Unresolved revisits keep their own key, which matches no payload and avoids null-key skew.
        F.when(is_resolved, F.col("original.key")).otherwise(F.col("key")).alias("key"),
    )
    payloads = deduplicate_by_key(
        records.where(is_full).select(join_key, "payload"), "key", "payload"
    )
    return classified_revisits.join(payloads, "key", "left").drop("key")


def _find_latest_prior_responses(metadata: DataFrame) -> DataFrame:
    """Return the latest prior response, as `original`, for each revisit URL and timestamp.

    Records may be heavily skewed by URL. They are therefore aggregated per timestamp and windowed
    within time blocks, so the window over a URL's full history sees only one response per block.
    """
    url = "canonical_url"
    block = period_index("warc_date", BLOCK_DURATION).alias("block")
    response = F.when(
        F.col("is_full"), F.struct("warc_date", "record_id", "key", "http_head")
    )
    per_timestamp = (
        metadata.dropna(subset=[url, "warc_date"])
        .groupBy(url, block, "warc_date")
        .agg(F.max(response).alias("response"), F.bool_and("is_full").alias("unasked"))
    )

    def get_prior_response(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("response").over(window.rowsBetween(Window.unboundedPreceding, -1))

    per_block = per_timestamp.groupBy(url, "block").agg(
        F.max("response").alias("response")
    )
    prior_block_responses = per_block.select(
        url, "block", get_prior_response("block", url).alias("carried")
    )
    return (
        per_timestamp.withColumn(
            "within", get_prior_response("warc_date", url, "block")
        )
        .where(~F.col("unasked"))
        .join(prior_block_responses, [url, "block"])
        .select(url, "warc_date", F.coalesce("within", "carried").alias("original"))
    )


def _check_validators(stored_headers: Column, new_headers: Column) -> Column:
    """Return the outcome of comparing ETag if both responses have one, otherwise Last-Modified.

    If neither has any validator, the revisit resolves. A strong ETag in the 304 requires the same
    strong ETag; a weak one also matches its strong form.
    """
    (old_etag, new_etag), (old_date, new_date) = (
        [
            F.get(get_header_values(headers, name), 0)
            for headers in (stored_headers, new_headers)
        ]
        for name in ("etag", "last-modified")
    )
    is_match = F.coalesce(
        (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag)),
        new_date == old_date,
        F.when(F.coalesce(old_etag, new_etag, old_date, new_date).isNull(), True),
    )
    outcome = F.when(is_match, "resolved").when(~is_match, "validator_mismatch")
    return outcome.otherwise("no_common_validator")


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Apply the 304's allowed header updates, each replacing all stored headers of that name."""
    allowed_updates = F.filter(
        _drop_hop_by_hop_headers(new_headers),
        lambda h: ~h["name"].isin(*PAYLOAD_HEADERS),
    )
    return let(
        allowed_updates,
        lambda updates: F.concat(
            _drop_headers(_drop_hop_by_hop_headers(stored_headers), updates["name"]),
            updates,
        ),
    )


def _drop_hop_by_hop_headers(headers: Column) -> Column:
    connection_options = F.split(
        F.lower(F.array_join(get_header_values(headers, "connection"), ",")), r"[\s,]+"
    )
    return _drop_headers(
        headers, F.concat(F.lit(list(HOP_BY_HOP_HEADERS)), connection_options)
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    return let(
        names,
        lambda excluded: F.filter(
            headers, lambda h: ~F.array_contains(excluded, h["name"])
        ),
    )
