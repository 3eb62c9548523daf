"""Classify captured URLs against the blocklists and allowlists in effect at fetch time.

Timestamped list entries are converted to validity intervals. Each capture is expanded into its
candidate patterns, and an as-of join finds each pattern's latest interval as of the fetch. The
join is an ordered scan over evenly sized partitions, so skew (a host with a third of all captures,
or a pattern with a very long history) adds no cost beyond the row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    call_function,
    col,
    concat,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tillhouse.llm.documents import evaluate_once
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import with_previous_value
from tillhouse.sources.scratch import materialize

# Entry actions in ascending order of tie-break priority.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?)?+"
    r"(\[[0-9A-Fa-f:.]+\]|[^\s/?#:@\[\]]+)(?::\d*)?(?=[/?#]|\s*$)([^?#]*)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[\d.]+)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``(list_name, pattern, action, valid_from, valid_to)`` rows from a list change log.

    Each entry has a ``list_name``, a ``pattern``, one of the ``ACTIONS``, an ``effective_at`` and a
    nullable ``expires_at``. It is valid until it expires or is superseded by the next entry for the
    same list and pattern. ``valid_to`` is exclusive, and null for open-ended intervals. A pattern
    is a domain (including its subdomains) with an optional path (including its subpaths).

    Ties on ``effective_at`` are broken by action priority, then by latest expiry. Entries with a
    null ``effective_at``, an unparseable pattern or an unknown action are ignored. A null
    ``list_name`` is treated as its own list.
    """
    host, path = _parse_host_and_path(col("pattern"))
    action = lower("action")
    expiry = col("expires_at").cast("timestamp")
    priority = array_position(lit(list(ACTIONS)), action)
    ranked_entry = struct(
        priority, expiry.isNull(), expiry.alias("expiry"), action.alias("action")
    )
    changes = (
        entries.filter(
            host.isNotNull() & (priority > 0) & col("effective_at").isNotNull()
        )
        .groupBy(
            "list_name",
            concat(host, path).alias("pattern"),
            col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .agg(F.max(ranked_entry).alias("entry"))
        .withColumn("age", -unix_micros("valid_from"))
    )
    with_next_change = with_previous_value(
        changes, ["list_name", "pattern"], ["age"], col("age"), "next_age"
    )
    valid_to = least(timestamp_micros(-col("next_age")), "entry.expiry")
    is_nonempty = valid_to.isNull() | (valid_to > col("valid_from"))
    return with_next_change.filter(
        is_nonempty & (col("entry.action") != "remove")
    ).select(
        "list_name", "pattern", "entry.action", "valid_from", valid_to.alias("valid_to")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(row, verdict, entry)`` for each capture, based on its ``url`` and ``fetched_at``.

    Matching intervals active at fetch time are ranked by longest domain, longest path, block over
    allow, then greatest list name. The top match is returned as ``entry``, with a verdict of
    ``blocked`` or ``allowed``. Without a match, the verdict is ``invalid_url`` if the URL is null
    or has no host, ``undated`` if the fetch time is null, and otherwise ``unlisted``, including
    when the lists are empty. Hosts match case-insensitively and paths match on whole segments.
    Duplicate rows are preserved and get the same verdict.
    """
    capture = struct("url", col("fetched_at").cast("timestamp").alias("fetched_at"))
    keyed_rows = captures.select(struct("*").alias("row"), capture.alias("capture"))
    intervals = materialize(build_validity_intervals(entries), "list-intervals")

    pattern = col("entry.pattern")
    precedence = struct(
        length(substring_index(pattern, "/", 1)),
        length(pattern),
        "entry.action",
        "entry",
    )
    best_matches = (
        _match_active_entries(keyed_rows.select("capture").distinct(), intervals)
        .groupBy("capture")
        .agg(F.max(precedence)["entry"].alias("entry"))
    )
    verdict = (
        when(col("entry.action") == "block", "blocked")
        .when(col("entry.action") == "allow", "allowed")
        .when(_parse_host_and_path(col("capture.url"))[0].isNull(), "invalid_url")
        .when(col("capture.fetched_at").isNull(), "undated")
        .otherwise("unlisted")
    )
    joined = keyed_rows.join(
        materialize(best_matches, "list-verdicts"), "capture", "left"
    )
    return joined.select("row", verdict.alias("verdict"), "entry")


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that were allowed or unlisted at fetch time, unchanged."""
    classified = classify_captures(captures, entries)
    return classified.filter(col("verdict").isin("allowed", "unlisted")).select("row.*")


def _match_active_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return ``(capture, entry)`` for each matching interval that is active at fetch time."""
    key_cols = ["list_name", "pattern"]
    patterns = Lookup(
        intervals.select(key_cols).distinct(),
        "pattern",
        labels=F.max(size(split(substring_index("pattern", "/", 1), r"\."))),
        segments=F.max(size(split("pattern", "/"))),
    )
    max_labels, max_segments = (
        patterns.measured[name] or 1 for name in ("labels", "segments")
    )
    host, path = _parse_host_and_path(col("capture.url"))
    candidates = (
        captures.filter(col("capture.fetched_at").isNotNull())
        .select(
            "capture", inline(array(struct(host.alias("host"), path.alias("path"))))
        )
        .withColumn("domain", explode(_domain_suffixes(col("host"), max_labels)))
        .withColumn("folder", explode(_path_prefixes(col("path"), max_segments)))
        .select("capture", concat("domain", "folder").alias("pattern"))
    )
    fetches = materialize(patterns.join(candidates), "listed-fetches")
    timeline = fetches.withColumn("at", col("capture.fetched_at")).unionByName(
        intervals.select(
            *key_cols, col("valid_from").alias("at"), struct("*").alias("entry")
        ),
        allowMissingColumns=True,
    )
    # Interval rows have a null capture, so they sort before fetches with the same timestamp.
    interval_start = when(col("entry").isNotNull(), struct("at", "entry"))
    as_of = with_previous_value(
        timeline, key_cols, ["at", "capture"], interval_start, "latest"
    )
    valid_to = col("latest.entry.valid_to")
    is_active = col("latest").isNotNull() & (valid_to.isNull() | (col("at") < valid_to))
    return as_of.filter(col("capture").isNotNull() & is_active).select(
        "capture", "latest.entry"
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lowercase host (null if missing) and the path without trailing slashes."""
    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*."))
    path = rtrim(regexp_extract(url, _URL_PATTERN, 2), lit("/ \t\r\n"))
    return nullif(host, lit("")), path


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host's suffixes of 1 to ``max_labels`` labels.

    Longer suffixes cannot match any pattern. IP addresses have no parent domains and stay whole.
    """

    def build_suffixes(labels: Column) -> Column:
        depths = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(
            depths, lambda depth: array_join(F.slice(labels, -depth, depth), ".")
        )

    return when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).when(
        host.isNotNull(), evaluate_once(split(host, r"\."), build_suffixes)
    )


def _path_prefixes(path: Column, max_segments: int) -> Column:
    """Return up to ``max_segments`` whole-segment prefixes, starting with the empty path."""
    depths = sequence(lit(1), least(size(split(path, "/")), lit(max_segments)))
    return transform(
        depths, lambda depth: call_function("substring_index", path, lit("/"), depth)
    )
