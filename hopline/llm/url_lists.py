"""Point-in-time filtering of crawled pages against URL blocklists and allowlists.

Domains change owners and sites get cleaned up, so a page must be checked against the list as of its fetch time.
Lists are therefore stored as timestamped entries, ``(list_name, scope, pattern, action, listed_at, expires_at)``:

- ``scope`` defines what ``pattern`` matches: a ``domain`` and its subdomains, a single ``host``, a ``prefix`` of
  whole path segments on a host, or a single ``url``. Schemes, ports, fragments and host case are ignored.
- ``action`` is ``block``, ``allow``, or ``remove``, which only closes the pattern's previous entry on that list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm import urls
from hopline.llm.frames import skew_safe_join, stage
from hopline.operators.ordering import with_sequence_context
from hopline.runtime.storage import keep, temporary_tables

# Both are ordered from lowest to highest precedence.
SCOPES = ("domain", "host", "prefix", "url")
ACTIONS = ("remove", "allow", "block")
# Number of time buckets, each with an equal share of captures. A capture joins only to intervals in its bucket.
PERIODS = 32

_ENTRY_COLUMNS = ("list_name", "scope", "pattern", "action", "valid_from", "valid_to")
_MAX_TIMESTAMP = (1 << 63) - 1


def _precedence(column: str, values: tuple[str, ...]) -> Column:
    return F.array_position(F.lit(list(values)), F.col(column))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to ``(list_name, scope, pattern, action, valid_from, valid_to)`` intervals.

    ``valid_to`` is exclusive, and null for an open-ended interval. An entry is valid until it expires or is
    superseded by a later one with the same list, scope and pattern. Timestamp ties are broken by highest action
    precedence, then latest expiry. Entries without a date, a valid pattern, or a known scope and action are dropped.
    """
    scope = F.lower(F.trim("scope"))
    host = urls.host(F.regexp_replace("pattern", r"^\s*\*\.", ""))
    path_and_query = F.concat(
        F.when(scope.isin("prefix", "url"), urls.path("pattern")).otherwise(""),
        F.when(scope == "url", urls.query("pattern")).otherwise(""),
    )
    normalised = entries.select(
        "list_name",
        scope.alias("scope"),
        F.concat(host, path_and_query).alias("pattern"),
        F.lower(F.trim("action")).alias("action"),
        F.col("listed_at").try_cast("timestamp").alias("valid_from"),
        F.col("expires_at").try_cast("timestamp").alias("expires_at"),
    )
    is_valid = F.col("scope").isin(*SCOPES) & F.col("action").isin(*ACTIONS)
    by_timestamp = normalised.filter(is_valid).groupBy(
        "list_name", "scope", "pattern", "valid_from"
    )
    top_entry = F.max(
        F.struct(
            _precedence("action", ACTIONS),
            F.isnull("expires_at"),
            "expires_at",
            "action",
        )
    )
    changes = stage(by_timestamp.agg(top_entry.alias("entry"))).dropna(
        subset=["pattern", "valid_from"]
    )
    histories = changes.withColumn(
        "history", F.to_json(F.struct("list_name", "scope", "pattern"))
    )
    with_next = with_sequence_context(
        histories, "history", ["valid_from"], ["valid_from"]
    )
    intervals = with_next.selectExpr(
        "*", "entry.action", "least(entry.expires_at, after.valid_from) AS valid_to"
    )
    return intervals.filter(
        "action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    ).select(*_ENTRY_COLUMNS)


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching ``entry`` to each capture, based on its ``url`` and ``fetched_at``.

    Entries active at fetch time are ranked by narrowest scope, then longest pattern, then block over allow, and
    finally by list name, descending. ``entry`` is the top-ranked one, as a struct with the columns of
    :func:`validity_intervals`.

    Captures with no matching entry, host or timestamp are not blocked and have a null ``entry``. All rows, including
    duplicates, and all other columns are preserved; existing ``blocked`` and ``entry`` columns are overwritten. An
    empty list blocks nothing, and empty ``captures`` give an empty result.
    """
    join_keys = ["host", "path", "query", "moment"]
    fetched_micros = F.unix_micros(F.col("fetched_at").try_cast("timestamp"))
    key_exprs = urls.host("url"), urls.path("url"), urls.query("url"), fetched_micros
    keyed = captures.select(F.struct("*"), *key_exprs, F.spark_partition_id()).toDF(
        "row", *join_keys, "origin"
    )
    matches = _match_entries_as_of(keyed.groupBy(*join_keys).count(), entries)
    joined = skew_safe_join(
        keyed, matches.drop("count"), join_keys, ["origin"], "left", counts=matches
    )
    flagged = (
        F.col("row")
        .withField("blocked", F.expr("entry.action <=> 'block'"))
        .withField("entry", F.col("entry"))
    )
    return joined.select(flagged.alias("row")).select("row.*")


@temporary_tables()
def _match_entries_as_of(visits: DataFrame, entries: DataFrame) -> DataFrame:
    """As-of join distinct visits to the highest-precedence entry active at their ``moment``, dropping non-matches."""
    visits = stage(visits).dropna()
    intervals = stage(validity_intervals(entries))
    quantiles = [i / PERIODS for i in range(1, PERIODS)]
    bounds = sorted(
        set(visits.agg(F.percentile_approx("moment", quantiles)).first()[0] or [0])
    )

    def period_sql(column: str) -> str:
        when_clauses = " ".join(
            f"WHEN {column} < {bound}L THEN {index}"
            for index, bound in enumerate(bounds)
        )
        return f"CASE {when_clauses} ELSE {len(bounds)} END"

    ranges = intervals.selectExpr(
        "scope",
        "pattern",
        "struct(*) AS entry",
        "unix_micros(valid_from) AS opens",
        f"coalesce(unix_micros(valid_to), {_MAX_TIMESTAMP}L) - 1 AS closes",
    )
    binned = stage(
        ranges.selectExpr(
            "*",
            f"explode(sequence({period_sql('opens')}, {period_sql('closes')})) AS period",
        )
    )
    probes = visits.selectExpr(
        "*",
        f"{period_sql('moment')} AS period",
        f"inline({_covering_patterns_sql(intervals)})",
    )
    candidates = skew_safe_join(
        probes,
        binned,
        ["scope", "pattern", "period"],
        ["host", "path", "query", "moment"],
    )
    precedence = (
        _precedence("scope", SCOPES),
        F.length("pattern"),
        _precedence("entry.action", ACTIONS),
        "entry",
    )
    active = candidates.filter("moment BETWEEN opens AND closes").groupBy(
        *visits.columns
    )
    return keep(stage(active.agg(F.max(F.struct(*precedence))["entry"].alias("entry"))))


def _covering_patterns_sql(intervals: DataFrame) -> str:
    """Build SQL for the ``(scope, pattern)`` pairs that could match a visit, up to the deepest listed pattern."""
    max_labels, max_segments = intervals.selectExpr(
        "coalesce(max(size(split(pattern, '[.]'))) FILTER (WHERE scope = 'domain'), 1)",
        "coalesce(max(size(split(pattern, '/'))) FILTER (WHERE scope = 'prefix'), 1)",
    ).first()

    def struct_sql(scope: str, pattern: str) -> str:
        return f"named_struct('scope', '{scope}', 'pattern', {pattern})"

    domain = struct_sql("domain", "substring_index(host, '.', -n)")
    prefix = struct_sql("prefix", "host || substring_index(path, '/', n)")
    return f"""concat(
        transform(sequence(1, least(size(split(host, '[.]')), {max_labels})), n -> {domain}),
        transform(sequence(1, least(size(split(path, '/')), {max_segments})), n -> {prefix}),
        array({struct_sql("host", "host")}, {struct_sql("url", "host || path || query")})
    )"""
