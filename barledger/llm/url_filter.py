"""Allow or block URLs by rules on their hosts and paths, with built-in functions only.

Each URL is expanded into the *expressions* that a rule could equal: a suffix of its host followed
by a prefix of its path. These meet the rules in an equi-join on the first four bytes of their
SHA-256 digests, and the whole digest confirms a match. No URL is held against every rule.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    left,
    length,
    lit,
    nvl,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    unhex,
    xxhash64,
)

from barledger.llm.rows import broadcast_if_small, fits_broadcast, unwrap_row, wrap_row
from barledger.scaling.hot_keys import salted_join
from barledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

PREFIX_BYTES = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z in lower case."""
    return _ascii_lower(regexp_extract(_text(url), HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``."""
    return regexp_extract(_text(url), HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``, and may be of any size. A rule
    fits its host and all subdomains, if the URL's path starts with its own. The rule whose host and
    path together are longest wins; of equally long ones a block, and then the longer host. Where
    none fits, ``rule`` is null and the verdict is the ``default``.

    A URL that is null or has no ``://`` has an empty host and path, and fits no rule. A port or a
    user name is part of the host. A rule's null path is an empty one, which fits every path, and a
    rule without a host or a verdict is ignored. Repeated rules count once, repeated pages are each
    judged, and empty tables are allowed on either side.
    """
    rules = _normalise_rules(rules)
    url = col(url_column)
    located = wrap_row(pages, host=url_host(url), path=url_path(url))
    # There are only as many shapes as there are lengths of hosts and paths among the rules.
    depths, lengths = rules.select(
        collect_set(size(split("host", r"\."))), collect_set(length("path"))
    ).first()
    # URLs that differ only beyond the reach of every rule are judged together.
    located = located.withColumns(
        {
            "site": substring_index("host", ".", -max(depths, default=0)),
            "section": left("path", lit(max(lengths, default=0))),
        }
    )
    places = located.select("site", "section").distinct()
    winners = materialize(
        _select_best_rules(_build_lookup_keys(places, depths, lengths), rules),
        "verdicts",
    )
    if fits_broadcast(winners):
        judged = located.join(broadcast(winners), ["site", "section"], "left")
    else:
        spread = located.withColumn("spread", xxhash64(to_json("row")))
        judged = salted_join(
            spread, winners, ["site", "section"], spread_by="spread", how="left"
        )
    return unwrap_row(
        judged,
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=nvl("verdict", lit(default)),
    )


def _text(value: Column) -> Column:
    return nvl(value.cast("string"), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(_text(col("host")))
    path = _text(col("path"))
    rules = rules.select(
        host.alias("host"), path.alias("path"), col("verdict").cast("string")
    )
    return rules.filter("host != '' AND verdict IS NOT NULL").distinct()


def _with_digest(rows: DataFrame, host: Column, path: Column, name: str) -> DataFrame:
    # No URL's host or path holds a "#", so it keeps the two apart.
    digested = rows.withColumn(name, unhex(sha2(concat_ws("#", host, path), 256)))
    return digested.withColumn("prefix", substring(name, 1, PREFIX_BYTES))


def _build_lookup_keys(
    places: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """The digests of each host suffix of one of these depths, with each such path prefix."""

    def up_to(values: list[int], limit: Column) -> Column:
        return explode(
            F.filter(lit(values).cast("array<int>"), lambda value: value <= limit)
        )

    expanded = places.withColumn("depth", up_to(depths, size(split("site", r"\."))))
    expanded = expanded.withColumn("length", up_to(lengths, length("section")))
    host = expr("substring_index(site, '.', -depth)")
    path = left("section", "length")
    return _with_digest(expanded, host, path, "digest")


def _select_best_rules(expressions: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding ``rule`` and ``verdict`` of each place that any rule fits."""
    rules = broadcast_if_small(
        _with_digest(rules, col("host"), col("path"), "rule_digest")
    )
    candidates = salted_join(expressions, rules, ["prefix"], spread_by="site")
    precedence = struct(
        length(concat("host", "path")),
        col("verdict") == BLOCK,
        length("host"),
        concat("host", "path").alias("rule"),
        "verdict",
    )
    confirmed = candidates.filter("digest = rule_digest").groupBy("site", "section")
    best = confirmed.agg(F.max(precedence).alias("best"))
    return best.select("site", "section", "best.rule", "best.verdict")
