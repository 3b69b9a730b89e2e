"""Remove boilerplate lines that repeat across many pages of the same host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    isnull,
    lit,
    nvl,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from barledger.functions.frames import sql
from barledger.llm.rows import broadcast_if_small, row_key, unwrap_row, wrap_row
from barledger.scaling.hot_keys import salted_join
from barledger.sources.scratch import materialize, workspace

WHITE_SPACE = " \t\r\v\f"


def remove_boilerplate_lines(
    pages: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "host",
    max_ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Remove boilerplate from each row's text, and add ``n_lines`` and ``n_lines_removed``.

    A line is boilerplate for a host if it appears in more than ``max_ratio`` of the host's pages
    and in at least ``min_pages``, which protects small sites. It is removed from all pages of that
    host only. Lines are split on line feeds and compared by a 64-bit hash after trimming
    whitespace. The remaining lines keep their order and exact bytes.

    A line counts once per page, and duplicate rows count as separate pages. Blank lines are never
    removed. Null and empty texts count as pages and are left unchanged. Rows with a null host are
    treated as one host, and ids may be null. Texts are never truncated. Empty input returns an
    empty result.
    """
    page_key = row_key(id_column, host_column, text_column)
    hashed = pages.select(
        page_key.alias("page"),
        xxhash64(host_column).alias("host"),
        transform(_split_lines(col(text_column)), _line_hash).alias("lines"),
    )
    with workspace(pages.sparkSession, "lines") as checkpoint:
        hashed = checkpoint(hashed, "hashed")
        hosts = checkpoint(
            hashed.groupBy("host").agg(*sql("count(*) AS total")), "hosts"
        )
        boilerplate = checkpoint(
            _find_boilerplate(hashed, hosts, max_ratio, min_pages), "boilerplate"
        )
        removals = materialize(_find_lines_to_remove(hashed, boilerplate), "cuts")

    joined = wrap_row(pages, page=page_key).join(
        broadcast_if_small(removals), "page", "left"
    )
    text = col("row")[text_column].cast("string")
    joined = joined.withColumn("lines", _split_lines(text))
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "cut")
    cleaned = array_join(
        transform(retained_positions, lambda pos: col("lines")[pos]), "\n"
    )
    return unwrap_row(
        joined,
        **{text_column: when(isnull("cut"), text).otherwise(cleaned)},
        n_lines=when(text != "", size("lines")).otherwise(0).cast("long"),
        n_lines_removed=nvl(array_size("cut"), lit(0)).cast("long"),
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(WHITE_SPACE))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate(
    hashed: DataFrame, hosts: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``(host, line)`` pairs to remove. Each task shuffles one count per pair."""
    lines = hashed.selectExpr(
        "host", "explode(array_compact(array_distinct(lines))) AS line"
    )
    frequent_lines = (
        lines.groupBy("host", "line").count().filter(col("count") >= min_pages)
    )
    with_totals = salted_join(
        frequent_lines, hosts, ["host"], spread_by="line", measure=hashed
    )
    return with_totals.filter(col("count") / col("total") > max_ratio).select(
        "host", "line"
    )


def _find_lines_to_remove(hashed: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Collect the positions of boilerplate lines into ``cut``, for each page that has any."""
    lines = hashed.selectExpr("page", "host", "posexplode(lines) AS (place, line)")
    lines = lines.dropna(subset="line")
    matched = salted_join(
        lines, boilerplate, ["host", "line"], spread_by="page", how="left_semi"
    )
    return matched.groupBy("page").agg(collect_set("place").alias("cut"))
