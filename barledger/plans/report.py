"""Report job: render a text report from curated bars without modifying any table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from barledger.operators.report import HEADING, format_report_lines, watchlist_report
from barledger.sources.store import Store


def write_report(store: Store, path: str) -> DataFrame:
    """Write the report to a new directory, as part files ordered by name, and return its lines."""
    lines = format_report_lines(
        watchlist_report(store.curated_bars.read(), store.watchlist.read())
    )
    heading = store.spark.range(1, numPartitions=1).select(posexplode(lit(HEADING)))
    all_lines = lines.select("line_no", "line").union(
        heading.selectExpr(f"pos - {len(HEADING)}", "col")
    )
    all_lines.orderBy("line_no").select("line").write.text(path)
    return lines
