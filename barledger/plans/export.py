"""Export curated bars as CSV for downstream consumers, with a manifest of the output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.frames import sql
from barledger.schemas import BAR_TYPES, INT, MEASURE_TYPES, build_struct_type
from barledger.sources.store import Store
from barledger.sources.tables import read_parquet

EXPORTED_TYPES = BAR_TYPES | MEASURE_TYPES

# Symbols are stored verbatim, so whitespace must be preserved and values may span multiple lines.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _summarise_bars(store: Store, path: str) -> DataFrame:
    """Export CSV partitioned by year to ``<path>/bars``, then write and return ``<path>/manifest``.

    The manifest is computed by reading the exported files back. It has one row per provider and
    year, marked ``verified`` if the checksum of the exported values matches the stored data.
    """
    bars = store.curated_bars.read().selectExpr(
        *EXPORTED_TYPES, "year(trading_date) AS year"
    )
    bars.write.partitionBy("year").options(**CSV_OPTIONS).csv(f"{path}/bars")
    reader = store.spark.read.schema(build_struct_type(dict(EXPORTED_TYPES, year=INT)))
    export_summary = _summary(reader.options(**CSV_OPTIONS).csv(f"{path}/bars"))

    stored_checksums = _summary(bars).selectExpr(
        "provider", "year", "checksum AS stored_checksum"
    )
    manifest = (
        export_summary.join(stored_checksums, ["provider", "year"], "full")
        .withColumn("verified", expr("checksum <=> stored_checksum"))
        .drop("checksum", "stored_checksum")
    )
    manifest.write.parquet(f"{path}/manifest")
    return read_parquet(store.spark, [f"{path}/manifest"], manifest.schema)


def _summary(bars: DataFrame) -> DataFrame:
    return bars.groupBy("provider", "year").agg(
        *sql(
            "count(*) AS bars",
            "min(trading_date) AS first_date",
            "max(trading_date) AS last_date",
            f"bit_xor(xxhash64({', '.join(EXPORTED_TYPES)})) AS checksum",
        )
    )
