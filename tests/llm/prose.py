"""Synthetic text generation and small DataFrame helpers for the corpus tests."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barledger.llm.rows import BROADCAST_BYTES_SETTING
from barledger.scaling.hot_keys import HOT_KEY_ROWS_SETTING

# These settings force a small corpus through the code paths used for large inputs.
LARGE_INPUT_CONF = {
    HOT_KEY_ROWS_SETTING: "12",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

SYLLABLES = "ba ke li mo nu pra ste gor win tha fel dri son cu ver al".split()


class TextGenerator:
    """Samples synthetic words from a Zipf-like distribution."""

    def __init__(self, seed: int = 0, syllables: Sequence[str] = SYLLABLES):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(w) for n in (1, 2, 3) for w in product(syllables, repeat=n)
        ]
        self._weights = list(
            accumulate(1 / (rank + 2) for rank in range(len(self.vocabulary)))
        )

    def words(self, num_words: int) -> list[str]:
        return self.random.choices(
            self.vocabulary, cum_weights=self._weights, k=num_words
        )

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def altered(self, text: str, num_changes: int) -> str:
        """Return the text with ``num_changes`` randomly chosen words replaced."""
        words = text.split()
        for index in self.random.sample(range(len(words)), num_changes):
            words[index] = self.random.choice(self.vocabulary) + "x"
        return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with operators' internal columns or require quoting."""
    names = [
        "row",
        "key",
        "id",
        "size",
        "count",
        "salt",
        "block",
        "position",
        "a.b",
        *extra_names,
    ]
    return df.select(
        "*", *[lit("clutter").alias(n) for n in names if n not in df.columns]
    )


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_component_ids(
    ids: Sequence[Hashable], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum non-null id in each node's connected component. Edges are index pairs."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
