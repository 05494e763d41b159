"""Small synthetic test corpora, including edge-case rows."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row count size fingerprint first removed toxic taken place host part".split()
)

_SYLLABLES = "an ble ché er ing kö lu mi ña os pra que ro sti th va wé zu".split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, duplicates and unusual characters."""
    return [
        (None, generate_text(901)),
        (None, None),
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c\n"),
        (903, "x"),
        (904, generate_text(904)),
        (904, generate_text(904)),
        (904, generate_text(905)),
        (2**63 - 1, " Two WORDS É😀 \x00\x1c  "),
        (-(2**63), generate_text(906, 40_000)),
        (907, "long" * 50_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with operators' internal ones."""
    extra_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(list(rows), schema).select("*", *extra_cols)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
