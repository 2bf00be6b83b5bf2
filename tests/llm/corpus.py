"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de ki lo mu na pe ri so tu"

# Synthetic edge cases: empty, blank, unusual whitespace, non-Latin and deliberately malformed text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\r\n",
    "no\u00a0break \u2003em\u3000space\u0085 \u00a0 \n\u2028 x\x1c\x1f y",
    "It's 1234567 o'clock; they'LL say: don't!!  \n\n  Él, İ. ǅ, ß, ẞ. É. E\u0301. ΟΔΟΣ.",
    "日本語のテキスト 😀😀 مرحبا क\u093c. Привет, мир.",
    "\x00 nul\x00 � <|endoftext|> ... ,,, a.b,c. x,",
]

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score lang_pred size target copies taken n_words n_removed spans kept component_id text_key "
    "row count bucket position plan ids digest tree _fields _doc_id _spans _size _plan _nth _copy "
    "_dropped _right__doc_id"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows``, spread across a few partitions."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, syllables: str = SYLLABLES) -> str:
    """Generate sentences of random synthetic words."""
    choices = syllables.split()
    words = ("".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words))
    return "".join(
        word + rng.choice([" "] * 8 + [". ", ".\n"]) for word in words
    ).rstrip()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
