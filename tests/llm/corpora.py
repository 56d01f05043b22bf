"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import airtally.llm

SQL_DIR = Path(airtally.llm.__file__).parent / "sql"


def prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS  ",
    "two words",
    "ÉCOLE école no break space 日本語 😀 é ΟΔΟΣ \x00 \x1f\x85",
    "x" * 20_000,
    "same line\nsame line\n\n \n \nsame line\r\n",
    prose(0, 400_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_of(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    batch = pa.RecordBatch.from_struct_array(
        pa.array(list(rows), pa.struct(to_arrow_schema(spark_schema)))
    )
    return spark.createDataFrame(pa.Table.from_batches([batch]), spark_schema)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential ids starting at 0, followed by `extra_rows`."""
    return table(spark, [*enumerate(texts), *extra_rows], "doc_id long, text string")


def with_extra_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add literal columns whose value is the column name."""
    return df.withColumns({name: F.lit(name) for name in col_names})


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
