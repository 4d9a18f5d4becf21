"""Small synthetic test corpora, with text generated from random syllables."""

import random
from collections.abc import Iterable
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or ing ly sh wh ble".split(),
    "de": "sch ein ung ich keit ver ge be zu ü ö ä ß tz pf heit".split(),
    "es": "ción que os as ado mente ñ í ó ll rr ue ez ja".split(),
}
# Names that the operators use for their internal columns.
CLASHING_NAMES = (
    """row doc digest content row_no start size key node buckets guess label words
    lines peers kept keep_id spans cuts bytes shard first length score unit
    _word _bits _range""".split()
)


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def doc(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, SCHEMA, rows)


def make_docs_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_docs_df(spark, [doc(doc_id, text) for doc_id, text in enumerate(texts)])


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, and duplicate rows and ids."""
    rng = random.Random(5)
    duplicate_row = doc(1_001, generate_text(rng, 60))
    return [
        *[duplicate_row] * 3,
        doc(1_001, generate_text(rng, 45, "de"), "de"),
        doc(None, generate_text(rng, 50)),
        doc(None, generate_text(rng, 50, "es"), "es", None),
        (None,) * 5,
        doc(1_002, None),
        doc(1_003, ""),
        doc(1_004, " \t\n\x0b\x0c\r "),
        doc(1_005, "12 34 -- 56", None),
        doc(-(2**63), "ÉCOLE École x \U0001f600 İ a\x00b é ́ it's", None, None),
        doc(2**63 - 1, generate_text(rng, 60_000), source=""),
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    return docs.withColumns(extra_columns | {"a.b": F.create_map(F.lit("k"), F.lit(1))})


def preserves_columns(result: DataFrame, docs: DataFrame) -> bool:
    """Return whether a filter's result keeps the schema of ``docs`` and the clashing columns' values."""
    values = {tuple(row) for row in result.select(*CLASHING_NAMES).collect()}
    return result.dtypes == docs.dtypes and values == {tuple(CLASHING_NAMES)}


def write_documents(output_dir: Path, rows: Iterable[tuple]) -> str:
    column_types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    records = [dict(zip(COLUMNS, row)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(zip(COLUMNS, column_types)))
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


def read_documents(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=COLUMNS)
    return [tuple(record.values()) for record in table.to_pylist()]


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).fetchall()
