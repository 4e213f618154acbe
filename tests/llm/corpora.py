"""Small test corpora. All texts, names and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi na pu ri so ta".split(),
    "bb": "ber dän fel gor hüt schi wen zug".split(),
    "cc": "да ле мо ни ра су ти же".split(),
}

# Names that operators use for their output or temporary columns.
CLASHING_NAMES = """
    score shard slot size token_ids licenses spans kept node root digest row doc words weight
    _fields _key _group _digest _winner _place _class _leak _opening _rows_before
""".split()


def words(seed: object, n_words: int, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def make_prose(seed: object, n_words: int, language: str = "aa") -> str:
    return " ".join(words(seed, n_words, language))


def table(spark, rows, columns=("doc_id", "text")) -> DataFrame:
    """Create a multi-partition DataFrame with one long column followed by string columns."""
    schema = pa.schema(
        [(columns[0], pa.int64()), *((name, pa.string()) for name in columns[1:])]
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def make_documents(spark, texts) -> DataFrame:
    return table(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


EDGE_CASE_ROWS = [
    (1, None, "aa"),
    (2, "", None),
    (3, " \n\t ", "aa"),
    (4, "12 345 !!!", "bb"),
    (5, make_prose("repeated", 30), "aa"),
    (5, make_prose("repeated", 30), "aa"),
    (5, make_prose("same id", 30, "bb"), "bb"),
    (None, make_prose("repeated", 30), None),
    (None, make_prose("no id", 30), "aa"),
    (-(2**63), make_prose("long", 60_000), "aa"),
    (2**63 - 1, "x" * 100_000 + " 😀 \x00 " + "7" * 100_000, None),
]


def make_edge_case_documents(spark) -> DataFrame:
    """Create documents with nulls, blanks, duplicates, very long texts and clashing column names."""
    docs = table(spark, EDGE_CASE_ROWS, ("doc_id", "text", "lang"))
    return docs.withColumns({name: F.lit("theirs") for name in CLASHING_NAMES})
