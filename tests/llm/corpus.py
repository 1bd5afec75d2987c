"""Helpers for building small synthetic corpora that cover operator edge cases."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.support import create_dataframe

# Names that the operators use for output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "Score",
        "shard",
        "block",
        "row",
        "fingerprint",
        "length",
        "toxic",
        "secrets",
        "rank",
        "list",
        "a.b",
    ),
    *(
        "_key",
        "_range",
        "_row",
        "_place",
        "_found",
        "_verdict",
        "_identity",
        "_offsets",
    ),
)
_SYLLABLES = "ka lo mi ren tu vas on ei stra ü pe dor".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_texts(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with null, empty, blank, short, non-ASCII and long texts, a duplicate, and a null id."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "Ünï\N{GRINNING FACE}\0cöde \N{IDEOGRAPHIC SPACE}漢字",
        generate_text("long", 70_000),
    ]
    duplicate_row = (first_id - 1, generate_text("repeated", 30))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text("nameless", 30)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text[, source]) rows and add the conflicting columns."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    docs = create_dataframe(
        spark, rows_with_source, "doc_id bigint, text string, source string"
    )
    return with_conflicting_columns(
        docs.withColumns(
            {"lang": lit(None).cast("string"), "n_chars": expr("bigint(len(text))")}
        )
    )


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from (id, embedding) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_dataframe(spark, list(rows), "vec_id bigint, embedding array<double>")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_data_folder(folder: object, **tables: DataFrame) -> str:
    """Write each table as Parquet under `folder` and return the path for the jobs to read."""
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
