"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "th er an sk ol ing st".split(),
    "south": "ción ue ñ ra mi do las".split(),
    "east": "ко ва ни ст ра ми".split(),
}

# Edge cases for code that assumes ASCII prose.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "1234 ... 5",
    "x",
    "Two  spaces,\ta tab,\r\nline ends\n\n and a trailing gap ",
    "it's 'quoted', isn't it?! a.b,c .5 ,x",
    "ÉCOLE Straße İstanbul ΟΔΟΣ. é ́ no  break  wide　 \u0085 end",
    "日本語の文章です。改行\nなし 🙂 👩‍💻",
    "nul\x00inside \x00 \x1c \x7f <|endoftext|> x<|endoftext|>.",
    "w" * 5000,
]


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def sentences(rng: random.Random, count: int, language: str = "north") -> list[str]:
    return [
        " ".join(words(rng, rng.randint(1, 18), language)) + "." for _ in range(count)
    ]


def generate_text(
    rng: random.Random, num_sentences: int = 12, language: str = "north"
) -> str:
    return " ".join(sentences(rng, num_sentences, language))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to `num_edits` words replaced by random words."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), min(num_edits, len(tokens))):
        [tokens[index]] = words(rng, 1)
    return " ".join(tokens)


def create_df(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def create_docs_df(spark: SparkSession, texts) -> DataFrame:
    return create_df(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))
