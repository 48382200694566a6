"""Small synthetic corpora for tests."""

import base64
import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.llm.jobs import MULTILINGUAL_VOCABULARY
from hangarlake.llm.pretokens import PRETOKEN_PATTERN
from hangarlake.llm.vocabulary import Vocabulary, load_vocabulary
from tests.lakes import create_arrow_table, create_df, rows_of

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b block bucket component count features fingerprint json kept learnt_from length level message n_tokens part"
    " predicted problems quality rank row_key score shard size start strength text_hash token_ids valid _route"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's   they'll WE'VE i'd 'tis  \n\n  done. ",
    "nul\x00 and \x1c\x1d separators \x85 next\xa0line   em 　wide   ",
    "naïve café ÉTÉ ß İ é Привет мир 你好，世界 ٣٤٥ ①② 👩‍👩‍👧 𝔘𝔫𝔦",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>\n<|endoftext",
    "1234567890 3.14 -0x1F ...!!! ??? ---- ======",
    "a" * 5001,
    "ab" * 3000 + " " * 1001 + "\n" * 300,
]


def generate_prose(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ta re mi on el su ka lo in ver".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    return " ".join(
        f"{' '.join(words[start : start + 11]).capitalize()}."
        for start in range(0, num_words, 11)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = generate_prose(rng.randrange(10**6), 1).lower()[:-1]
    return " ".join(words)


def make_edge_case_docs() -> list[tuple]:
    """Return documents covering edge-case texts, a very long text, duplicate rows, duplicate texts and a null ID."""
    extra_docs = [
        (100, generate_prose(1, 60_000)),
        (101, "same row"),
        (101, "same row"),
        (-(2**63), "same row"),
        (None, "no id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_docs]


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose name collisions in operators."""
    df = create_df(spark, rows, ddl).repartition(3)
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def write_corpus(data_dir: Path, **tables: tuple[Iterable[tuple], str]) -> str:
    for name, (rows, ddl) in tables.items():
        pq.write_table(create_arrow_table(rows, ddl), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def assert_matches_corpus_sql(
    result: DataFrame, query: str, data_dir: str, name: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(f"create view {name} as from '{data_dir}/{name}.parquet'")
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert sort_rows(rows_of(result)) == sort_rows(expected.fetchall())


@cache
def vocabulary(name: str = MULTILINGUAL_VOCABULARY) -> Vocabulary:
    return load_vocabulary(name)


@cache
def library_encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
