"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

Doc = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "a",
    "nul\x00inside",
    "It's THEY'LL  ''s 'tis 'S\t\r\n end  ",
    "ÉCOLE école Straße ΟΔΟΣ İ é ́x",
    "日本語　の 文章 🙂🙂 １２３ ½  x  y\u0085z",
    "before <|endoftext|> after<|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endof",
    "text|> " + "x" * 3000,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "text_hash",
    "_facts",
    "_VALUE",
    "row",
    "line",
    "keep",
    "node",
    "positions",
    "count",
    "a.b `c`",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Return documents with edge-case texts, a duplicated long text, and null, negative, huge and duplicate ids."""
    multiline_text = "\n".join(generate_text(seed, 20) for seed in range(4))
    long_text = "\n".join(generate_text(seed, 9) for seed in range(10, 3000))
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, long_text),
        (9101, long_text),
        (-5, generate_text(5, 70)),
        (2**62, generate_text(5, 70)),
        (9200, multiline_text),
        (9200, multiline_text),
        (9200, multiline_text + "\n" + generate_text(6, 60)),
        (9201, multiline_text),
        (9201, multiline_text),
        (None, multiline_text),
        (None, generate_text(7, 60)),
        (None, generate_text(7, 60) + "\nsecond"),
        (None, None),
    ]


def create_corpus_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a multi-partition DataFrame of the documents, with ``CONFLICTING_COLUMNS`` as passthrough columns."""
    df = table(spark, docs, "doc_id bigint, text string").repartition(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def check_passthrough_and_collect(result: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the passthrough columns are unchanged, then return the given columns as one tuple per row."""
    rows = result.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]


def in_id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def fold_case(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def verbatim_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(text or ""))


def write_corpus_tables(root: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
