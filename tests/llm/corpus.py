"""Small synthetic corpora. All words, names, numbers and credentials in these tests are fictitious."""

import random
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame

from snaphist.session import create_small_df

_UNICODE_TEXT = "Ünï 日本語 \U0001f600 a\xa0b\u2028c \x00 İ \N{KELVIN SIGN}"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "word",
    _UNICODE_TEXT,
    "same",
    "same",
]

_SYLLABLES = "ba ke lo mi nu ra se ti vo za é ñ".split()


def random_text(rng: random.Random, n_words: int) -> str:
    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(random_word() for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to `text`."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_documents_df(
    spark, texts: Iterable[str | None], *extra_columns: str
) -> DataFrame:
    """Build an unordered, multi-partition DataFrame of `texts` with ids 0, 1, ... and any `extra_columns`."""
    return make_documents_df_from_rows(spark, enumerate(texts), *extra_columns)


def make_documents_df_from_rows(
    spark, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    df = create_small_df(
        spark, list(rows)[::-1], "doc_id long, text string"
    ).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in extra_columns))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its component id (the lowest reachable id) and its degree."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {
        node: (component_ids[node], len(neighbours[node])) for node in component_ids
    }


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
