"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyfold.llm.tokens import DEFAULT_VOCABULARY

# The operators' internal and output column names, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "line lines place term node score kept n_lines spans verdict row doc a.b".split()
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and conflicting column names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(table).withColumns(extra_columns)


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to texts, adding duplicate-ID and null-ID rows that must not affect results."""
    return [
        *reversed(list(enumerate(texts))),
        (0, texts[0]),
        (1, None),
        (None, texts[0]),
    ]


def prose(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random()):x}" for _ in range(n_words))


def apply_random_edits(
    rng: random.Random, items: Sequence, n_edits: int, alphabet: Sequence
) -> list:
    """Return a copy of ``items`` with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(n_edits):
        index = rng.randint(0, len(items))
        n_removed, n_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[index : index + n_removed] = rng.choices(alphabet, k=n_added)
    return items


def components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [find_root(node) for node in range(n_nodes)]


def load_tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: list[str | None], name: str = DEFAULT_VOCABULARY
) -> list[list[int]]:
    encodings = load_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, sorted by the first column."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()
