"""Small test corpora. All texts, languages and addresses are synthetic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ta te ti ka ke ki ma me mi na ne ni",
    "bb": "tor dor bor gun dun bun sch ung ter ma",
    "cc": "é lè oui eau qui là ré ti ne su",
    "unknown": "xy zw qj vp фж ыщ",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "identity row salt salts serial digest text_hash version hash slot depth prefix shard_id "
    "document origin rank lane position kept count size payload fingerprint vector cell score ids"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "It's  9.5, isn't it?! We'll see:\n\n  two   spaces \n",
    "ΣΑΣ İstanbul e\u0301 \u0301 Å\u212b 漢字かな 🙂🙂 \U0001d518",
    "a\u00a0 b \u00a0c \u2003 d\u0085 \u3000e \x1c f\x1f\x00 g\r\nh\x0b\x0c",
    "<|endoftext|> and<|startoftext|>.",
    "a" * 3001 + " " * 700 + "=" * 999 + "ab" * 400,
]


def generate_text(seed: Hashable, num_words: int, lang: str = "aa") -> str:
    """Generate one line of ``num_words`` words in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, marker: Hashable = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    words = text.split(" ")
    return " ".join(
        f"new{marker}at{i}" if i in positions else word for i, word in enumerate(words)
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame, padding short records with nulls and adding conflicting columns."""
    padded_records = [(*record, None, None)[:4] for record in records]
    return add_conflicting_columns(
        spark.createDataFrame(padded_records, DOCUMENTS_SCHEMA).coalesce(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
