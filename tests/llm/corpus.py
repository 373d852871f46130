"""Helpers for building small test corpora. All texts and addresses are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slotwise.llm.words import WORD_PATTERN
from tests.building import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id content digest node row keys cut size draw copies kept score label measured start length "
    "offset ids target weight whole n_words class_id docs matches first original col a.b x`y"
).split()

_SYLLABLES = "ka lo mi nu pe ra so ti va we ber dan fel gor hin".split()


def prose(seed: object, words: int, syllables: Sequence[str] = _SYLLABLES) -> str:
    """Generate text of random pseudo-words. Texts with different seeds share no long passage."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: object, words: int) -> str:
    """Generate synthetic low-quality text by appending symbols to every word."""
    return " ".join(
        word + "#$%&"[len(word) % 4] * 3 for word in prose(seed, words).split()
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  leading\tand\r\ntrailing \n",
    "no break here\x1c \x00 \x85",
    "İstanbul ΣΊΣΥΦΟΣ straße J̌. é 漢字かな 😀👍🏽 \U0010ffff",
    "It's 3.14, isn't it?! <|endoftext|> A.B., x<|endoftext|>y. ...",
    "1234 --- $$$",
]


# Tokenizer edge cases: whitespace runs, punctuation, special tokens, contractions and rare scripts.
_EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000\ufeff\ufffd.,'-=<_19aaeinrstTéßяж漢字😀",
    *[
        "    ",
        " the",
        "ing",
        "'s",
        "'re",
        "<s>",
        "<0x41>",
        "<unk>",
        "<|endoftext|>",
        "e\u0301",
    ],
]
EDGE_CASE_TEXT_STRATEGY = (
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    | st.text()
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    full_rows = [
        (*row, *(None, "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, full_rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def to_string_array(*values: str) -> pa.Array:
    return pa.array(values, pa.string())


def brute_force_components(
    items: Mapping[int, object], are_linked: Callable
) -> dict[int, tuple]:
    """Compare all pairs to get each id's degree and the minimum id in its connected component."""
    neighbors = {node: set() for node in items}
    for left, right in combinations(items, 2):
        if are_linked(items[left], items[right]):
            neighbors[left].add(right)
            neighbors[right].add(left)
    components = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = (len(neighbors[node]), root)
                stack.extend(neighbors[node])
    return components
