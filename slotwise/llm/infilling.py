"""Fill-in-the-middle (FIM) transform (Bavarian et al., 2022): move a text's middle span to the end.

Texts are split into *units*, by default words with their leading whitespace. A single full match
of the repeated unit pattern captures every end offset, giving the unit count and both split points
in one pass. Python returns only those three values; sampling, slicing and concatenation run in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring_index,
    when,
)

from slotwise.llm.arrays import to_struct
from slotwise.llm.tasks import over_texts, text_or_empty

WORD_UNIT_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
LINE_UNIT_PATTERN = r"[^\n]*\n|[^\n]+"

# Output formats, named after the order of prefix (P), suffix (S) and middle (M).
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Infilling:
    """Sampling rates, split boundaries and sentinel tokens for the FIM transform.

    ``rate_pct`` percent of texts are transformed, and ``spm_pct`` percent of those use SPM order
    (suffix first). ``unit`` is a regular expression whose consecutive matches must cover any text.
    """

    rate_pct: int = 50
    spm_pct: int = 80
    seed: int = 42
    unit: str = WORD_UNIT_PATTERN
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if not (0 <= self.rate_pct <= 100 and 0 <= self.spm_pct <= 100):
            raise ValueError("percentages must lie between 0 and 100")
        if regex.fullmatch(self.unit, ""):
            raise ValueError("a unit must not be empty")
        if len({*self.marks} - {""}) < 3 or self._marks_overlap():
            raise ValueError(
                "the three marks must differ, and none may overlap itself or another"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The sentinels that precede the prefix, suffix and middle."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def _marks_overlap(self) -> bool:
        """Return whether a spurious sentinel match could start inside any sentinel."""
        return any(
            second.startswith(first[start:]) or first.startswith(second, start)
            for first, second in product(self.marks, repeat=2)
            for start in range(first == second, len(first))
        )


def fill_in_middle(docs: DataFrame, config: Infilling = Infilling()) -> DataFrame:
    """Apply FIM, returning each ``doc_id`` with its unit count ``n``, ``form`` and new ``text``.

    The format and two split points are sampled from the seed and ID alone, so results are the same
    across reruns and duplicate rows. Equal split points give an empty middle. ``prefix_chars`` and
    ``middle_chars`` count code points, and are null for untransformed text.

    A text is unchanged if it contains a sentinel, is empty or has a null ID. Null text is treated
    as empty. Long texts are matched without chunking, using about 100 bytes per unit. Empty input
    returns no rows. Other columns are not read, and no shuffle is needed.
    """
    digest = sha2(concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256)
    first_draw, second_draw, rate_draw, order_draw = (
        conv(digest.substr(start, 8), 16, 10).cast("bigint") for start in (1, 9, 17, 25)
    )
    find_splits = partial(_find_split_points, regex.compile(f"(?>({config.unit}))*"))
    splits = over_texts(
        find_splits, "n bigint, low int, high int", "text", first_draw, second_draw
    )
    with_splits = docs.select(
        "doc_id", text_or_empty().alias("text"), splits.alias("cuts")
    )

    text = col("text")
    low = col("cuts.low")
    high = col("cuts.high")
    is_selected = (rate_draw % 100 < config.rate_pct) & (text != "")
    for sentinel in config.marks:
        is_selected &= ~text.contains(sentinel)
    sampled_form = when(
        is_selected, when(order_draw % 100 < config.spm_pct, SPM).otherwise(PSM)
    )

    form = col("form")
    prefix = lit(config.prefix_mark), left(text, low)
    suffix = lit(config.suffix_mark), substr(text, high + 1)
    middle = lit(config.middle_mark), substr(text, low + 1, high - low)
    return with_splits.withColumn("form", sampled_form.otherwise(PLAIN)).select(
        "doc_id",
        "cuts.n",
        form,
        when(form != PLAIN, low).cast("bigint").alias("prefix_chars"),
        when(form != PLAIN, high - low).cast("bigint").alias("middle_chars"),
        when(form == PSM, concat(*prefix, *suffix, *middle))
        .when(form == SPM, concat(*suffix, *prefix, *middle))
        .otherwise(text)
        .alias("text"),
    )


def restore_text(text: Column, form: Column, config: Infilling = Infilling()) -> Column:
    """Invert :func:`fill_in_middle` using only the transformed text and its format."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.marks

    def between(start: str, end: str) -> Column:
        return substring_index(substring_index(text, end, 1), start, -1)

    middle = substring_index(text, middle_sentinel, -1)
    psm_parts = (
        between(prefix_sentinel, suffix_sentinel),
        middle,
        between(suffix_sentinel, middle_sentinel),
    )
    spm_parts = (
        between(prefix_sentinel, middle_sentinel),
        middle,
        between(suffix_sentinel, prefix_sentinel),
    )
    restored = when(form == PSM, concat(*psm_parts)).when(
        form == SPM, concat(*spm_parts)
    )
    return restored.otherwise(text)


def _find_split_points(
    units: regex.Pattern, texts: pa.Array, *draws: pa.Array
) -> pa.Array:
    splits = []
    draw_columns = (draw.fill_null(0).to_pylist() for draw in draws)
    for text, *row_draws in zip(texts.to_pylist(), *draw_columns, strict=True):
        if (match := units.fullmatch(text)) is None:
            raise ValueError("the pattern of a unit does not cover every text")
        bounds = [0, *match.ends(1)]
        splits.append(
            (len(bounds) - 1, *sorted(bounds[draw % len(bounds)] for draw in row_draws))
        )
    n, low, high = np.array(splits, np.int32).reshape(-1, 3).T
    return to_struct(n=n.astype(np.int64), low=low, high=high)
