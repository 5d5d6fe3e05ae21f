"""Parameters shared by the model build and the lookup."""

from __future__ import annotations

from dataclasses import dataclass

# Defaults of the model build and the lookup: longest phrase in words, minimum
# phrase count, next words kept per context, suggestions per lookup, shortest
# keyword that is looked up, and the sentence delimiter.
MAX_N = 5
MIN_COUNT = 2
TOP_K = 10
SUGGESTIONS = 10
MIN_LENGTH = 0
DELIMITER = "."


@dataclass(frozen=True)
class ModelParams:
    """How a model is built from a corpus.

    max_n: longest phrase in words (phrases have 2..max_n words).
    min_count: phrases seen fewer times are dropped before the top-k cut.
    top_k: next words kept per context.
    drop_leading_blank: when true, a sentence that starts with a non-letter
        does not get an empty first token, so its opening phrases count once.
    """

    max_n: int = MAX_N
    min_count: int = MIN_COUNT
    top_k: int = TOP_K
    drop_leading_blank: bool = False

    def __post_init__(self) -> None:
        if self.top_k < 1:
            raise ValueError("top_k must be at least 1")
