"""Count byte-pair encoding (BPE) tokens without materialising token ids.

Each word starts as a linked list with one symbol per byte. A min-heap selects the lowest-ranked adjacent pair
to merge until no mergeable pair remains. The token count is the initial symbol count minus the merge count.
"""

import json
import re
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeline.llm.ragged import Ragged
from gaugeline.llm.tasks import (
    Columns,
    WorkerSingleton,
    sanitise_text,
    with_computed_columns,
)
from gaugeline.llm.tokenizing import (
    TEXT_BYTES_AT_ONCE,
    load_tokenizer,
    read_tokenizer_definition,
    get_word_split_rules,
)
from gaugeline.llm.words import WordCache, split_into_words

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def count_tokens(
    documents: DataFrame, tokenizer_file: str | Path, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns. Token counts match ``tokenizers`` with ``add_special_tokens=False``.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. A special token that appears in the text
    counts as one token. Requires no shuffle and supports streaming DataFrames.

    Returns one row per input row, including duplicates. Null and empty texts have a count of 0. Long texts are
    not truncated and take O(n log n) time even without spaces. Tied pairs are merged leftmost first. Existing
    ``n_bytes`` and ``n_tokens`` columns are replaced; all other columns are preserved.
    """
    tokenizer_json = read_tokenizer_definition(tokenizer_file)
    config = json.loads(tokenizer_json)
    model = config["model"]
    is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    counter = WorkerSingleton(
        documents.sparkSession, partial(_TokenCounter, tokenizer_json)
    )
    schema = "n_bytes bigint, n_tokens bigint"
    return with_computed_columns(
        documents,
        sanitise_text(text),
        lambda texts: counter.get()(texts),
        schema,
        TEXT_BYTES_AT_ONCE,
    )


def count_after_merges(
    symbols: list[str | None], merge_ranks: dict[tuple[str, str], int]
) -> int:
    """Return the number of symbols left after applying all BPE merges. Modifies ``symbols`` in place."""
    get_rank = merge_ranks.get
    count = len(symbols)
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    # A single None sentinel covers both ends, at index ``count`` and index -1. None also marks removed symbols.
    symbols.append(None)
    next_indices = list(range(1, count + 2))
    prev_indices = list(range(-1, count))
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        count -= 1
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return count


class _TokenCounter:
    """Counts tokens with a per-word cache. Uses ``tokenizers`` to normalise and pre-tokenize, but not to look up ids."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._split_at_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        tokenizer = load_tokenizer(tokenizer_json)
        self._normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._cuts = get_word_split_rules(tokenizer)
        self._cache = WordCache(lambda words: list(map(self._count, words)), pa.int32())

    def __call__(self, texts: pa.Array) -> Columns:
        words, text_offsets = split_into_words(texts, self._cuts)
        return (
            pc.binary_length(texts),
            Ragged(self._cache.results_for(words).to_numpy(), text_offsets).sums(),
        )

    def _count(self, word: str) -> int:
        segments = self._split_at_specials(word)
        count = len(segments) - 1
        for segment in segments:
            for pre_token, _ in self._split(self._normalise(segment)):
                symbols = list(pre_token)
                symbols[-1] += self._word_end
                count += count_after_merges(symbols, self._ranks)
        return count
