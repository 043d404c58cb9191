"""N-gram matching on text templates with typed placeholders for numbers, names and units."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catalogrec.llm.arrays import hash_windows, hash_words, split_words
from catalogrec.llm.vocabulary import (
    NUMBER_WORDS,
    QUESTION_OPENERS,
    UNITS,
    all_stop_words,
)

LITERAL, NUMBER, UNIT, NAME = range(4)

# Text forms, defined by the token kinds they replace with placeholders. An item's caseless form
# matches the template of an all-lowercase or all-uppercase copy, where names cannot be detected.
VERBATIM, TEMPLATE, CASELESS = range(3)
SLOT_KINDS = {VERBATIM: (), TEMPLATE: (NUMBER, UNIT, NAME), CASELESS: (NUMBER, UNIT)}

STANDALONE_TOKEN_PATTERN = r"\p{N}+|[\p{Sc}%°\p{Han}\p{Hiragana}\p{Katakana}]"
PUNCTUATION_PATTERN = r"[^\p{L}\p{M}\p{N}\p{Sc}%°]+|[\p{Sc}%°]{2,}"


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds for detecting a benchmark item in a text.

    Texts are compared using windows of ``window`` tokens with at least ``min_literals``
    non-placeholder tokens. Matching windows must cover ``min_coverage`` of the item or ``min_run``
    consecutive tokens. They count only if their slot conflict ratio is at most ``max_conflicts``.
    """

    window: int = 8
    min_literals: int = 4
    min_coverage: float = 0.6
    min_run: int = 13
    max_conflicts: float = 0.2


class Tokens(NamedTuple):
    """Parallel arrays of each token's lowercase hash, kind and source text index."""

    values: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on whitespace, punctuation and number boundaries, once per distinct word."""
        words = split_words(texts)
        cleaned = pc.replace_substring_regex(words.vocabulary, PUNCTUATION_PATTERN, " ")
        tokens = split_words(
            pc.replace_substring_regex(cleaned, STANDALONE_TOKEN_PATTERN, r" \0 ")
        )
        offsets = np.searchsorted(tokens.owners, np.arange(len(words.vocabulary) + 1))
        codes_by_word = pa.LargeListArray.from_arrays(offsets, tokens.codes).take(
            words.codes
        )
        codes = codes_by_word.flatten().to_numpy()
        lowercased = pc.utf8_lower(
            pc.utf8_upper(pc.replace_substring(tokens.vocabulary, "ß", "ss"))
        )
        hashes = hash_words(lowercased.cast(pa.binary()).to_pylist())
        text_indices = words.owners[codes_by_word.value_parent_indices().to_numpy()]
        return cls(
            hashes[codes],
            _classify_tokens(tokens.vocabulary, lowercased)[codes],
            text_indices,
        )

    def in_form(self, form: int) -> Self:
        """Keep only the slots of ``form``, merging runs like "Ann Lee" or "1,200" into one slot."""
        kinds = np.where(np.isin(self.kinds, SLOT_KINDS[form]), self.kinds, LITERAL)
        is_boundary = (np.diff(kinds, prepend=-1) != 0) | (
            np.diff(self.owners, prepend=-1) != 0
        )
        starts = np.flatnonzero(is_boundary | (kinds == LITERAL))
        return Tokens(
            np.add.reduceat(self.values, starts), kinds[starts], self.owners[starts]
        )

    def window_hashes(self, form: int, width: int) -> np.ndarray:
        """Hash the window starting at each token, using each slot's kind instead of its value."""
        token_keys = np.where(
            self.kinds == LITERAL, self.values, self.kinds.astype(np.uint64)
        )
        return hash_windows(token_keys if form == VERBATIM else ~token_keys, width)

    def describe(
        self, starts: np.ndarray, width: int, min_literals: int
    ) -> tuple[np.ndarray, dict]:
        """Return starts, positions and slots of windows within one text and with enough literals."""
        indices = starts[:, None] + np.arange(width)
        is_literal = self.kinds[indices] == LITERAL
        in_same_text = self.owners[starts] == self.owners[indices[:, -1]]
        is_valid = in_same_text & (is_literal.sum(axis=1) >= min_literals)
        starts = starts[is_valid]
        indices = indices[is_valid]
        is_literal = is_literal[is_valid]
        # Encode each slot as the hash of its value, with its kind in the two lowest bits.
        slots = self.values[indices].view(np.int64) & ~3 | self.kinds[indices]
        offsets = np.cumulative_sum(
            (~is_literal).sum(axis=1), include_initial=True
        ).astype(np.int32)
        positions = starts - np.searchsorted(self.owners, self.owners[starts])
        return starts, {
            "position": positions,
            "slots": pa.ListArray.from_arrays(offsets, slots[~is_literal]),
            "slot_places": pa.ListArray.from_arrays(
                offsets, np.nonzero(~is_literal)[1]
            ),
        }


def weigh_matches(overlap: OverlapSettings, matches: list[dict]) -> Iterator[dict]:
    """Score the matching windows of a text-item pair and yield the best qualifying form, if any.

    Windows with the same ``shift`` between text and item form one alignment, which is accepted or
    rejected as a whole based on slot consistency. The caseless form does not check names, so it is
    used only when it matches more windows than the template form.
    """
    alignments = defaultdict(list)
    form_counts = Counter(match["form"] for match in matches)
    for match in matches:
        if match["form"] != CASELESS or form_counts[CASELESS] > form_counts[TEMPLATE]:
            alignments[match["form"], match["item_tokens"], match["shift"]].append(
                match
            )
    covered = defaultdict(set)
    longest_runs = defaultdict(int)
    for (form, n_tokens, _), alignment in alignments.items():
        if _slot_conflict_ratio(alignment) <= overlap.max_conflicts:
            positions = {
                window["position"] + i
                for window in alignment
                for i in range(window["width"])
            }
            covered[form, n_tokens] |= positions
            longest_runs[form] = max(longest_runs[form], _longest_run(positions))
    scores = [
        {
            "coverage": len(positions) / n_tokens,
            "verbatim": form == VERBATIM,
            "longest_run": longest_runs[form],
        }
        for (form, n_tokens), positions in covered.items()
        if len(positions) >= overlap.min_coverage * n_tokens
        or longest_runs[form] >= overlap.min_run
    ]
    if scores:
        yield matches[0] | max(scores, key=lambda score: tuple(score.values()))


def _slot_conflict_ratio(alignment: list[dict]) -> float:
    """Return the fraction of slots that conflict with an earlier substitution in the alignment.

    Equal values in the item must map to equal values in the text, and distinct names must map to
    distinct names.
    """
    bindings = {
        match["position"] + offset: (item_slot, text_slot)
        for match in alignment
        for offset, item_slot, text_slot in zip(
            match["slot_places"], match["slots"], match["text_slots"]
        )
    }
    item_to_text, text_to_item, conflicts = {}, {}, 0
    for _, (item_slot, text_slot) in sorted(bindings.items()):
        name_collision = (
            item_slot & 3 == NAME
            and text_to_item.setdefault(text_slot, item_slot) != item_slot
        )
        conflicts += (
            item_to_text.setdefault(item_slot, text_slot) != text_slot or name_collision
        )
    return conflicts / max(len(bindings), 1)


def _longest_run(positions: Iterable[int]) -> int:
    runs = groupby(position - rank for rank, position in enumerate(sorted(positions)))
    return max(len(list(run)) for _, run in runs)


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    """Return each token's kind.

    Names are capitalized words other than numbers, units and function words.
    """

    def is_in(words: list[str]) -> pa.Array:
        return pc.is_in(lowercased, pa.array(words))

    kind_masks = {
        NUMBER: pc.or_(pc.utf8_is_numeric(tokens), is_in(NUMBER_WORDS.split())),
        UNIT: is_in(UNITS.split()),
        LITERAL: is_in([*all_stop_words(), *QUESTION_OPENERS.split()]),
        NAME: pc.and_(pc.utf8_is_title(tokens), pc.invert(pc.utf8_is_upper(tokens))),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in kind_masks.values()]
    return np.select(conditions, list(kind_masks), LITERAL).astype(np.int8)
