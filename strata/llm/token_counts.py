"""Token counts of all prefixes of a text, so that budgets need no further encoding.

A tokenizer splits a text into words and merges each word's bytes into tokens. Within a word the
counts follow from a recurrence: the tokens of a prefix are those of a shorter prefix and one last
token, the only one that merging leaves apart from the token before it. So one pass over a word
gives the count at every character, and words that were seen before are looked up. The counts are
stored as an array beside the text: ``prefix_tokens[n]`` is what the tokenizer would return for
the first n characters alone. It can fall as n grows, when a character completes a longer token.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from ahocorasick import Automaton
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.vocabularies import TO_LETTERS

# How byte-level vocabularies of this family split text into words.
_WORDS = regex.compile(
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s"
)
# Characters that this pattern and the tokenizer are known to class alike. Texts with others,
# mostly letters that are new in Unicode, are split by the tokenizer itself.
_UNUSUAL = regex.compile(r"[^\0-՗Ḁ-⁯　-鿿가-퟿\U0001F000-\U0001FAFF]")
# White space before a word: cut after it, the text ends in one gap; otherwise the word takes the
# last character.
_GAP = regex.compile(r"\s{2,}(?=\S)")
# Words that the tokenizer splits again when their last character is cut off.
_CONTRACTIONS = ("'re", "'ve", "'ll")

# Words, and pairs of tokens, that a worker remembers: some 200 MB.
_REMEMBERED = 1_000_000


class PrefixCounter(dict):
    """Counts tokens by a byte-level BPE tokenizer file; maps words to their steps in count."""

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        control = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._control = regex.compile("|".join(map(regex.escape, control)) or r"(?!)")
        # Finds the tokens that end at each place of a word, the longest first.
        self._endings = Automaton()
        for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
            self._endings.add_word(token, (i, len(token)))
        self._endings.make_automaton()
        self._apart: dict[tuple[int, int], bool] = {}

    def _stay_apart(self, pair: tuple[int, int], both: str) -> bool:
        """Whether the tokenizer reads the text of two tokens as just these two."""
        if len(self._apart) >= _REMEMBERED:
            self._apart.clear()
        self._apart[pair] = apart = tuple(token.id for token in self._merge(both)) == pair
        return apart

    def __missing__(self, word: str) -> bytes:
        """Changes of the token count from each character of a word to the next, as int8."""
        letters = word.encode().decode("latin-1").translate(TO_LETTERS)
        known = self._apart.get
        counts, last = [0], [(-1, 0)]
        for at, token in self._endings.iter(letters):
            if at + 1 < len(counts):
                continue
            start = at + 1 - token[1]
            if start:
                before, size = last[start]
                apart = known((before, token[0]))
                if apart is None:
                    apart = self._stay_apart((before, token[0]), letters[start - size : at + 1])
                if not apart:
                    continue
            counts.append(counts[start] + 1)
            last.append(token)
        if len(letters) > len(word):
            ends = accumulate(len(c.encode()) for c in word)
            counts = [0, *(counts[end] for end in ends)]
        if word in _CONTRACTIONS:
            counts[2] = 2
        steps = bytes([(b - a) & 255 for a, b in pairwise(counts)])
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = steps
        return steps

    def _plain(self, text: str) -> np.ndarray:
        if _UNUSUAL.search(text):
            words = [text[a:b] for _, (a, b) in self._split(text)]
        else:
            words = _WORDS.findall(text)
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(np.frombuffer(b"".join(map(self.__getitem__, words)), np.int8), out=counts[1:])
        for gap in _GAP.finditer(text):
            steps = np.frombuffer(self[gap.group()], np.int8)
            counts[gap.end()] = counts[gap.start()] + steps.sum(dtype=np.int32)
        return counts

    def count(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2 ... characters; names of control tokens count as one."""
        found, at, before = [], 0, 0
        for mark in self._control.finditer(text):
            # Until its last character, the name is ordinary text.
            counts = self._plain(text[at : mark.end() - 1]) + before
            found.append(counts)
            before = counts[mark.start() - at] + 1
            at = mark.end()
        found.append(self._plain(text[at:]) + before if found else self._plain(text))
        return np.concatenate(found) if len(found) > 1 else found[0]


@cache
def counter_of(tokenizer_file: str) -> PrefixCounter:
    """This worker's counter for a file."""
    return PrefixCounter(tokenizer_file)


def prefix_tokens(text: Column | str, tokenizer_file: str) -> Column:
    """Array of the token counts of all prefixes of ``text``, from 0 characters to all of them.

    Control tokens are not added; their names inside a text count as the tokenizer reads them. A
    null text counts as empty: its array is [0]. ``tokenizer_file`` holds a byte-level BPE
    tokenizer in the JSON format, under the same path on every executor.
    """

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        counter = counter_of(tokenizer_file)
        found = [counter.count(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found or [[0]]).astype(np.int32)))

    column = F.col(text) if isinstance(text, str) else text
    return count(F.coalesce(column.cast("string"), F.lit("")))


def tokens_in(counts: Column | str, chars: Column | int | None = None) -> Column:
    """Tokens of the first ``chars`` characters of a text, or of the whole text; null if shorter."""
    column = F.col(counts) if isinstance(counts, str) else counts
    return F.element_at(column, -1) if chars is None else F.get(column, F.lit(chars))


def longest_prefix(counts: Column | str, budget: Column | int) -> Column:
    """Characters of the longest prefix that takes no more than ``budget`` tokens."""
    column = F.col(counts) if isinstance(counts, str) else counts
    fits = F.reverse(F.transform(column, lambda n: n <= F.lit(budget)))
    return (F.size(column) - F.array_position(fits, True)).cast("int")
