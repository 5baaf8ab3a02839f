"""Noisy labelling functions (voters) that flag toxic text using lexicons and regex patterns."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugemill.llm.texts import (
    TextBlock,
    all_characters,
    iter_text_blocks,
    truncate_hashes,
)

# Common abusive words, by theme and language. These are seed terms, not a complete list.
LEXICONS = {
    "intelligence": "cretin dimwit dumb dumbass idiot idiots imbecile moron morons stupid",
    "ridicule": "buffoon clown clowns fool fools freak jerk loser losers pathetic",
    "worth": "failure garbage scum scumbag trash useless worthless",
    "disgust": "disgusting filth filthy parasite repulsive revolting vermin vile",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucker fucking",
    "german": "abschaum arschloch dreckskerl dummkopf scheiße trottel vollidiot",
    "french": "abruti connard connasse crétin imbécile ordure salaud",
    "spanish": "cabrón estúpido gilipollas idiota imbécil mierda pendejo",
}

# Common patterns of abusive language, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a complete|a total|a waste)\b",
    "threat": r"(?i)\b(?:kill|hurt|strangle|shoot) (?:you|yourself)\b|\bhope you die\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you|i hate you)\b",
    "masked_word": r"(?i)\b[a-z]{1,2}[*#@$]{2,}[a-z]{1,4}\b",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!",
}

_PREFILTER_BITS = 18


class Terms:
    """The ``hashes`` of a block's lowercased words, with each word's text id in ``owners``."""

    def __init__(self, texts: Sequence[str], is_word_char: np.ndarray):
        block = TextBlock([text.lower() for text in texts])
        starts, ends = block.runs(is_word_char.take(block.codes))
        self.hashes = truncate_hashes(block.hashes(starts, ends))
        self.owners = block.owners(starts)


def extract_terms(texts: pa.Array) -> Iterator[tuple[slice, Terms]]:
    """Tokenize a text column, yielding the row slice and hashed terms of each block."""
    is_word_char = np.strings.isalnum(all_characters())
    return (
        (rows, Terms(block_texts, is_word_char))
        for rows, block_texts in iter_text_blocks(texts)
    )


class Vocabulary:
    """A set of hashed terms, with term ids assigned in ascending hash order."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))

    def __len__(self) -> int:
        return len(self.hashes)

    def matches(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return the text id and term id for every occurrence of a vocabulary term."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> 64 - _PREFILTER_BITS] = True
        candidates = np.flatnonzero(
            prefilter.take((terms.hashes >> 64 - _PREFILTER_BITS).view(np.int64))
        )
        term_ids = np.searchsorted(self.hashes, terms.hashes[candidates]).clip(
            max=len(self) - 1
        )
        is_match = self.hashes[term_ids] == terms.hashes[candidates]
        return terms.owners[candidates[is_match]], term_ids[is_match]

    def found_in(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text id, term id) matches, sorted by text id and then term id."""
        text_ids, term_ids = self.matches(terms)
        return np.divmod(np.unique(text_ids * len(self) + term_ids), max(len(self), 1))


class Voters:
    """Named lexicons of hashed terms and named patterns. Each votes if it matches anywhere in a text.

    A single match may be a false positive, so a final voter, ``repeated``, votes when a text has
    more than one lexicon match.
    """

    def __init__(self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]):
        self.names = (*lexicons, *patterns, "repeated")
        self._patterns = dict(enumerate(patterns.values(), len(lexicons)))
        self._terms = Vocabulary(
            np.concatenate([np.zeros(0, np.uint64), *lexicons.values()])
        )
        self._holders = np.zeros(len(self._terms), np.int64)
        for bit, terms in enumerate(lexicons.values()):
            self._holders[np.isin(self._terms.hashes, terms)] |= 1 << bit

    def ballots(self, texts: pa.Array) -> Iterator[tuple[slice, Terms, np.ndarray]]:
        """Like :func:`extract_terms`, but also yield each text's vote bitmask (one bit per voter)."""
        vote_masks = np.zeros(len(texts), np.int64)
        for bit, pattern in self._patterns.items():
            matches = pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
            vote_masks[matches] |= 1 << bit
        for rows, terms in extract_terms(texts):
            text_ids, term_ids = self._terms.matches(terms)
            np.bitwise_or.at(vote_masks[rows], text_ids, self._holders[term_ids])
            multi_match_ids = np.flatnonzero(np.bincount(text_ids) > 1)
            vote_masks[rows][multi_match_ids] |= 1 << len(self.names) - 1
            yield rows, terms, vote_masks[rows]

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a boolean matrix with one column per voter."""
        return vote_masks[:, None] >> np.arange(len(self.names)) & 1 == 1


def hash_words(words: str) -> np.ndarray:
    """Return the term hashes for the words of a lexicon."""
    _, terms = next(extract_terms(pa.array([words])))
    return terms.hashes
