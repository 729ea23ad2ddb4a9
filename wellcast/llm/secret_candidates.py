"""Detection of candidate credentials in text, and feature extraction for the random forest that classifies them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

# Context keywords suggesting that a nearby string is, or is not, a credential.
SECRET_KEYWORDS = frozenset(
    """apikey auth authorization bearer clave credential credentials kennwort key pass passe passphrase passwd password
    passwort pwd secret token""".split()
)
BENIGN_KEYWORDS = frozenset(
    "base build checksum commit digest etag guid hash id integrity md revision sha trace uuid version".split()
)
# Path keywords that indicate sample code, lock files and config files, respectively.
_PATH_KEYWORDS = (
    frozenset(
        "doc docs example examples fixture fixtures mock readme sample spec test tests".split()
    ),
    frozenset("lock sum vendor".split()),
    frozenset(
        "conf config credentials deploy env ini prod properties secrets settings yaml yml".split()
    ),
)
# Key prefixes used by well-known issuers.
ISSUER_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Matching runs in linear time: no alternative can fail after a long scan and then retry at the next character.
_CANDIDATE = re.compile(
    r"""(?P<key_block> -----BEGIN[A-Z ]{0,20}PRIVATE\ KEY(?:\ BLOCK)?-----
      (?: [^-]*(?:-(?!----)[^-]*)* -----END[A-Z ]{0,20}PRIVATE\ KEY(?:\ BLOCK)?-----
        | (?:\s+(?:Proc-Type|DEK-Info|Version|Comment):.*)* (?:\s+[\w+/=]{16,})* ) )
    | ://[^\s:/@]{1,64}: (?P<url_password> [^\s/@]{1,256} ) @
    | (?:=>?|:(?!//)=?)[ \t]{0,8}["'`]? (?=[^\s"'`,;=:][^\s"'`,;=]{5}) (?!\S{0,5}&\w{1,32}=)
      (?P<assigned> [^\s"'`,;=&]* (?:&(?!\w{1,32}=)[^\s"'`,;=&]*)* (?:={1,2}(?!["'`]?\w))? )
    | (?=[ >"']) (?i: (?<=password) | (?<=passwd) | (?<=passphrase) | (?<=secret) | (?<=token) | (?<=key) )
      (?: > | ["'],\ ?["'] | \ (?:is\ )?["'`]? ) (?=[^\s"'`,;=:<>]{0,64}\d)
      (?P<announced> [^\s"'`,;=:<>]{6,} ) (?![^\s"'`,;<>])
    | (?<![\w+/-]) (?P<long_run> [\w+/-]{16,} (?:\.[\w+/-]{4,})* (?:={1,2}(?!["'`]?\w))? )""",
    re.VERBOSE | re.ASCII,
)
# Matches a trailing keyword in names without word separators, such as "accesstoken" or "DBPASSWORD".
_KEYWORD_SUFFIX = re.compile(
    "(password|passwd|secret|token|(?:api|access|private|secret)key)$"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Punctuation that ends the enclosing sentence or call. It is part of the value only if a quote or tag follows.
_TRAILING_PUNCTUATION = ".:)"
_VALUE_TERMINATORS = ('"', "'", "`", "<")
_MIN_VALUE_CHARS = 6
_CONTEXT_CHARS = 48
_NEIGHBOURS = 3
_WORD_LENGTHS = range(12, 2, -1)


class Candidate(NamedTuple):
    """A possible credential with its surrounding context and its start offset in code points."""

    value: str
    before: str
    after: str
    start: int = 0


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield non-overlapping candidates: private key blocks, URL passwords, assigned values and long tokens.

    A value containing a digit also matches if it follows a keyword in a flag, tag, preceding argument or sentence.
    """
    for match in _CANDIDATE.finditer(text):
        start, stop = match.span(match.lastgroup)
        if match.lastgroup in ("assigned", "announced") and not text.startswith(
            _VALUE_TERMINATORS, stop
        ):
            stop = start + len(text[start:stop].rstrip(_TRAILING_PUNCTUATION))
            if stop - start < _MIN_VALUE_CHARS:
                continue
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        after = text[stop : stop + _CONTEXT_CHARS]
        yield Candidate(text[start:stop], before, after, start)


class FeatureExtractor:
    """Extracts numeric features from candidates, using a dictionary of common words."""

    def __init__(self, dictionary: Iterable[str]):
        self._words = frozenset(word.lower() for word in dictionary)
        self._letter_pairs = frozenset(
            bigram for word in self._words for bigram in pairwise(word)
        )

    def of(self, candidate: Candidate, path: str) -> list[float]:
        value = candidate.value
        return [
            len(value),
            *self._transitions(value),
            *_composition_features(value),
            self._dictionary_coverage(value.lower()),
            *[
                not keywords.isdisjoint(_split_words(path))
                for keywords in _PATH_KEYWORDS
            ],
            *_context_features(candidate),
        ]

    def _transitions(self, value: str) -> list[float]:
        """Return the fractions of bigrams that change character class, mix letter and digit, or occur in known words."""
        bigrams = list(pairwise(value))
        counts = [
            sum(_classify_char(a) != _classify_char(b) for a, b in bigrams),
            sum(
                a.isalnum() and b.isalnum() and a.isdigit() != b.isdigit()
                for a, b in bigrams
            ),
            sum(bigram in self._letter_pairs for bigram in pairwise(value.lower())),
        ]
        return [count / max(1, len(bigrams)) for count in counts]

    def _dictionary_coverage(self, value: str) -> float:
        n_covered = start = 0
        while start < len(value):
            match_lengths = (
                n
                for n in _WORD_LENGTHS
                if start + n <= len(value) and value[start : start + n] in self._words
            )
            length = next(match_lengths, 0)
            n_covered, start = n_covered + length, start + max(1, length)
        return n_covered / len(value)


def _classify_char(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "sign"


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _composition_features(value: str) -> list[float]:
    class_counts = Counter(map(_classify_char, value))
    return [
        *[
            class_counts[char_class] / len(value)
            for char_class in ("digit", "upper", "sign")
        ],
        -sum(
            count / len(value) * math.log2(count / len(value))
            for count in Counter(value).values()
        ),
        value.startswith(ISSUER_PREFIXES) or "PRIVATE KEY" in value,
        any(bracket in value for bracket in "(<[{"),
    ]


def _context_features(candidate: Candidate) -> list[bool]:
    """Return flags for an assignment, a URL password, and adjacent or nearby secret and benign keywords."""
    words_before = [
        word
        for word in _split_words(candidate.before.rpartition("\n")[2])
        if word != "is"
    ][-_NEIGHBOURS:]
    words_after = _split_words(candidate.after.partition("\n")[0])[:_NEIGHBOURS]
    context_windows = words_before[-1:], words_before, words_after
    return [
        candidate.before.rstrip(" \t\"'`").endswith(("=", ":", ">")),
        candidate.after.startswith("@") and "://" in candidate.before,
        *[
            any(
                word in SECRET_KEYWORDS or _KEYWORD_SUFFIX.search(word)
                for word in words
            )
            for words in context_windows
        ],
        *[not BENIGN_KEYWORDS.isdisjoint(words) for words in context_windows],
    ]
