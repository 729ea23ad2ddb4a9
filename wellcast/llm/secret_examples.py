"""Synthetic labelled findings for bootstrapping a scanner until a team has enough labelled data of its own.

All credentials here are fake: random characters in realistic formats.
"""

from __future__ import annotations

import base64
import random
import string
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from wellcast.llm.secret_candidates import (
    BENIGN_KEYWORDS,
    ISSUER_PREFIXES,
    SECRET_KEYWORDS,
    find_candidates,
)
from wellcast.operators.frames import create_local_df

# Common words in prose and code. A string made up mostly of these is an identifier or a placeholder.
COMMON_WORDS = """
    about access account action add address admin after all and any api app application array auth back base before
    buffer build cache call case change check class client code com config connection content context control count
    create current data database date default delete description dev document dummy element email end env error event
    example factory fake false field file filter first for form format from function get group handler header here host
    http image index info input insert instance interface into item key label last length level line link list load
    local log main manager map message method model module name new next node none not null number object open option
    order output page parent password path placeholder point private process product project property provider public
    query read redacted replace request required resource response result return sample secret server service session
    set setting size source start state status store stream string system table test text that the this time title
    token true type update url user value version view with word work write your
""".split()

_PATHS = (
    "",
    "",
    "",
    "",
    "web",
    "news/article.html",
    "src/client.py",
    "lib/main.js",
    "config/settings.yml",
    "deploy/prod.env",
    "docs/readme.md",
    "tests/test_login.py",
)
_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}"',
)
_KEYWORD_TEMPLATES = ("--{} {}", "<{0}>{1}</{0}>", "set('{}', '{}')", "the {} is {}")
# Acronyms and numbers common in identifiers, and templates for code expressions that use identifiers.
_ACRONYMS = "ABC AES API BOM CPU DB GL HTTP ID IO IP JSON RGB SHA SQL SSL TCP TLS UDF URL UTF XML".split()
_NAME_NUMBERS = (
    "",
    "",
    "",
    "0",
    "1",
    "2",
    "3",
    "8",
    "16",
    "32",
    "64",
    "256",
    "v1",
    "v4",
    "v6",
    "2D",
)
_EXPRESSION_TEMPLATES = (
    "{}",
    "{}",
    "_{}",
    "{}()",
    "{}({})",
    "{}({}",
    "{}.{}",
    "{}.{}()",
    "{}[{}]",
    "{}):",
    "({}<<{})",
    "{}+{}",
)


def generate_synthetic_findings(
    spark: SparkSession, n_lines: int = 6000, seed: int = 42
) -> DataFrame:
    """Return candidates from synthetic lines, with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    schema = "value string, before string, after string, path string, is_secret boolean"
    return create_local_df(spark, _LineGenerator(seed).findings(n_lines), schema)


class _LineGenerator(random.Random):
    """Generates lines containing either a leaked credential or a benign string that resembles one."""

    def findings(self, n_lines: int) -> Iterator[tuple]:
        for _ in range(n_lines):
            path = self.choice(_PATHS)
            generate_benign = self.choice([self.lookalike, self.code])
            secret, phrase = (
                self.leak() if self.random() < 0.35 else (None, generate_benign())
            )
            if secret is None and self.random() < 0.03:
                path = self.choice(["go.sum", "yarn.lock", "vendor/modules.txt"])
                phrase = self.run(_BASE64, 28, 88)
            noise = self.run(string.punctuation, 1, 3) if self.random() < 0.2 else ""
            for candidate in find_candidates(
                f"{self.prose()} {phrase}{noise} {self.prose()}"
            ):
                is_secret = secret is not None and (
                    candidate.value in secret or secret in candidate.value
                )
                yield candidate.value, candidate.before, candidate.after, path, is_secret

    def leak(self) -> tuple[str, str]:
        """Generate a credential and a phrase containing it."""
        prefix = self.choice(ISSUER_PREFIXES)
        body = (
            self.run(_BASE62, 16, 16).upper()
            if prefix.isupper()
            else self.run(_BASE62, 20, 60)
        )
        issuer_key = prefix + body
        opaque_token = self.run(self.choice([_BASE62, _BASE64]), 32, 64)
        stem = self.choice(
            [self.word(), self.word() + self.word(), self.foreign_word(5, 14)]
        )
        password = self.choice([stem, stem.title()]) + self.run(
            string.digits + "!#$", 2, 5
        )
        secret = self.choice(
            [
                issuer_key,
                opaque_token,
                password,
                self.cased(self.run(_HEX, 12, 64)),
                self.run(_BASE62, 8, 24),
            ]
        )
        keyword_phrase = self.told(
            self.choice(["", self.word() + "_"]) + self.choice(sorted(SECRET_KEYWORDS)),
            secret,
        )
        pem_block = f"-----BEGIN PRIVATE KEY-----\n{self.run(_BASE64, 64, 400)}\n-----END PRIVATE KEY-----"
        connection_url = f"postgres://{self.word()}:{secret}@{self.word()}.example.com"
        basic_auth = base64.b64encode(f"{self.word()}:{password}".encode()).decode()
        header_example = self.choice(
            [
                (secret, f"Bearer {secret}"),
                (basic_auth, f"Authorization: Basic {basic_auth}"),
            ]
        )
        other_examples = [
            (opaque_token, opaque_token),
            header_example,
            (pem_block, pem_block),
            (secret, connection_url),
        ]
        return self.choices(
            [
                (secret, keyword_phrase),
                (issuer_key, issuer_key),
                self.choice(other_examples),
            ],
            [5, 3, 2],
        )[0]

    def lookalike(self) -> str:
        words = [self.word() for _ in range(self.randint(2, 5))]
        digest = self.cased(self.run(_HEX, 16, 64))
        random_uuid = str(uuid.UUID(int=self.getrandbits(128)))
        name = self.choice(
            [
                self.cased("_".join(words)),
                "".join(map(str.title, words)),
                "-".join(words),
            ]
        )
        placeholder = self.choice(
            [
                name,
                f"${{{name}}}",
                f"<{name}>",
                f"{'.'.join(words)}()",
                self.choice("xX0*") * self.randint(8, 40),
            ]
        )
        checksum = self.choice([digest, random_uuid, self.run(_BASE64, 24, 88)])
        number = self.run(string.digits, 12, 24)
        return self.choice(
            [
                digest,
                random_uuid,
                name,
                number,
                self.cased(self.foreign_word(16, 32)),
                self.foreign_word(16, 24),
                f"{self.foreign_word(12, 20)}.{self.randint(1, 9999)}@{words[0]}.example.com",
                f"https://example.com/{'/'.join(words)}/{self.randint(1, 99999)}",
                f"{'-'.join(words)}-{self.randint(1990, 2030)}-{self.randint(1, 12):02d}",
                self.assigned(self.choice(sorted(SECRET_KEYWORDS)), placeholder),
                self.assigned(self.choice(sorted(BENIGN_KEYWORDS)), checksum),
                self.assigned(
                    self.foreign_word(3, 9),
                    self.choice([*words, name, number, self.foreign_word(6, 20)]),
                ),
            ]
        )

    def code(self) -> str:
        """Generate a code or config snippet whose identifiers mix case, digits and symbols like passwords."""
        operand = self.choice(
            [self.symbol(), self.word(), self.run(string.digits, 1, 3)]
        )
        expression = self.choice(_EXPRESSION_TEMPLATES).format(
            self.choice([self.symbol(), self.symbol(), self.word()]), operand
        )
        delimited_number = self.choice(".-:").join(
            self.run(string.digits, 1, 4) for _ in range(3)
        )
        config_value = self.choice(
            [
                self.run(_BASE62, 6, 12),
                self.run(_BASE62 + string.punctuation, 6, 20),
                delimited_number,
            ]
        )
        call = f"{self.word()}.{self.symbol()}{self.choice(['', '()', '[0]', f'({operand})'])}"
        phrases = [
            self.assigned(
                self.choice([self.symbol(), self.foreign_word(1, 9)]), expression
            ),
            self.assigned(self.foreign_word(1, 9), config_value),
            self.told(
                self.choice(sorted(SECRET_KEYWORDS)),
                self.choice([call, call, delimited_number]),
            ),
            f"{self.symbol()}{self.choice('_.')}{self.symbol()}",
        ]
        return self.choices(phrases, [4, 2, 2, 2])[0]

    def symbol(self) -> str:
        """Generate a code identifier, such as ``IPv6Address`` or ``BOM_UTF32``."""
        parts = [
            self.choice([self.word(), self.foreign_word(2, 7)]).title()
            for _ in range(self.randint(1, 3))
        ]
        acronym = self.choice(["", self.choice(_ACRONYMS)]) + self.choice(_NAME_NUMBERS)
        parts.insert(self.randint(0, len(parts)), acronym)
        snake_case = "_".join(filter(None, parts))
        return self.choice(
            ["".join(parts), "".join(parts), snake_case.upper(), snake_case.lower()]
        )

    def told(self, name: str, value: str) -> str:
        return (
            self.choice(_KEYWORD_TEMPLATES).format(name, value)
            if self.random() < 0.3
            else self.assigned(name, value)
        )

    def assigned(self, name: str, value: str) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(self.cased(name), value)

    def cased(self, text: str) -> str:
        return self.choice([text, text, text.upper(), text.capitalize()])

    def run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        return self.choice(COMMON_WORDS)

    def foreign_word(self, min_length: int, max_length: int) -> str:
        """Generate a pronounceable, out-of-vocabulary pseudoword."""
        syllables = (
            self.run("bcdfghklmnprstvwz", 1, 3) + self.run("aeiou", 1, 2)
            for _ in range(max_length // 2 + 1)
        )
        return "".join(syllables)[: self.randint(min_length, max_length)]

    def prose(self) -> str:
        return " ".join(
            self.choice([self.word(), self.foreign_word(2, 8)])
            for _ in range(self.randint(0, 4))
        )
