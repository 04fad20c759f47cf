"""Detect literals assigned to sensitive names in source code or configuration.

A single lexer handles Python, JavaScript, Go, shell, JSON, YAML, TOML, INI, XML and command lines,
even when embedded in prose or a string. Constants are propagated through variables, concatenation
and ``${name}`` interpolation, so a literal is scored by the name it is ultimately assigned to.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# How strongly each word in a name indicates that the value is a secret.
NAME_WEIGHTS = {
    **dict.fromkeys(
        ["password", "passwd", "passphrase", "secret", "apikey", "privatekey"], 1.0
    ),
    **dict.fromkeys(
        ["token", "credential", "credentials", "accesskey", "authorization"], 0.9
    ),
    **dict.fromkeys(
        ["pwd", "pass", "auth", "bearer", "signingkey", "encryptionkey"], 0.8
    ),
    **dict.fromkeys(["key", "salt", "signature", "dsn"], 0.55),
}
# At or above this weight, spaces in the value carry no penalty, since it may be a passphrase.
_STRONG_WEIGHT = 0.8
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file header hint id label length name path policy prompt"
    " size ttl type url user username".split()
)
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)<.*>|\{.*\}|%\(?\w+\)?s?|(your|my)[-_ ].*|.*(example|changeme|placeholder|redacted).*"
)
# The HTTP authentication scheme precedes the credential and is not itself a secret.
_AUTH_SCHEME_PATTERN = re.compile(r"(?i)(?:basic|bearer|token) ++")

_TOKEN_PATTERN = re.compile(
    r"""
      (?<![\w\\])[bfru]?(?P<quote>["'`])(?P<string>(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)
    | <(?P<tag>[A-Za-z_][\w.-]*+)>(?P<element>[^<>\n]*+)</(?P=tag)>
    | (?P<comparison>[=!<>]=++)
    | (?P<assign>:=|=>|[:=])
    | (?P<plus>\+)
    | (?P<word>(?:\$\{[\w.]++\}|[^\s"'`:=,;()\[\]{}<>+])++)
    | (?P<mark>[^ \t\r\]])
    """,
    re.VERBOSE,
)
_UNQUOTED_VALUE_PATTERN = re.compile(r"""(?:\$\{[\w.]++\}|[^\s"'`,;&()\[\]{}<>])++""")
_AUTH_CREDENTIAL_PATTERN = re.compile(
    _AUTH_SCHEME_PATTERN.pattern
    + r"""((?:\$\{[\w.]++\}|[\w.~+/$-])++=*+)(?![^\s"'`,;)\]}<\\])"""
)
_NAME_PATTERN = re.compile(r"[-$@]*+([A-Za-z_][\w.-]*+)")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_INTERPOLATION_PATTERN = re.compile(r"\$?\{([\w.]+)\}|\$([A-Za-z_]\w*)")
# Unquoted text that looks like an identifier or an ordinary word.
_WORDLIKE_PATTERN = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*[.!?]*")

MIN_LENGTH = 6
_HIGH_CONFIDENCE_LENGTH = 12


class Finding(NamedTuple):
    """A literal assigned to a sensitive ``name``, directly or ``propagated`` via another name."""

    start: int
    end: int
    name: str
    score: float
    propagated: bool


@dataclass
class _Constant:
    """A parsed value: its literal spans, referenced constants, and their combined statistics."""

    literals: list[tuple[int, int]] = field(default_factory=list)
    included: list["_Constant"] = field(default_factory=list)
    length: int = 0
    characters: set[str] = field(default_factory=set)
    reported: bool = False

    def add_literal(self, text: str, start: int, end: int) -> None:
        is_allowlisted = any(
            pattern.fullmatch(text, start, end)
            for pattern in (_PLACEHOLDER_PATTERN, _AUTH_SCHEME_PATTERN)
        )
        if start < end and not is_allowlisted:
            self.literals.append((start, end))
            self._grow(end - start, set(text[start:end]))

    def include(self, other: "_Constant") -> None:
        self.included.append(other)
        self._grow(other.length, other.characters)

    def _grow(self, length: int, characters: set[str]) -> None:
        self.length = min(self.length + length, _HIGH_CONFIDENCE_LENGTH)
        self.characters |= characters

    def plausibility(self, may_be_phrase: bool) -> float:
        """Score from 0 to 1 how likely the value is a secret, by length and character diversity.

        Spaces lower the score unless ``may_be_phrase`` is true.
        """
        if self.length < MIN_LENGTH or len(self.characters) < 4:
            return 0.0
        char_classes = {
            (c.isdigit(), c.islower(), c.isupper()) for c in self.characters
        }
        score = (
            0.2
            + 0.35 * self.length / _HIGH_CONFIDENCE_LENGTH
            + 0.15 * min(len(char_classes), 3)
        )
        return score * (0.45 if " " in self.characters and not may_be_phrase else 1)


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable or key with this name is to hold a secret."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in _METADATA_WORDS or "public" in words:
        return 0.0
    terms = words + [
        left + right for left, right in zip(words, words[1:], strict=False)
    ]
    # Strong keywords also match as a suffix of the last word, as in PGPASSWORD.
    terms += [
        term for term in ("password", "secret", "token") if words[-1].endswith(term)
    ]
    return max(NAME_WEIGHTS.get(term, 0.0) for term in terms)


def find_sensitive_literals(text: str, min_score: float = 0.5) -> Iterator[Finding]:
    """Yield a finding for each literal that scores at least ``min_score``.

    The score is `score_name_sensitivity` of the name multiplied by the value's plausibility.
    Assignments are evaluated in source order, and each literal is reported at most once.
    """
    for name, value in _AssignmentParser(text, 0, len(text), {}).assignments():
        weight = score_name_sensitivity(name)
        score = round(
            weight * value.plausibility(may_be_phrase=weight >= _STRONG_WEIGHT), 3
        )
        stack = [value] if score and score >= min_score else []
        while stack:
            if not (constant := stack.pop()).reported:
                constant.reported = True
                stack += constant.included
                for start, end in constant.literals:
                    yield Finding(start, end, name, score, constant is not value)


@dataclass
class _AssignmentParser:
    """Parses ``text`` from ``position`` to ``end``, using ``constants`` as the symbol table."""

    text: str
    position: int
    end: int
    constants: dict[str, _Constant]

    def assignments(self) -> Iterator[tuple[str, _Constant]]:
        """Yield ``(name, value)`` for each assignment."""
        prev_tokens = []
        while token := self._token_at(self.position):
            name, value, self.position = None, _Constant(), token.end()
            if token.lastgroup == "element":
                name = token["tag"]
                self._interpolate(*token.span("element"), value)
            elif token.lastgroup == "string":
                yield from self._inside(token)
            elif token.lastgroup == "assign" and (
                name := _find_assignment_target(prev_tokens)
            ):
                yield from self._read_value(token[0], value)
            if name:
                self.constants[name] = value
                yield name, value
            prev_tokens = (
                [*prev_tokens[-2:], token] if self.position == token.end() else []
            )

    def _token_at(self, position: int) -> re.Match | None:
        return _TOKEN_PATTERN.search(self.text, position, self.end)

    def _inside(self, token: re.Match) -> Iterator[tuple[str, _Constant]]:
        """Parse assignments nested in a string, such as a connection string or quoted command."""
        return _AssignmentParser(
            self.text, *token.span("string"), self.constants
        ).assignments()

    def _read_value(
        self, operator: str, value: _Constant
    ) -> Iterator[tuple[str, _Constant]]:
        """Parse the right-hand side of ``operator`` into ``value`` and yield nested assignments."""
        while token := self._token_at(self.position):
            next_token = self._token_at(token.end())
            end = token.end()
            lookahead = next_token[0] if next_token else ""
            is_type_hint = operator == ":" and lookahead == "=" and token[0].isalpha()
            if token.lastgroup == "string":
                self._interpolate(*token.span("string"), value)
                yield from self._inside(token)
            elif token.lastgroup != "word" or lookahead in ("(", "[") or is_type_hint:
                return
            elif (constant := self.constants.get(token[0])) is not None:
                value.include(constant)
            else:
                end = (
                    _UNQUOTED_VALUE_PATTERN.match(self.text, token.start(), self.end)
                    or token
                ).end()
                credential = _AUTH_CREDENTIAL_PATTERN.match(
                    self.text, token.start(), self.end
                )
                span = credential.span(1) if credential else (token.start(), end)
                if not _WORDLIKE_PATTERN.fullmatch(self.text, *span):
                    self._interpolate(*span, value)
            self.position = end
            if lookahead != "+" or end != token.end():
                return
            self.position = next_token.end()

    def _interpolate(self, start: int, end: int, value: _Constant) -> None:
        """Add a literal to ``value``, resolving variable references to their constants."""
        for reference in _INTERPOLATION_PATTERN.finditer(self.text, start, end):
            constant = self.constants.get(reference[1] or reference[2])
            if constant is not None or reference[1] or reference.span() == (start, end):
                value.add_literal(self.text, start, reference.start())
                value.include(constant or _Constant())
                start = reference.end()
        value.add_literal(self.text, start, end)


def _find_assignment_target(prev_tokens: Sequence[re.Match]) -> str | None:
    """Return the target name preceding an assignment operator, also handling ``name: type =``."""
    token_types = [token.lastgroup for token in prev_tokens]
    if token_types == ["word", "assign", "word"] and prev_tokens[1][0] == ":":
        prev_tokens, token_types = prev_tokens[:1], token_types[:1]
    if not token_types or token_types[-1] not in ("word", "string"):
        return None
    # In a URL, the query parameter name follows the last ? or &.
    name_match = _NAME_PATTERN.fullmatch(
        re.split("[?&]", prev_tokens[-1][token_types[-1]])[-1]
    )
    return name_match and name_match[1]
