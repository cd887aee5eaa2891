"""A lossless JSON scanner, used as a fallback for input that Spark's parser cannot read exactly.

It is iterative and does not convert numbers, so there is no limit on depth or length. Each value
is stored as a span of the source text, which preserves its original formatting.
"""

import json
import re
from dataclasses import dataclass

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_PREFIX = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_INTEGER_PART = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"{_INTEGER_PART}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![.eE])"
_TOKEN = re.compile(
    rf'{_WHITESPACE}({_STRING_PREFIX}"|{_NUMBER}|true|false|null|[][{{}}:,])'
)

_TRUNCATED_STRING = rf"{_STRING_PREFIX}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?"
_TRUNCATED_SCALAR = rf"-|{_INTEGER_PART}(?:\.|(?:\.[0-9]++)?[eE][+-]?)|t|tr|tru|f|fa|fal|fals|n|nu|nul|{_TRUNCATED_STRING}"

_VALUE = "value"
_NAME = "name"
_COLON = ":"
_COMMA = ","
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


@dataclass(slots=True)
class Value:
    """A JSON value at offset ``start`` of ``source``. ``end`` is None if it is truncated."""

    source: str
    start: int
    end: int | None = None
    children: "list[Value] | dict[str, Value] | None" = None

    @property
    def first(self) -> str:
        """The first character, which identifies the JSON type."""
        return self.source[self.start]

    @property
    def members(self) -> "dict[str, Value]":
        """The object's members, or empty for other types. Duplicate keys keep the last value."""
        return self.children if isinstance(self.children, dict) else {}

    @property
    def elements(self) -> "list[Value] | None":
        return self.children if isinstance(self.children, list) else None

    def text(self) -> str | None:
        """Return the value's source text, unescaping strings and mapping JSON null to None."""
        raw_text = self.source[self.start : self.end]
        if self.first == '"':
            return _unescape(raw_text)
        return None if raw_text == "null" else raw_text


NULL = Value("null", 0, 4)


def scan(text: str, max_depth: int) -> Value | None:
    """Parse ``text`` as a single JSON value, or return None if it is invalid or truncated.

    Only values in the top ``max_depth`` levels retain their children.
    """
    root = scan_prefix(text, max_depth)
    return root if root and root.end else None


def scan_prefix(text: str, max_depth: int) -> Value | None:
    """Parse like :func:`scan`, but also accept a truncated, otherwise valid array or object."""
    root, key, stack = None, None, []
    pos, expected, can_close = 0, _VALUE, False
    while match := _TOKEN.match(text, pos):
        token, pos = match[1], match.end()
        if can_close and stack and token == _CLOSING_BRACKETS[stack[-1].first]:
            stack.pop().end, expected = pos, _COMMA
        elif expected == token == _COMMA and stack:
            expected = _NAME if stack[-1].first == "{" else _VALUE
            can_close = False
        elif expected == token == _COLON:
            expected = _VALUE
        elif expected == _NAME and token[0] == '"':
            key = _unescape(token)
            expected = _COLON
            can_close = False
        elif expected == _VALUE and token not in ("]", "}", ":", ","):
            value = Value(text, match.start(1))
            root, can_close = root or value, True
            if stack:
                _add_child(stack[-1], key, value)
            if token in _CLOSING_BRACKETS:
                if len(stack) < max_depth:
                    value.children = {} if token == "{" else []
                stack.append(value)
                expected = _NAME if token == "{" else _VALUE
            else:
                value.end, expected = pos, _COMMA
        else:
            return None
    tail_pattern = {_VALUE: _TRUNCATED_SCALAR, _NAME: _TRUNCATED_STRING}.get(
        expected, ""
    )
    return (
        root
        if re.compile(f"{_WHITESPACE}(?:{tail_pattern})?").fullmatch(text, pos)
        else None
    )


def _add_child(parent: Value, key: str | None, child: Value) -> None:
    if isinstance(parent.children, list):
        parent.children.append(child)
    elif parent.children is not None:
        parent.children[key] = child


def _unescape(token: str) -> str:
    """Decode a JSON string. Unpaired surrogates have no UTF-8 form and become ``?`` as in Spark."""
    return (
        json.loads(token).encode(errors="replace").decode()
        if "\\" in token
        else token[1:-1]
    )
