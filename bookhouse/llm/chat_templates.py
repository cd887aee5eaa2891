"""Chat templates and black-box detection of turn offsets in their output.

A template is any function from messages to text. No assumptions are made about its markers: turns
are located by rendering successively longer prefixes of a conversation and diffing the results.
"""

import os
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

ASSISTANT = "assistant"

_CONTROL_TOKEN_PREFIX = re.compile(r"<(\\*\|)")
_ESCAPED_TOKEN_PREFIX = re.compile(r"<\\(\\*\|)")
_MARKED_TURN = re.compile(
    r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL
)


class Message(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Message]], str]


class TurnSpan(NamedTuple):
    """End-exclusive code point offsets of a turn and its message text in the rendered output."""

    role: str
    start: int | None
    end: int | None
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    text: str
    turns: list[TurnSpan]
    rewrites_history: bool


def marked_turns(messages: Sequence[Message]) -> str:
    """Apply the default template, escaping roles and texts so they cannot inject turn markers."""
    return "".join(
        f"<|im_start|>{escape(role)}<|im_sep|>{escape(text)}<|im_end|>\n"
        for role, text in messages
    )


def parse_marked_turns(rendered: str) -> list[Message]:
    """Parse the output of :func:`marked_turns` back into messages."""
    return [Message(*map(unescape, turn)) for turn in _MARKED_TURN.findall(rendered)]


def escape(text: str) -> str:
    """Escape control tokens by inserting an extra backslash between ``<`` and ``|``."""
    return _CONTROL_TOKEN_PREFIX.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_TOKEN_PREFIX.sub(r"<\1", text)


def render(template: Template, messages: Sequence[Message]) -> Rendering:
    """Render ``messages`` and locate each turn. Any preamble is included in the first turn.

    A template rewrites history if a later turn changes the output for earlier ones, e.g. by
    dropping their reasoning. Turn offsets are then None, but text offsets are still computed.
    """
    previous, turns = "", []
    for index, message in enumerate(messages):
        prefix = messages[: index + 1]
        current = template(prefix)
        if not current.startswith(previous):
            return _render_with_history_rewrite(template, messages)
        text_span = _find_text_span(template, prefix, index, current, len(previous))
        turns.append(TurnSpan(message.role, len(previous), len(current), *text_span))
        previous = current
    return Rendering(previous, turns, rewrites_history=False)


def _render_with_history_rewrite(
    template: Template, messages: Sequence[Message]
) -> Rendering:
    rendered = template(messages)
    turns = []
    offset = 0
    for index, message in enumerate(messages):
        start, offset = _find_text_span(template, messages, index, rendered, offset)
        turns.append(TurnSpan(message.role, None, None, start, offset))
    return Rendering(rendered, turns, rewrites_history=True)


def _find_text_span(
    template: Template,
    messages: Sequence[Message],
    index: int,
    rendered: str,
    offset: int,
) -> tuple[int, int]:
    """Locate a message's text by substituting two placeholders and comparing the renderings.

    From ``offset`` onwards, their common prefix and suffix are markup.
    """
    before, (role, _), after = messages[:index], messages[index], messages[index + 1 :]
    output_a, output_b = (
        template([*before, Message(role, text), *after])[offset:] for text in "ab"
    )
    if output_a == output_b:
        return offset, offset
    start = offset + len(os.path.commonprefix([output_a, output_b]))
    end = len(rendered) - len(os.path.commonprefix([output_a[::-1], output_b[::-1]]))
    return (start, end) if start <= end else (offset, offset)
