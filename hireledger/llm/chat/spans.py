"""Template-agnostic detection of turn spans in a rendered conversation.

The conversation is rendered after each turn, and the newly appended text is that turn's span. If
the previous output is not a prefix of the new one, the template has rewritten history, for example
by dropping earlier reasoning.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from hireledger.llm.chat.templates import Turn

Render = Callable[[Sequence[Turn]], str]


class TurnSpan(NamedTuple):
    """Code point offsets of a turn (including markup) and of its message. Ends are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    text: str
    turns: list[TurnSpan]
    rewrites_history: bool


def render_with_spans(render: Render, turns: Sequence[Turn]) -> Rendering:
    """Render the turns and compute their spans. The first span includes any preamble."""
    spans, prev_text = [], ""
    for index, turn in enumerate(turns):
        prefix = turns[: index + 1]
        text = render(prefix)
        if not text.startswith(prev_text):
            return _locate_spans_in_full_text(render, turns)
        message_span = _locate_message(render, prefix, index, text)
        spans.append(TurnSpan(turn.role, len(prev_text), len(text), *message_span))
        prev_text = text
    return Rendering(prev_text, spans, rewrites_history=False)


def _locate_spans_in_full_text(render: Render, turns: Sequence[Turn]) -> Rendering:
    """Compute spans from the full rendering when a rewrite invalidates earlier offsets.

    Each turn except the last is assumed to end with its message.
    """
    text, spans, start = render(turns), [], 0
    for index, turn in enumerate(turns):
        text_start, text_end = _locate_message(render, turns, index, text)
        if text_start == len(text):
            text_start = text_end = start
        end = len(text) if index == len(turns) - 1 else max(text_end, start)
        spans.append(TurnSpan(turn.role, start, end, text_start, text_end))
        start = end
    return Rendering(text, spans, rewrites_history=True)


def _locate_message(
    render: Render, turns: Sequence[Turn], index: int, text: str
) -> tuple[int, int]:
    """Find a message's span in `text` by diffing renderings with two different placeholders.

    A substring search would fail if the template trims the message or the markup contains it.
    A message that the template omits gets an empty span at the end of the text.
    """
    role = turns[index].role
    probe_a, probe_b = (
        render([*turns[:index], Turn(role, x), *turns[index + 1 :]]) for x in "01"
    )
    prefix_len = _common_prefix_length(probe_a, probe_b)
    if prefix_len == len(probe_a):
        return len(text), len(text)
    suffix_len = _common_prefix_length(
        probe_a[prefix_len:][::-1], probe_b[prefix_len:][::-1]
    )
    if text.startswith(probe_a[:prefix_len]) and text.endswith(
        probe_a[len(probe_a) - suffix_len :]
    ):
        return prefix_len, max(len(text) - suffix_len, prefix_len)
    # The markup depends on the message, so include everything that differs from the probe.
    start = min(_common_prefix_length(text, probe_a), prefix_len)
    return start, len(text) - min(
        _common_prefix_length(text[start:][::-1], probe_a[::-1]), suffix_len
    )


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high) if left.startswith(right[low:mid], low) else (low, mid - 1)
        )
    return low
