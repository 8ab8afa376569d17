"""Chat templates, with escaping to prevent control token injection from message text."""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class Template:
    r"""A chat template defined by a render function and its reserved control tokens.

    A control token in a message is escaped with a backslash after its first character: `</s>`
    becomes `<\/s>`. Tokens that already look escaped get another backslash, so escaping is
    reversible. All other text is unchanged.

    Provide `render_more` only if later turns render independently of earlier ones:
    `render(earlier + later)` must equal `render(earlier) + render_more(later)`.
    """

    def __init__(
        self,
        render: Callable[[Sequence[Turn]], str],
        controls: Sequence[str] = (),
        render_more: Callable[[Sequence[Turn]], str] | None = None,
    ):
        self.render = render
        self.render_more = render_more
        heads = {c[:1] for c in controls}
        tails = "".join(c[1:] for c in controls)
        if heads & {*tails, "\\"} or "\\" in tails or any(len(c) < 2 for c in controls):
            raise ValueError(
                "a control string needs a first character that the rest never uses"
            )
        pattern = "|".join(
            rf"{re.escape(c[0])}\\*+{re.escape(c[1:])}" for c in controls
        )
        self._lookalike = re.compile(pattern or "(?!)")

    def escape(self, text: str) -> str:
        return self._lookalike.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self._lookalike.sub(lambda match: match[0].replace("\\", "", 1), text)


class MarkedTemplate(Template):
    """A template that wraps each turn in start and end markers so the output can be parsed.

    `markers` maps each known role to its marker pair. Other roles use the (prefix, separator,
    suffix) tuple in `other`, with the role name between the prefix and the separator.
    """

    def __init__(
        self,
        opening: str,
        markers: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        controls: Sequence[str],
    ):
        super().__init__(self._render, controls, self._render_more)
        self._opening = opening
        self._markers = dict(markers)
        self._other = other

    def parse(self, text: str, continued: bool = False) -> list[Turn]:
        """Parse rendered text into unescaped turns. Set `continued` for parts without `opening`."""
        turns = []
        pos = 0 if continued else len(self._opening)
        while pos < len(text):
            role, start, end_marker = self._header(text, pos)
            end = text.index(end_marker, start)
            turns.append(Turn(self.unescape(role), self.unescape(text[start:end])))
            pos = end + len(end_marker)
        return turns

    def _header(self, text: str, pos: int) -> tuple[str, int, str]:
        for role, (start_marker, end_marker) in self._markers.items():
            if text.startswith(start_marker, pos):
                return role, pos + len(start_marker), end_marker
        start_marker, separator, end_marker = self._other
        if not text.startswith(start_marker, pos):
            raise ValueError(f"no turn starts at position {pos}")
        end = text.index(separator, pos + len(start_marker))
        return text[pos + len(start_marker) : end], end + len(separator), end_marker

    def _render(self, turns: Sequence[Turn]) -> str:
        return self._opening + self._render_more(turns)

    def _render_more(self, turns: Sequence[Turn]) -> str:
        prefix, separator, suffix = self._other
        parts = []
        for role, text in turns:
            start_marker, end_marker = self._markers.get(role) or (
                prefix + role + separator,
                suffix,
            )
            parts += start_marker, text, end_marker
        return "".join(parts)


INSTRUCT = MarkedTemplate(
    opening="<s>",
    markers={
        "system": ("[SYS] ", " [/SYS]"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("[ANSWER] ", "</s>"),
    },
    other=("[ROLE] ", " [TEXT] ", " [/TEXT]"),
    controls="<s> </s> [SYS] [/SYS] [INST] [/INST] [ANSWER] [ROLE] [TEXT] [/TEXT]".split(),
)

CHAT_ML = MarkedTemplate(
    opening="",
    markers={
        role: (f"<|im_start|>{role}\n", "<|im_end|>\n")
        for role in ("system", "user", "assistant", "tool")
    },
    other=("<|im_start|><|im_sep|>", "<|im_sep|>", "<|im_end|>\n"),
    controls=["<|im_start|>", "<|im_sep|>", "<|im_end|>"],
)
