"""Chat template rendering, deterministic parsing, and special-token escaping.

    chat = start turn*
    turn = open(role) text close(role)  |  role_open name role_close text turn_close

The parser always decodes `&#NN;` to the character with that code point, provided it is `&` or the
first character of a marker. Escaped text therefore contains no literal markers, so even a
tokenizer that matches special tokens at any position cannot find one.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple


class Turn(NamedTuple):
    """A single chat message with its role and text."""

    role: str
    text: str


class ChatSyntaxError(ValueError):
    """Raised when text does not match the chat grammar."""


def _instruction_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


def _escape(match: re.Match) -> str:
    return f"&#{ord(match[0])};"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by its markers (special tokens).

    Attributes:
        start: Marker that begins a chat.
        roles: Opening and closing markers for each standard role.
        other_role: Markers for any other role, placed before the role name, between the name and
            the text, and after the text.
        reserved: Additional tokenizer special tokens that must not appear unescaped in text.
    """

    start: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_instruction_markers)
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    reserved: tuple[str, ...] = ("<unk>",)

    def __post_init__(self) -> None:
        openers = [
            self.start,
            self.other_role[0],
            *(opener for opener, _ in self.roles.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError("the start and all opening markers must differ")
        if any(marker[:1] in "&#0123456789;" for marker in self.markers):
            raise ValueError(
                "a marker may neither be empty nor begin like a part of an escape"
            )
        if any(
            current.startswith(prev) for prev, current in pairwise(sorted(self.markers))
        ):
            raise ValueError("no marker may be the beginning of another")

    @cached_property
    def markers(self) -> frozenset[str]:
        """All special tokens, including reserved ones."""
        role_markers = (marker for pair in self.roles.values() for marker in pair)
        return frozenset({self.start, *role_markers, *self.other_role, *self.reserved})

    @cached_property
    def _marker(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, sorted(self.markers))) + ")")

    @cached_property
    def _escapable(self) -> str:
        return "".join(sorted({"&", *(marker[0] for marker in self.markers)}))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(
            "&#(" + "|".join(str(ord(char)) for char in self._escapable) + ");"
        )

    @cached_property
    def _conflicts(self) -> list[re.Pattern]:
        """Patterns to escape, in order: markers, markers and escapes, all escapable characters."""
        marker = self._marker.pattern
        escaped = self._escaped.pattern
        patterns = (
            f"(?={marker}).",
            f"(?={marker}|{escaped}).",
            f"[{re.escape(self._escapable)}]",
        )
        return [re.compile(pattern, re.DOTALL) for pattern in patterns]

    def unescape(self, text: str) -> str:
        """Decode the escape sequences in a segment of a formatted chat."""
        return self._escaped.sub(lambda match: chr(int(match[1])), text)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a chat, or a sequence of complete turns, without backtracking."""
        tokens = iter(self._marker.split(formatted.removeprefix(self.start)))

        def read_until(closer: str) -> str:
            text = next(tokens)
            if next(tokens, None) != closer:
                raise ChatSyntaxError(f"expected {closer}")
            return self.unescape(text)

        turns = []
        roles = {opener: role for role, (opener, _) in self.roles.items()}
        while not next(tokens):
            if (opener := next(tokens, None)) is None:
                return turns
            if opener in roles:
                turns.append(
                    Turn(roles[opener], read_until(self.roles[roles[opener]][1]))
                )
            elif opener == self.other_role[0]:
                turns.append(
                    Turn(read_until(self.other_role[1]), read_until(self.other_role[2]))
                )
            else:
                raise ChatSyntaxError(f"{opener} opens no turn")
        raise ChatSyntaxError("there is text outside the turns")

    def _spellings(self, turn: Turn) -> Iterator[Turn]:
        yield turn
        for pattern in self._conflicts:
            yield Turn(pattern.sub(_escape, turn.role), pattern.sub(_escape, turn.text))

    def render(self, turn: Turn) -> tuple[str, str, str]:
        """Render a turn as (opening, text, closing) at the lowest escape level that round-trips."""
        prefix, separator, suffix = self.other_role
        for name, text in self._spellings(turn):
            opening, closing = self.roles.get(turn.role) or (
                prefix + name + separator,
                suffix,
            )
            try:
                if self.parse(opening + text + closing) == [turn]:
                    return opening, text, closing
            except ChatSyntaxError:
                continue
        raise ChatSyntaxError("the template cannot express this turn")
