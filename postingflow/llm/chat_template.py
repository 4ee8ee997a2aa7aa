"""Chat templates that delimit conversation turns and escape text to prevent control string injection."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

# A (role, text) pair.
Turn = tuple[str, str]

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def _default_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open and close each role's text, and the roles whose text a model learns.

    A role without `markers` of its own is spelled out between the first two of `other_role`. With
    `learns_closing` the control string after a learned text is learned too, which teaches a model to stop.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_default_markers)
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learns_closing: bool = False

    def __post_init__(self):
        controls = self.controls
        if any(
            len(control) < 2
            or "\\" in control
            or sum(control in other for other in controls) > 1
            for control in controls
        ):
            raise ValueError(
                "control strings need two characters and no backslash, and none may hold another"
            )

    @cached_property
    def controls(self) -> tuple[str, ...]:
        return (
            *(control for pair in self.markers.values() for control in pair),
            *self.other_role,
        )

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    @cached_property
    def _unsafe(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and after the first character of each control string."""
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def segments(self, turn: Turn) -> list[str]:
        """Return alternating control strings and escaped texts. The second-to-last segment is the turn's text."""
        role, text = turn
        if role in self.markers:
            opening, closing = self.markers[role]
            return [opening, self.escape(text), closing]
        role_marker, text_marker, closing = self.other_role
        return [role_marker, self.escape(role), text_marker, self.escape(text), closing]

    def render(self, turns: Iterable[Turn]) -> str:
        return "".join(segment for turn in turns for segment in self.segments(turn))

    def parse(self, formatted: str) -> list[Turn]:
        """Parse the output of `render` back into turns."""
        role_by_opening = {opening: role for role, (opening, _) in self.markers.items()}
        segments = self._control.split(formatted)
        turns = []
        for before, control, after in zip(
            segments[::2], segments[1::2], segments[2::2]
        ):
            if control in role_by_opening:
                turns.append((role_by_opening[control], self.unescape(after)))
            elif control == self.other_role[1]:
                turns.append((self.unescape(before), self.unescape(after)))
        return turns
