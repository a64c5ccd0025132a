"""Typed content parts of a chat turn, and a visitor that renders them with the chat template.

A turn consists of ``<|im_start|>role``, a newline, the content, ``<|im_end|>`` and a newline. Each
attachment is rendered as a placeholder such as ``<|image|>``. All special tokens start with ``<|``,
which is escaped in text content, so text cannot inject a turn or a placeholder.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from math import ceil
from typing import NamedTuple
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_NEEDS_ESCAPE = re.compile(r"<(?=[|\\])")
_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


class TokenCosts(NamedTuple):
    """Parameters for estimating how many tokens a model's encoders produce per attachment."""

    image_patch_pixels: int = 28
    per_audio_second: float = 25.0
    per_document_page: int = 256
    of_unknown_size: int = 256


class Text(NamedTuple):
    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def to_part(raw_part: Mapping) -> Part:
    """Build a part based on ``type``, which defaults to text. Unknown types become documents."""
    kind = (raw_part.get("type") or "text").lower()
    if kind == "text":
        return Text(raw_part.get("text") or "")
    attachment_cls = {"image": Image, "audio": Audio}.get(kind, Document)
    return attachment_cls(*map(raw_part.get, attachment_cls._fields))


@dataclass
class Flattener:
    """Renders turns sequentially, recording attachments and loss spans."""

    costs: TokenCosts
    length: int = 0
    turns: int = 0
    pieces: list[str] = field(default_factory=list)
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _texts: list[str] = field(default_factory=list)
    _is_learned: bool = False

    def add_turn(self, role: str, parts: list[Part], is_learned: bool) -> None:
        self._is_learned = is_learned
        self._write(f"{TURN_START}{quote(role)}\n")
        for part in parts:
            part.accept(self)
        self._write_texts()
        self._write(TURN_END)
        self.turns += 1

    def visit_text(self, part: Text) -> None:
        self._texts.append(part.text)

    def visit_image(self, part: Image) -> None:
        patch_size = self.costs.image_patch_pixels
        num_patches = ceil(_sanitize_size(part.width) / patch_size) * ceil(
            _sanitize_size(part.height) / patch_size
        )
        self._attach("image", part.uri, num_patches)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            ceil(_sanitize_size(part.seconds) * self.costs.per_audio_second),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            ceil(_sanitize_size(part.pages) * self.costs.per_document_page),
        )

    def _attach(self, kind: str, uri: str | None, tokens: int) -> None:
        self._write_texts()
        tokens = tokens or self.costs.of_unknown_size
        self.attachments.append(
            {"kind": kind, "uri": uri, "start": self.length, "tokens": tokens}
        )
        self._write(f"<|{kind}|>")

    def _write_texts(self) -> None:
        """Flush buffered text parts, escaping them together since a special token may span them."""
        text, self._texts = escape("".join(self._texts)), []
        if text and self._is_learned:
            self.loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        self._write(text)

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def escape(text: str) -> str:
    """Insert a backslash after each ``<`` that is followed by a pipe or a backslash."""
    return _NEEDS_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return text.replace("<\\", "<")


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn, leaving attachment placeholders in place."""
    return (
        (unquote(role), unescape(content)) for role, content in _TURN.findall(formatted)
    )


def _sanitize_size(value: float | None) -> float:
    """Return the size as a float, or 0 if it is missing or out of range."""
    return float(value) if value is not None and 0 < value < 2**24 else 0.0
