"""Render canonical turns as training text with loss spans, and parse that text back into turns.

This module uses only Spark SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.llm.corpus import normalize_text
from voltloom.llm.expressions import let, replace_each, running_totals

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders turns as `opening`, role, newline, text, `closing` and newline.

    In roles and texts, backslashes, both markers and the `reserved` strings are each escaped as a
    backslash and a digit. This prevents turn injection and keeps rendering reversible.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("###",)
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self._controls[1:]
        if len(controls) > 9 or any(
            not c or c[0].isdigit() or _ESCAPE in c for c in controls
        ):
            raise ValueError(
                "Use up to nine control strings, without backslash or leading digit"
            )
        if any(
            self.closing.endswith(self.closing[:size])
            for size in range(1, len(self.closing))
        ):
            raise ValueError("The closing marker must not be able to overlap itself")
        if self.closing in self.opening or "\n" in self.opening + self.closing:
            raise ValueError("The markers must differ and be free of newlines")

    def escape(self, text: Column) -> Column:
        """Escape all control strings in `text`. Null becomes an empty string."""
        return replace_each(normalize_text(text), self._escapes)

    def unescape(self, text: Column) -> Column:
        """Restore the control strings replaced by `escape`."""
        return replace_each(text, (pair[::-1] for pair in reversed(self._escapes)))

    def render(self, turns: Column | str) -> Column:
        """Render turns as a struct of the `formatted` text and its `loss_spans`.

        Each span covers the escaped text of one `trained_role` turn, excluding markers. Offsets
        are 0-based code point positions, with `start` inclusive and `end` exclusive.
        """
        suffix = self.closing + "\n"

        def render_turn(turn: Column) -> Column:
            role = replace_each(self.escape(turn["role"]), [("\n", _ESCAPE + "n")])
            return F.struct(
                F.concat(F.lit(self.opening), role, F.lit("\n")).alias("head"),
                self.escape(turn["text"]).alias("body"),
                (turn["role"] == self.trained_role).alias("trained"),
            )

        def assemble_conversation(parts: Column) -> Column:
            def make_loss_span(part: Column, turn_end: Column) -> Column:
                end = turn_end - len(suffix)
                offsets = (end - F.length(part["body"])).alias("start"), end.alias(
                    "end"
                )
                return F.when(part["trained"], F.struct(*offsets))

            texts = F.transform(
                parts, lambda p: F.concat(p["head"], p["body"], F.lit(suffix))
            )
            turn_ends = let(
                F.transform(texts, lambda text: F.length(text)), running_totals
            )
            return F.struct(
                F.array_join(texts, "").alias("formatted"),
                F.array_compact(F.zip_with(parts, turn_ends, make_loss_span)).alias(
                    "loss_spans"
                ),
            )

        return let(F.transform(turns, render_turn), assemble_conversation)

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation back into an array of (role, text)."""

        def parse_turn(segment: Column) -> Column:
            header = F.substring_index(segment, "\n", 1)
            role = F.substr(header, F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(replace_each(role, [(_ESCAPE + "n", "\n")])).alias(
                    "role"
                ),
                self.unescape(F.substr(segment, F.length(header) + 2)).alias("text"),
            )

        segments = F.split(formatted, rf"\Q{self.closing}\E\n")
        return F.transform(F.array_remove(segments, ""), parse_turn)

    def read_loss_texts(
        self, formatted: Column | str, loss_spans: Column | str
    ) -> Column:
        """Return the unescaped text of each loss span."""

        # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding text. Keep
        # the newline before the span so that a leading U+FEFF is not read as a byte order mark.
        def extract_span(utf32: Column, span: Column) -> Column:
            data = F.substring(
                utf32, span["start"] * 4 - 3, (span["end"] - span["start"] + 1) * 4
            )
            return self.unescape(F.substr(F.decode(data, "UTF-32"), F.lit(2)))

        return let(
            F.encode(formatted, "UTF-32"),
            lambda utf32: F.transform(
                loss_spans, lambda span: extract_span(utf32, span)
            ),
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (_ESCAPE, self.closing, self.opening, *self.reserved)

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (control, f"{_ESCAPE}{index}")
            for index, control in enumerate(self._controls)
        ]


TAGGED_TEMPLATE = ChatTemplate()
CHATML_TEMPLATE = ChatTemplate("<|im_start|>", "<|im_end|>", ("<|endoftext|>",))


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = TAGGED_TEMPLATE
) -> DataFrame:
    """Replace `turns` with `formatted` and `loss_spans`, overwriting those columns if present.

    Empty `turns` produce an empty string, and null `turns` produce nulls. A null role or text is
    treated as empty. All rows and other columns are preserved.
    """
    rendered = F.inline(F.array(template.render("turns")))
    return (
        conversations.drop("formatted", "loss_spans")
        .select("*", rendered)
        .drop("turns")
    )
