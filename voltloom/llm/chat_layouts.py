"""Normalize JSON records in different chat layouts to one schema, using only Spark SQL functions.

A record's schema fingerprint is the hash of its nested field paths, such as `messages[].role`. A
dataset has few distinct fingerprints regardless of its size. Each is matched once against the
declared layouts, and a join on the fingerprint selects the mapping for every record.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.operators.joins import broadcast_if_small
from voltloom.sources.scratch import checkpointed

# Maximum nesting depth to traverse. Values at this depth are treated as leaves.
MAX_DEPTH = 6


@dataclass(frozen=True)
class RoleField:
    """The path of a role field, with aliases from layout-specific names to standard roles."""

    path: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def read(self, value: Column) -> Column:
        """Return the role in `value` with aliases resolved, or an empty string if missing."""
        raw_role = F.coalesce(_extract_text(value, self.path), F.lit(""))
        alias_cases = (
            F.when(raw_role == alias, role) for alias, role in self.aliases.items()
        )
        return F.coalesce(*alias_cases, raw_role)


@dataclass(frozen=True)
class TurnMapping:
    """A mapping for one turn, which joins the non-empty texts at `paths` with blank lines."""

    role: str | RoleField
    paths: Sequence[str]
    omit_if_empty: bool = False

    def turns(self, value: Column) -> Column:
        """Extract the turn from `value` as a one-element array, or an empty array if omitted."""
        role = F.lit(self.role) if isinstance(self.role, str) else self.role.read(value)
        parts = F.array_remove(
            F.array(*(_extract_text(value, path) for path in self.paths)), ""
        )
        turns = F.array(
            F.struct(role.alias("role"), F.array_join(parts, "\n\n").alias("text"))
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.omit_if_empty
            else turns
        )


@dataclass(frozen=True)
class ArrayMapping:
    """A mapping for each element of the array at `path`; step paths are relative to the element."""

    path: str
    steps: Sequence[TurnMapping]

    def turns(self, value: Column) -> Column:
        """Extract the turns of all elements into one array, preserving order."""
        elements = F.try_variant_get(value, f"$.{self.path}", "array<variant>")
        nested_turns = F.transform(
            elements, lambda element: _concat_turns(self.steps, element)
        )
        return F.coalesce(F.flatten(nested_turns), F.array())


@dataclass(frozen=True)
class ChatLayout:
    """A mapping for records that contain all `required` paths. Extra fields are allowed."""

    name: str
    required: Sequence[str]
    steps: Sequence[TurnMapping | ArrayMapping]


def _make_prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> ChatLayout:
    steps = [
        _SYSTEM_TURN,
        TurnMapping("user", prompt_paths),
        TurnMapping("assistant", [response_path]),
    ]
    return ChatLayout(name, [prompt_paths[0], response_path], steps)


_SYSTEM_TURN = TurnMapping("system", ["system", "system_prompt"], omit_if_empty=True)
_MESSAGE_MAPPINGS = [
    _SYSTEM_TURN,
    ArrayMapping(
        "messages", [TurnMapping(RoleField("role"), ["content", "content[].text"])]
    ),
]
_SHAREGPT_ROLE = RoleField("from", {"human": "user", "gpt": "assistant"})

# Common layouts in public instruction and chat datasets. The first matching layout is used.
LAYOUTS = (
    ChatLayout(
        "messages", ["messages[].role", "messages[].content"], _MESSAGE_MAPPINGS
    ),
    ChatLayout(
        "message_parts",
        ["messages[].role", "messages[].content[].text"],
        _MESSAGE_MAPPINGS,
    ),
    ChatLayout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        [
            _SYSTEM_TURN,
            ArrayMapping("conversations", [TurnMapping(_SHAREGPT_ROLE, ["value"])]),
        ],
    ),
    ChatLayout(
        "content_parts",
        ["contents[].role", "contents[].parts[].text"],
        [
            ArrayMapping(
                "contents",
                [
                    TurnMapping(
                        RoleField("role", {"model": "assistant"}), ["parts[].text"]
                    )
                ],
            )
        ],
    ),
    _make_prompt_response_layout(
        "instruction_output", ["instruction", "input"], "output"
    ),
    _make_prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _make_prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _make_prompt_response_layout("prompt_response", ["prompt"], "response"),
    _make_prompt_response_layout("question_answer", ["question"], "answer"),
)


def extract_field_paths(record: Column | str) -> Column:
    """Return the sorted, distinct paths of a JSON string's scalars and nulls; `[]` marks arrays."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = F.map_entries(value.try_cast("map<string, variant>"))
        elements = value.try_cast("array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda f: make_node(F.concat_ws(".", path, f["key"]), f["value"]),
            ),
            F.transform(
                elements,
                lambda item: make_node(F.concat_ws("", path, F.lit("[]")), item),
            ),
            F.array(parent),
        )

    leaves = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_DEPTH)),
        F.array(make_node(F.lit(None).cast("string"), F.try_parse_json(record))),
        lambda nodes, _: F.flatten(F.transform(nodes, expand_node)),
    )
    return F.sort_array(F.array_distinct(F.array_compact(leaves["path"])))


def profile_schemas(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return `paths`, `n_records` and `layout` for each `fingerprint` of the JSON column `record`.

    A null layout identifies a schema that has no mapping yet.
    """
    layout_cases = (
        F.when(
            F.size(F.array_except(F.lit(list(layout.required)), "paths")) == 0,
            layout.name,
        )
        for layout in layouts
    )
    return (
        records.select(extract_field_paths("record").alias("paths"))
        .groupBy(F.xxhash64("paths").alias("fingerprint"))
        .agg(F.min("paths").alias("paths"), F.count("*").alias("n_records"))
        .withColumn("layout", F.coalesce(*layout_cases))
    )


def normalize_conversations(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Convert `records` (conv_id, record) to `conv_id`, `fingerprint`, `layout` and `turns`.

    `turns` is an array of (role, text), where null roles and texts become empty strings. A record
    that is null, is invalid JSON or matches no layout gets a null layout and null turns. Each input
    row produces one output row regardless of its id, and other columns are ignored.
    """
    layout_lookup = checkpointed(
        profile_schemas(records, layouts).select("fingerprint", "layout")
    )
    value = F.col("value")
    turn_cases = (
        F.when(F.col("layout") == layout.name, _concat_turns(layout.steps, value))
        for layout in layouts
    )
    return (
        records.select(
            "conv_id",
            F.xxhash64(extract_field_paths("record")).alias("fingerprint"),
            F.try_parse_json("record").alias("value"),
        )
        .join(
            broadcast_if_small(layout_lookup, layout_lookup.count()),
            "fingerprint",
            "left",
        )
        .select(
            "conv_id", "fingerprint", "layout", F.coalesce(*turn_cases).alias("turns")
        )
    )


def turns_from_rows(df: DataFrame) -> DataFrame:
    """Aggregate rows (conv_id, turn, role, text) into canonical `turns` for each `conv_id`.

    Turns are sorted by number, nulls last, and then by role and text. Duplicates are preserved.
    Each conversation is one training example and becomes one row, which must fit in task memory.
    Rows with a null `conv_id` belong to no conversation and are dropped.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sortable_turn = F.struct(
        F.col("turn").isNull(), "turn", F.struct(role, text).alias("said")
    )
    return (
        df.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(sortable_turn))["said"].alias("turns"))
    )


def _concat_turns(steps: Sequence[TurnMapping | ArrayMapping], value: Column) -> Column:
    return F.concat(*(step.turns(value) for step in steps))


def _extract_text(value: Column, path: str) -> Column:
    """Return the scalar at `path` as a string, or null. Array paths concatenate their matches."""
    array_path, is_array, subpath = path.partition("[].")
    if is_array:
        elements = F.try_variant_get(value, f"$.{array_path}", "array<variant>")
        return F.array_join(
            F.transform(elements, lambda element: _extract_text(element, subpath)), ""
        )
    node = F.try_variant_get(value, f"$.{path}", "variant")
    return F.when(
        ~F.schema_of_variant(node).rlike("^(ARRAY|OBJECT)"), node.try_cast("string")
    )
