"""Normalise chat records with mixed layouts into canonical turns, using only Spark SQL functions.

A record's nested field paths are hashed into a schema fingerprint, which selects the layout used to
extract its turns. To support another dataset, add an entry to `LAYOUTS`.
"""

import hashlib
from collections.abc import Sequence
from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_intersect,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract_all,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from bonusgrid.llm.columns import bind, case_when, with_fields

# Maps role names used in public chat datasets to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


class Turn(NamedTuple):
    """A turn with a fixed role, whose text is the given fields joined by blank lines.

    The turn is omitted if all its fields are optional and empty.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def read(self, record: Column) -> Column:
        texts = (
            nullif(_text(record, path), lit(""))
            for path in self.required + self.optional
        )
        turns = F.array(_turn_struct(lit(self.role), concat_ws("\n\n", *texts)))
        return turns if self.required else F.filter(turns, lambda turn: turn.text != "")


class TurnList(NamedTuple):
    """Paths to an array of turns and to the role and text within each element."""

    array: str
    role: str
    text: str
    aliases: dict[str, str] | None = None

    @property
    def required(self) -> tuple[str, ...]:
        return f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"

    @property
    def optional(self) -> tuple[str, ...]:
        return ()

    def read(self, record: Column) -> Column:
        def parse_turn(element: Column) -> Column:
            role = _text(element, self.role)
            canonical = (
                coalesce(_lookup(self.aliases, role), role) if self.aliases else role
            )
            return _turn_struct(canonical, _text(element, self.text))

        return transform(
            try_variant_get(record, f"$.{self.array}", "array<variant>"), parse_turn
        )


Layouts = dict[str, Sequence[Turn | TurnList]]

_SYSTEM = Turn("system", optional=("system",))
LAYOUTS: Layouts = {
    "messages": (_SYSTEM, TurnList("messages", "role", "content")),
    "speakers": (_SYSTEM, TurnList("conversations", "from", "value", ROLE_ALIASES)),
    "thread": (TurnList("thread.posts", "author.role", "content.text"),),
    "instruction": (
        _SYSTEM,
        Turn("user", ("instruction",), optional=("input",)),
        Turn("assistant", ("output",)),
    ),
    "completion": (
        _SYSTEM,
        Turn("user", ("prompt",)),
        Turn("assistant", ("completion",)),
    ),
    "response": (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("response",))),
    "question": (
        Turn("user", ("question",), optional=("context",)),
        Turn("assistant", ("answer",)),
    ),
}


def normalise_turns(
    records: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Parse the JSON in `column` and add `fingerprint`, `layout` and `turns` (role, text).

    The fingerprint covers only paths used by a layout and ignores field order and metadata. A null
    role or text becomes an empty string. Records that are null, are invalid JSON, or match zero or
    multiple layouts are kept with null layout and turns; `find_unknown_layouts` reports them.
    Each row is converted in full and independently. Existing output columns are replaced, and all
    others pass through. Empty input produces empty output.
    """
    all_parts = chain.from_iterable(layouts.values())
    known_paths = sorted(
        {path for part in all_parts for path in part.required + part.optional}
    )
    layout_lookup = _layouts_by_fingerprint(layouts)

    def normalise_record(record: Column) -> Column:
        def apply_layout(fingerprint: Column) -> Column:
            layout = _lookup(layout_lookup, fingerprint)
            cases = [
                (layout == name, concat(*(part.read(record) for part in parts)))
                for name, parts in layouts.items()
            ]
            return struct(
                fingerprint.alias("fingerprint"),
                layout.alias("layout"),
                case_when(cases).alias("turns"),
            )

        matched_paths = array_intersect(lit(known_paths), field_paths(record))
        return bind(sha2(array_join(matched_paths, "\n"), 256), apply_layout)

    return with_fields(records, bind(try_parse_json(column), normalise_record))


def find_unknown_layouts(
    records: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Count the records that no layout can convert, grouped by their field `paths`."""
    normalised = normalise_turns(
        records.select(col(column).alias("json")), "json", layouts
    )
    paths = field_paths(try_parse_json("json")).alias("paths")
    return normalised.filter("turns IS NULL").select(paths).groupBy("paths").count()


def field_paths(record: Column) -> Column:
    """Return the sorted paths of all nested fields in a variant, such as `messages[].role`.

    Paths are parsed from the schema string, e.g. `OBJECT<messages: ARRAY<OBJECT<role: STRING>>>`,
    using a stack of parent path prefixes.
    """
    tokens = regexp_extract_all(
        schema_of_variant(record),
        lit(r"(?:`(?:[^`]++|``)*+`|\w+): |OBJECT<|ARRAY<|>"),
        0,
    )

    def make_state(stack: Column, current: Column, paths: Column) -> Column:
        return struct(
            stack.alias("stack"), current.alias("current"), paths.alias("paths")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        path = concat(acc.stack[0], left(token, length(token) - 2))
        prefix = when(acc.current == "", "").otherwise(concat(acc.current, lit(".")))
        pushed = array_prepend(acc.stack, prefix)
        popped = F.slice(acc.stack, 2, size(acc.stack))
        return (
            when(token == "OBJECT<", make_state(pushed, acc.current, acc.paths))
            .when(
                token == "ARRAY<",
                make_state(pushed, concat(acc.current, lit("[]")), acc.paths),
            )
            .when(token == ">", make_state(popped, acc.current, acc.paths))
            .otherwise(make_state(acc.stack, path, array_append(acc.paths, path)))
        )

    empty = F.array().cast("array<string>")
    return sort_array(
        aggregate(tokens, make_state(empty, lit(""), empty), consume_token).paths
    )


def _layouts_by_fingerprint(layouts: Layouts) -> dict[str, str]:
    """Map fingerprints to layout names, hashing required paths with each optional path subset."""
    layout_lookup = {}
    for name, parts in layouts.items():
        required = [path for part in parts for path in part.required]
        optional = [path for part in parts for path in part.optional]
        for count in range(len(optional) + 1):
            for subset in combinations(optional, count):
                paths = "\n".join(sorted({*required, *subset}))
                existing = layout_lookup.setdefault(
                    hashlib.sha256(paths.encode()).hexdigest(), name
                )
                if existing != name:
                    raise ValueError(
                        f"the layouts {existing} and {name} cannot be told apart"
                    )
    return layout_lookup


def _text(record: Column, path: str) -> Column:
    return try_variant_get(record, f"$.{path}", "string")


def _turn_struct(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


def _lookup(table: dict[str, str], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(table)), lit(list(table.values()))), key
    )
