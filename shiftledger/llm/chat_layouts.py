"""Recognising the layout of chat records by their field paths, and mapping them to turns.

A record's fingerprint is a hash of its nested field paths, such as `messages[].role`. Only paths
that some layout reads are hashed, so metadata and the order of fields make no difference. Layouts
are declarations, and all the work is done by built-in functions.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.tables import pack_row, unpack_rows

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleTurnSpec:
    """One turn of a fixed `role`, whose text is at `path`. Any text at `addendum` is appended."""

    role: str
    path: str
    addendum: str | None = None
    optional: bool = False

    def path_sets(self) -> list[set[str]]:
        sets = (
            [{self.path}, {self.path, self.addendum}]
            if self.addendum
            else [{self.path}]
        )
        return [set(), *sets] if self.optional else sets

    def turns(self, record: Column) -> Column:
        text = _extract_text(record, self.path)
        if self.addendum:
            text = F.concat_ws(
                "\n\n", text, F.nullif(_extract_text(record, self.addendum), F.lit(""))
            )
        wanted = text != "" if self.optional else F.lit(True)
        return F.when(wanted, F.array(_turn_struct(F.lit(self.role), text))).otherwise(
            F.array()
        )


@dataclass(frozen=True)
class MessagesSpec:
    """Turns that name their own role: those in the array at `path`, or else the record itself."""

    role: str
    text: str
    path: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def path_sets(self) -> list[set[str]]:
        prefix = f"{self.path}[]." if self.path else ""
        return [{prefix + self.role, prefix + self.text}]

    def turns(self, record: Column) -> Column:
        if self.path is None:
            return F.array(self._turn_of(record))
        messages = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.transform(messages, lambda message: self._turn_of(message))

    def _turn_of(self, message: Column) -> Column:
        role = named = _extract_text(message, self.role)
        for alias, canonical in self.aliases.items():
            role = F.when(named == alias, canonical).otherwise(role)
        return _turn_struct(role, _extract_text(message, self.text))


Layouts = Mapping[str, Sequence[FixedRoleTurnSpec | MessagesSpec]]

_SYSTEM_TURN = FixedRoleTurnSpec("system", "system", optional=True)
LAYOUTS: Layouts = {
    "single_message": [MessagesSpec("role", "text")],
    "messages": [_SYSTEM_TURN, MessagesSpec("role", "content", "messages")],
    "speakers": [
        _SYSTEM_TURN,
        MessagesSpec(
            "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "prompt": [
        _SYSTEM_TURN,
        FixedRoleTurnSpec("user", "prompt"),
        FixedRoleTurnSpec("assistant", "completion"),
    ],
    "instruction": [
        _SYSTEM_TURN,
        FixedRoleTurnSpec("user", "instruction", "input"),
        FixedRoleTurnSpec("assistant", "output"),
    ],
    "question": [
        _SYSTEM_TURN,
        FixedRoleTurnSpec("user", "question", "context"),
        FixedRoleTurnSpec("assistant", "answer.text"),
    ],
}


def with_turns(
    rows: DataFrame, record: Column, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add the `fingerprint`, `layout` and canonical `turns` (role, text) of each `record`.

    That is a variant: `try_parse_json` of JSON text, or `as_record` of typed columns. A record that
    is null or of no known layout keeps its row, with null for layout and turns. A field that is
    present but null reads as empty.
    """
    readers = _index_layouts_by_paths(layouts)
    known = sorted({path for paths in readers for path in paths})
    depth = max(1 + path.count(".") + path.count("[]") for path in known)
    parsed = rows.select(pack_row(), record.alias("record"))

    found = F.transform(
        _leaf_paths(F.col("record"), depth), lambda path: F.substr(path, F.lit(2))
    )
    fingerprint = F.md5(F.array_join(F.array_intersect(F.lit(known), found), "\n"))
    names = {_fingerprint(paths): name for paths, name in readers.items()}
    lookup = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    turns = F.lit(None).cast(TURNS_SCHEMA)
    for name, parts in layouts.items():
        mapped = F.concat(*(part.turns(F.col("record")) for part in parts))
        turns = F.when(F.col("layout") == name, mapped).otherwise(turns)

    mapped_rows = (
        parsed.withColumn("fingerprint", fingerprint)
        .withColumn("layout", F.try_element_at(lookup, F.col("fingerprint")))
        .withColumn("turns", turns)
    )
    return unpack_rows(mapped_rows, "fingerprint", "layout", "turns")


def as_record(*columns: str) -> Column:
    """Typed columns, nested or not, as a record in which null fields are still present."""
    return F.to_variant_object(F.struct(*columns))


def _index_layouts_by_paths(layouts: Layouts) -> dict[tuple[str, ...], str]:
    """Every set of paths that a layout accepts, with and without its optional fields."""
    readers = {}
    for name, parts in layouts.items():
        for choice in product(*(part.path_sets() for part in parts)):
            paths = tuple(sorted(set().union(*choice)))
            if readers.setdefault(paths, name) != name:
                raise ValueError(
                    f"layouts {readers[paths]} and {name} both have the paths {paths}"
                )
    return readers


def _fingerprint(paths: Sequence[str]) -> str:
    return hashlib.md5("\n".join(paths).encode(), usedforsecurity=False).hexdigest()


def _leaf_paths(value: Column, depth: int) -> Column:
    """The paths from a variant to its scalars and nulls that take at most `depth` steps."""
    fields = F.try_variant_get(value, "$", "map<string, variant>")
    items = F.try_variant_get(value, "$", "array<variant>")
    steps = F.coalesce(
        F.transform(
            F.map_entries(fields),
            lambda e: _path_step_struct(F.concat(F.lit("."), e.key), e.value),
        ),
        F.transform(items, lambda item: _path_step_struct(F.lit("[]"), item)),
    )

    def onward(step: Column) -> Column:
        return F.transform(
            _leaf_paths(step.to, depth - 1), lambda rest: F.concat(step.label, rest)
        )

    if depth == 0:
        return F.when(steps.isNull(), F.array(F.lit(""))).otherwise(F.array())
    return F.coalesce(F.flatten(F.transform(steps, onward)), F.array(F.lit("")))


def _path_step_struct(label: Column, to: Column) -> Column:
    return F.struct(label.alias("label"), to.alias("to"))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _extract_text(value: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(value, f"$.{path}", "string"), F.lit(""))
