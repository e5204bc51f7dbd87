"""Parse a YAML sequence of mappings, keeping only the requested fields of each entry.

Trees are built from PyYAML parser events instead of with its composer, because one split of a file
may reference an anchor defined in another. Such aliases are left unresolved and substituted later.

Trees are plain JSON values: a scalar is a string or None, a sequence is a list, a mapping is
``{"pairs": [...]}`` where later pairs take precedence, and an unresolved alias is
``{"alias": name}``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import Any

import yaml

Tree = Any

_LOADER = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
_NULL_TAG = "tag:yaml.org,2002:null"
_MERGE_TAG = "tag:yaml.org,2002:merge"
# Unquoted scalars that resolve to a non-string tag.
_IMPLICIT_TAGS = dict.fromkeys(["", "~", "null", "Null", "NULL"], _NULL_TAG) | {
    "<<": _MERGE_TAG
}
# Sentinel key for a pair whose value has not been merged yet.
_MERGE_KEY = True


def _is_kind(kind: str, tree: Tree) -> bool:
    return isinstance(tree, dict) and kind in tree


def _resolve_tag(event: yaml.Event) -> str | None:
    if not isinstance(event, yaml.ScalarEvent):
        return None
    return _IMPLICIT_TAGS.get(event.value) if event.implicit[0] else event.tag


def _expand_merge_keys(pairs: Sequence) -> Iterator:
    for key, value in pairs:
        if key is not _MERGE_KEY or _is_kind("alias", value):
            yield key, value
        else:
            for source in reversed(value) if isinstance(value, list) else [value]:
                yield from (
                    source["pairs"]
                    if _is_kind("pairs", source)
                    else [(_MERGE_KEY, [source])]
                )


def _build_mapping(pairs: Sequence, fields: Collection[str]) -> Tree:
    """Apply resolvable merges, drop unrequested fields and keep the last pair for each key."""
    pairs_by_key = {}
    for key, value in _expand_merge_keys(pairs):
        key = key.lstrip(":") if isinstance(key, str) else key
        if key is _MERGE_KEY:
            dedup_key = repr(value)
        elif _is_kind("alias", key) or isinstance(key, str) and key in fields:
            dedup_key = (str(key),)
            value = (
                value if isinstance(value, str) or _is_kind("alias", value) else None
            )
        else:
            continue
        pairs_by_key.pop(dedup_key, None)
        pairs_by_key[dedup_key] = key, value
    return {"pairs": list(pairs_by_key.values())}


class Entries:
    """The parsed entries of one YAML document.

    ``trees`` holds the entries, ``anchors`` the anchors defined in the document, and ``foreign``
    the names of external anchors it references. ``closed`` is true if the document ends with
    ``...``. Leading colons are stripped from keys.
    """

    def __init__(self, text: str, fields: Collection[str]):
        self.anchors: dict[str, Tree] = {}
        self.foreign: set[str] = set()
        self._fields = fields
        self._events = yaml.parse(text, _LOADER)
        root = next(
            (event for event in self._events if isinstance(event, yaml.NodeEvent)), None
        )
        if not isinstance(root, yaml.SequenceStartEvent):
            raise ValueError("not a sequence")
        self.trees = self._tree(root)
        self.closed = next(self._events).explicit
        if not isinstance(next(self._events), yaml.StreamEndEvent):
            raise ValueError("more than one document")

    def _children(self) -> Iterator[yaml.Event]:
        while not isinstance(event := next(self._events), yaml.CollectionEndEvent):
            yield event

    def _tree(self, event: yaml.NodeEvent) -> Tree:
        if isinstance(event, yaml.AliasEvent):
            if event.anchor not in self.anchors:
                self.foreign.add(event.anchor)
            return self.anchors.get(event.anchor, {"alias": event.anchor})
        if event.anchor in self.anchors:
            raise ValueError(f"repeated anchor {event.anchor}")
        if event.anchor:
            # Recursive aliases resolve to this empty placeholder.
            self.anchors[event.anchor] = {"pairs": []}
        if isinstance(event, yaml.ScalarEvent):
            tree = None if _resolve_tag(event) == _NULL_TAG else event.value
        elif isinstance(event, yaml.SequenceStartEvent):
            tree = [self._tree(child) for child in self._children()]
        else:
            merge_pairs, explicit_pairs = [], []
            for child in self._children():
                key = self._tree(child)
                value = self._tree(next(self._events))
                if _resolve_tag(child) == _MERGE_TAG:
                    merge_pairs.append((_MERGE_KEY, value))
                else:
                    explicit_pairs.append((key, value))
            tree = _build_mapping(merge_pairs + explicit_pairs, self._fields)
        if event.anchor:
            self.anchors[event.anchor] = tree
        return tree


def open_aliases(tree: Tree) -> set[str]:
    if _is_kind("alias", tree):
        return {tree["alias"]}
    children = (
        tree["pairs"]
        if _is_kind("pairs", tree)
        else tree if isinstance(tree, list | tuple) else []
    )
    return set().union(*map(open_aliases, children))


def prune_nested_sequences(tree: Tree) -> Tree:
    """Null out nested sequences, which can be large and are never used by a record."""
    if isinstance(tree, list):
        return [item if isinstance(item, dict) else None for item in tree]
    return tree


def filled(tree: Tree, anchors: Mapping[str, Tree], fields: Collection[str]) -> Tree:
    """Replace unresolved aliases with their anchors, which may contain unresolved aliases too."""
    if _is_kind("alias", tree):
        return anchors[tree["alias"]]
    if _is_kind("pairs", tree):
        return _build_mapping(filled(tree["pairs"], anchors, fields), fields)
    return (
        [filled(item, anchors, fields) for item in tree]
        if isinstance(tree, list)
        else tree
    )


def record(tree: Tree, fields: Collection[str]) -> list[str | None]:
    """Return the field values of a fully resolved entry. Missing or nested values are None."""
    if not _is_kind("pairs", tree):
        raise ValueError("an entry is not a mapping")
    if _MERGE_KEY in (field_values := dict(tree["pairs"])):
        raise ValueError("something other than a mapping is merged")
    return [field_values.get(field) for field in fields]


def records(text: str, fields: Collection[str]) -> list[list[str | None]]:
    """Parse a complete YAML document into records."""
    entries = Entries(text, fields)
    if entries.foreign:
        raise ValueError(f"undefined alias {min(entries.foreign)}")
    return [record(tree, fields) for tree in entries.trees]
