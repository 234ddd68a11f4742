"""Brute-force reference implementation of the conversation trie."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping


def group_turns_by_conversation(
    rows: Iterable[tuple],
) -> dict[int, list[tuple[str, str]]]:
    """Group ``(conv_id, turn, role, text)`` rows into a list of ``(role, text)`` per conversation, ordered by turn."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def reference_trie_nodes(
    conversations: Mapping[int, list[tuple[str, str]]],
) -> list[dict]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]

    def build_node(prefix: tuple) -> dict:
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        terminal_ids = [
            str(conv_id)
            for conv_id in ids_by_prefix[prefix]
            if len(conversations[conv_id]) == len(prefix)
        ]
        return {
            "conv_id": ids_by_prefix[prefix][0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids_by_prefix[prefix]),
            "n_children": parents.count(prefix),
            "n_leaves": len(set(subtree) - set(parents)),
            "saved_tokens": sum(
                (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode())
                for path in subtree
                if path
            ),
            "ends_sha256": hashlib.sha256(",".join(terminal_ids).encode()).hexdigest(),
        }

    return [build_node(prefix) for prefix in ids_by_prefix]
