"""Brute-force reference implementation of the conversation prefix trie, for tests."""

from collections import defaultdict
from hashlib import sha256

from tests.llm.texts import split_words


def build_reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Return one row per distinct prefix of the conversations' (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        saved_tokens = (
            (len(ids_by_prefix[node]) - 1) * len(split_words(node[-1][1]))
            for node in subtree
            if node
        )
        nodes.append(
            {
                "conv_id": conv_ids[0],
                "depth": len(prefix),
                "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
                "n_convs": len(conv_ids),
                "n_children": parents.count(prefix),
                "n_leaves": len(set(subtree) - set(parents)),
                "saved_tokens": sum(saved_tokens),
                "ends_sha256": sha256(terminal_ids.encode()).hexdigest(),
            }
        )
    return nodes
