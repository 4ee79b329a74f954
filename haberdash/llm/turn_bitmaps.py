"""Traverse the prefix trie of one shard of conversations using vertical bitmaps.

A shard member is a conversation segment. It is attached to its `anchor`, the trie node reached by
the conversation's preceding turns.

Bit i of a bitset represents the shard's i-th member, with members in ascending id order. An
inverted index maps each (position, turn) to the bitset of members with that turn at that position.
Intersecting a node's bitset with one of these postings gives the bitset of a child node.

A node's key is the XOR of its turns' 128-bit keys, which include their positions, so the same node
has the same key in every shard.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

LOCAL_NODE_SCHEMA = """
    shard bigint, place int, parent int, until int, high bigint, low bigint, depth bigint,
    words bigint, least_id bigint, members bigint, ends array<bigint>
"""

# These limits bound the size of a shard's index: each turn may need a bitset over all members.
MAX_SHARD_MEMBERS = 4096
MAX_SHARD_TURNS = 65_536


def split_into_shards(
    members: Iterable[dict], max_members: int
) -> Iterator[list[dict]]:
    shard, turn_count = [], 0
    for member in members:
        shard.append(member)
        turn_count += len(member["turns"])
        if len(shard) >= max_members or turn_count >= MAX_SHARD_TURNS:
            yield shard
            shard, turn_count = [], 0
    if shard:
        yield shard


def traverse_shard(members: list[dict]) -> list[dict]:
    """Return the shard's trie nodes as `LOCAL_NODE_SCHEMA` rows in depth-first order.

    A node's subtree spans the indices [place, until). Non-root anchors have a member count of
    zero, because the segments leading to them have already counted those members.
    """
    anchors = defaultdict(int)
    postings = defaultdict(int)
    members_by_length = defaultdict(int)
    for i, member in enumerate(members):
        bit = 1 << i
        anchors[member["high"], member["low"], member["depth"]] |= bit
        members_by_length[member["length"]] |= bit
        for turn in member["turns"]:
            postings[turn["position"], turn["high"], turn["low"]] |= bit

    nodes = []
    stack = [(bitset, None, *anchor, 0) for anchor, bitset in anchors.items()]
    while stack:
        bitset, parent, high, low, depth, word_count = stack.pop()
        node_index, ended = len(nodes), bitset & members_by_length.get(depth, 0)
        nodes.append(
            {
                "shard": members[0]["number"],
                "place": node_index,
                "parent": parent,
                "until": node_index + 1,
                "high": high,
                "low": low,
                "depth": depth,
                "words": word_count,
                "least_id": members[_lowest_set_bit(bitset)]["conv_id"],
                "members": 0 if parent is None and depth else bitset.bit_count(),
                "ends": [members[i]["conv_id"] for i in _iter_set_bits(ended)],
            }
        )
        remaining = bitset ^ ended
        while remaining:
            member = members[_lowest_set_bit(remaining)]
            if depth - member["depth"] == len(member["turns"]):
                break
            turn = member["turns"][depth - member["depth"]]
            child_bitset = bitset & postings[depth + 1, turn["high"], turn["low"]]
            child_key = high ^ turn["high"], low ^ turn["low"], depth + 1
            stack.append((child_bitset, node_index, *child_key, turn["words"]))
            remaining ^= child_bitset

    for node in reversed(nodes):
        if node["parent"] is not None:
            parent_node = nodes[node["parent"]]
            parent_node["until"] = max(parent_node["until"], node["until"])
    return nodes


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1
