"""Brute-force reference implementations of several operators."""

import re
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import batched, pairwise


def connected_components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return int(node)

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def digest(*texts):
    """Return the SHA-256 hex digest of the concatenated texts."""
    return sha256("".join(texts).encode()).hexdigest()


def hash_merkle_leaf(fields):
    """Hash a row's length-prefixed fields into a Merkle leaf."""
    texts = [None if field is None else str(field) for field in fields]
    return digest(
        *("-" if text is None else f"{len(text.encode())}:{text}" for text in texts)
    )


def build_merkle_tree(leaves, arity):
    """Return the Merkle root and each leaf's proof path of left and right siblings per level."""
    paths = [[] for _ in leaves]
    nodes = list(leaves)
    leaves_per_node = 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_index, path in enumerate(paths):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            path.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes = [digest(*group) for group in groups]
        leaves_per_node = leaves_per_node * arity
    return nodes[0], paths


def build_merkle_entries(docs, arity=2):
    """Return each document's ID, leaf hash, language subtree root, root and proof path."""
    leaves_by_lang = defaultdict(list)
    for row in docs:
        leaf = hash_merkle_leaf(
            [row.doc_id, row.source, row.lang, row.n_chars, row.text]
        )
        leaves_by_lang[row.lang is not None, (row.lang or "").encode()].append(
            (row.doc_id, leaf)
        )
    sorted_groups = [
        sorted(
            leaves_by_lang[lang],
            key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]),
        )
        for lang in sorted(leaves_by_lang)
    ]
    subtrees = [
        build_merkle_tree([leaf for _, leaf in leaves], arity)
        for leaves in sorted_groups
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, path + upper_path)
        for leaves, (subroot, paths), upper_path in zip(
            sorted_groups, subtrees, upper_paths
        )
        for (doc_id, leaf), path in zip(leaves, paths)
    ]


def find_conversation_faults(rows):
    """Return the first fault detected in each ``(role, text)`` row, or None for a valid row."""
    faults = []
    for position, (role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in rows[:position]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(rows, costs=(1, 2, 5, 5)):
    """Return the cost, audit string and turns of the cheapest repair, using uniform-cost search."""
    rerole_cost, delete_cost, insert_cost, truncated_cost = costs
    faults = find_conversation_faults(rows)
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, position, turns = heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, turns
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        for role in ("user", "assistant"):
            heappush(
                queue, (cost + insert_cost, audit + "I", position, (*turns, (role, "")))
            )
        if position < len(rows):
            heappush(queue, (cost + delete_cost, audit + "D", position + 1, turns))
            if faults[position] not in ("blank", "duplicate"):
                cost += truncated_cost * (faults[position] == "truncated")
                heappush(
                    queue, (cost, audit + "K", position + 1, (*turns, rows[position]))
                )
                for role in ("user", "assistant"):
                    turn = (role, rows[position][1])
                    heappush(
                        queue,
                        (cost + rerole_cost, audit + "R", position + 1, (*turns, turn)),
                    )


def build_conversation_report(rows):
    """Return fault counts, cost, audit and digest for one conversation of ``(turn, role, text)``."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    messages = [(role, text) for _, role, text in rows]
    faults, (cost, audit, turns) = find_conversation_faults(
        messages
    ), find_min_cost_repair(messages)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        cost,
        audit,
        digest("\n".join(f"{role}:{text}" for role, text in turns)),
    )
