"""Pure Python reference implementations of the Merkle tree and trie operators, used to verify the Spark jobs."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(document: tuple) -> str:
    doc_id, text, lang, source, n_chars = document
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's proof, which lists the left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fanout], position % fanout
            proof.append((group[:offset], group[offset + 1 :]))
        nodes, positions = [sha256(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(documents: Iterable[tuple], fanout: int = 2) -> list[tuple]:
    """Return each document with its position, leaf hash, subtree root, Merkle root and proof."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        documents, key=lambda row: (row[0] is not None, row[0], plain_leaf(row))
    ):
        rows_by_lang[row[2]].append(row)
    groups = [
        rows_by_lang[lang]
        for lang in sorted(
            rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, rows)), fanout) for rows in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (row, position, plain_leaf(row), subroot, root, proof + subroot_proof)
        for rows, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs)
        for position, (row, proof) in enumerate(zip(rows, proofs))
    ]


def reference_root_from_proof(node: str, proof: Iterable[tuple]) -> str:
    for left_siblings, right_siblings in proof:
        node = sha256(*left_siblings, node, *right_siblings)
    return node


def reference_conversations(rows: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Return each conversation's (role, text) pairs in turn order."""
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


def reference_trie(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Return one row per trie node, matching the schema of ``PrefixTrie.with_end_digests``."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]

    def build_node_row(prefix: tuple) -> tuple:
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode().split())
            for other in subtree
            if other
        )
        end_digest = sha256(
            ",".join(
                str(n)
                for n in ids_by_prefix[prefix]
                if len(conversations[n]) == len(prefix)
            )
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        counts = (
            len(ids_by_prefix[prefix]),
            parents.count(prefix),
            len(set(subtree).difference(parents)),
        )
        return (
            ids_by_prefix[prefix][0],
            len(prefix),
            parent_id,
            *counts,
            saved_tokens,
            end_digest,
        )

    return list(map(build_node_row, ids_by_prefix))
