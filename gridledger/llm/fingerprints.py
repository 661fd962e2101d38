"""Merkle tree fingerprints: equal roots mean equal texts, and differing subtrees locate edits.

The root hashes a text's sections, a section hashes its paragraphs, and a paragraph hashes its
sentences, so edits can be located even in a single-paragraph text. A line break ends a paragraph. A
section ends at a blank line or at a content-defined boundary based on the paragraph hash, so
inserting a paragraph shifts no other section. Long sentences are likewise split into several leaves
by content-defined chunking. Every character, including whitespace, belongs to exactly one leaf.

Trees can be stored and compared later without their texts. All operations are column expressions
that need no shuffle and read no other column or row, so duplicate rows get identical results and
empty input gives empty output.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gridledger.llm.tasks import ddl_to_arrow_type, map_texts

# The arrays list the nodes in pre-order: the first 64 bits of each node's hash, its length in code
# points, and its number of descendants.
TREE_SCHEMA = "struct<root string, hashes array<long>, lengths array<int>, descendants array<int>>"
_COMPARISON_FIELDS = (
    "equal boolean, likeness double, edits array<struct<start long, length long>>"
)
COMPARISON_SCHEMA = f"struct<{_COMPARISON_FIELDS}>"
VERSIONS_SCHEMA = (
    f"struct<root string, others array<struct<root string, {_COMPARISON_FIELDS}>>>"
)

PARAGRAPHS_PER_SECTION = 4
# Sentences over LONGEST_SENTENCE code points are split into leaves within these length bounds.
LONGEST_SENTENCE = 80
SHORTEST_LEAF = 12
LONGEST_LEAF = 40
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Size of a task's LRU cache of paragraph nodes. Paragraphs over MAX_CACHED_LENGTH bypass it.
PARAGRAPH_CACHE_SIZE = 2048
MAX_CACHED_LENGTH = 8192
_PARAGRAPH = re.compile(r"[^\n]*+\n(?:\r?\n)*+|[^\n]+")
_BLANK_LINE = ("\n\n", "\n\r\n")
_SENTENCE = re.compile(r"(?s)(?=.)[^.!?。]*+[.!?。]*+\s*+")


class _MerkleNode(NamedTuple):
    """A node's full hash and the :data:`TREE_SCHEMA` arrays for its subtree."""

    digest: bytes
    hashes: list[int]
    lengths: list[int]
    descendants: list[int]


def fingerprint(text: Column | str) -> Column:
    """Build a text's Merkle tree (:data:`TREE_SCHEMA`) in linear time, treating null as empty."""
    return map_texts(text, lambda: _build_merkle_tree, TREE_SCHEMA)


def compare_fingerprints(tree: Column | str, other: Column | str) -> Column:
    """Compare two fingerprints, returning :data:`COMPARISON_SCHEMA` or null if either is null.

    ``edits`` lists the spans of the first text that are missing from the other, in zero-based code
    points. ``likeness`` is the fraction of the combined length that the texts have in common, and
    is 1 for equal texts, including empty ones. Text that was only moved or repeated changes the
    root but is not reported as an edit.
    """
    result_type = ddl_to_arrow_type(COMPARISON_SCHEMA)

    @arrow_udf(COMPARISON_SCHEMA)
    def compare_trees(trees: pa.Array, others: pa.Array) -> pa.Array:
        pairs = ((left.as_py(), right.as_py()) for left, right in zip(trees, others))
        return pa.array(
            [_compare_trees(*pair) if all(pair) else None for pair in pairs],
            result_type,
        )

    return compare_trees(tree, other)


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Fingerprint a text and compare it with each other version, as :func:`compare_fingerprints`.

    Return a :data:`VERSIONS_SCHEMA` struct. Trees stay local to the task, and paragraphs shared
    between the texts are hashed once.
    """
    result_type = ddl_to_arrow_type(VERSIONS_SCHEMA)

    @arrow_udf(VERSIONS_SCHEMA)
    def compare_versions(*columns: pa.Array) -> pa.Array:
        build_cached = lru_cache(PARAGRAPH_CACHE_SIZE)(_build_paragraph_node)

        def build_node(paragraph: str) -> _MerkleNode:
            return (
                build_cached
                if len(paragraph) <= MAX_CACHED_LENGTH
                else _build_paragraph_node
            )(paragraph)

        results = []
        for versions in zip(*columns):
            base, *trees = (
                _build_merkle_tree(value.as_py() or "", build_node)
                for value in versions
            )
            results.append(
                (
                    base["root"],
                    [(tree["root"], *_compare_trees(base, tree)) for tree in trees],
                )
            )
        return pa.array(results, result_type)

    return compare_versions(text, *others)


def _chunk_sentence(sentence: str) -> Iterator[str]:
    """Split a long sentence at the lowest four-character hash in a window after each boundary.

    Chunk boundaries resynchronize soon after an edit, even in periodic text.
    """
    start = 0
    if len(sentence) > LONGEST_SENTENCE:
        hashes = (
            np.frombuffer(sentence.encode("utf-32-le"), np.uint32) * _HASH_MULTIPLIER
        )
        for shift in (1, 2):
            hashes = (
                hashes[:-shift] ^ (hashes[:-shift] >> 15)
            ) * _HASH_MULTIPLIER + hashes[shift:]
        while start + LONGEST_LEAF < len(sentence):
            window_start = start + SHORTEST_LEAF
            boundary = window_start + int(
                hashes[window_start : start + LONGEST_LEAF].argmin()
            )
            yield sentence[start:boundary]
            start = boundary
    yield sentence[start:]


def _build_paragraph_node(text: str) -> _MerkleNode:
    """Build a paragraph's subtree. Per-level hash tags stop a leaf from forging an inner node."""
    chunks = [
        chunk
        for sentence in _SENTENCE.findall(text)
        for chunk in _chunk_sentence(sentence)
    ]
    leaf_digests = b"".join(
        [sha256(b"L" + chunk.encode()).digest() for chunk in chunks]
    )
    digest = sha256(b"P" + leaf_digests).digest()
    return _MerkleNode(
        digest,
        array("q", digest + leaf_digests)[::4].tolist(),
        [len(text), *map(len, chunks)],
        [len(chunks)] + [0] * len(chunks),
    )


def _build_parent_node(tag: bytes, children: list[_MerkleNode]) -> _MerkleNode:
    digest = sha256(tag + b"".join([child.digest for child in children])).digest()
    hashes = [array("q", digest)[0]]
    lengths = [0]
    descendants = [0]
    for child in children:
        hashes += child.hashes
        lengths += child.lengths
        descendants += child.descendants
        lengths[0] += child.lengths[0]
    descendants[0] = len(hashes) - 1
    return _MerkleNode(digest, hashes, lengths, descendants)


def _build_section_nodes(
    text: str, branch: Callable[[str], _MerkleNode]
) -> Iterator[_MerkleNode]:
    paragraph_nodes = []
    for paragraph in _PARAGRAPH.findall(text):
        paragraph_nodes.append(node := branch(paragraph))
        if (
            paragraph.endswith(_BLANK_LINE)
            or node.digest[-1] % PARAGRAPHS_PER_SECTION == 0
        ):
            yield _build_parent_node(b"S", paragraph_nodes)
            paragraph_nodes = []
    if paragraph_nodes:
        yield _build_parent_node(b"S", paragraph_nodes)


def _build_merkle_tree(
    text: str, branch: Callable[[str], _MerkleNode] = _build_paragraph_node
) -> dict:
    root = _build_parent_node(b"R", list(_build_section_nodes(text, branch)))
    return root._asdict() | {"root": root.digest.hex()}


def _compare_trees(tree: dict, other: dict) -> tuple:
    if tree["root"] == other["root"]:
        return True, 1.0, []
    edits = _find_edits(tree, other)
    changed_length = sum(length for _, length in edits + _find_edits(other, tree))
    return False, 1 - changed_length / (tree["lengths"][0] + other["lengths"][0]), edits


def _find_edits(tree: dict, other: dict) -> list[tuple[int, int]]:
    """Find spans missing from ``other``, skipping shared subtrees and merging adjacent leaves."""
    other_hashes = set(other["hashes"])
    hashes = tree["hashes"]
    lengths = tree["lengths"]
    descendants = tree["descendants"]
    edits, index, start, offset = [], 0, 0, 0
    while index < len(hashes):
        if hashes[index] in other_hashes:
            if offset > start:
                edits.append((start, offset - start))
            start = offset = offset + lengths[index]
            index += descendants[index]
        elif not descendants[index]:
            offset += lengths[index]
        index += 1
    return [*edits, (start, offset - start)] if offset > start else edits
