"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def shingles(text: str) -> Counter:
    words = re.findall(r"[0-9a-z\xc0-῿₀-⿿぀-\U0010ffff]+", text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def near_duplicate_clusters(texts: dict[int, str]) -> dict[int, int]:
    bags = {doc_id: shingles(text) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag or [texts[doc_id]]:
            postings[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if not bags[a] or weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    return connected_components(texts, edges)


def leaks(texts: dict[int, str], items: dict[int, str]) -> list[tuple[int, int, float]]:
    shingles_by_item = {item_id: set(shingles(text)) for item_id, text in items.items()}
    return [
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in (
            (doc_id, set(shingles(text))) for doc_id, text in texts.items()
        )
        for item_id, item_shingles in shingles_by_item.items()
        if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= 0.8
    ]


def remove_repeated_substrings(
    texts: dict[int, str], length: int
) -> dict[int, tuple[bytes, list]]:
    """Remove repeated substrings and return each text's remaining bytes and removed byte ranges."""
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    hash_counts = Counter(
        hash(data[i : i + length])
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if hash_counts[hash(data[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), mask.__getitem__)
            if removed
        ]
        remaining = bytes(byte for byte, removed in zip(data, mask) if not removed)
        result[doc_id] = remaining, [(run[0], run[-1] + 1) for run in runs]
    return result
