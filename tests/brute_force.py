"""Brute-force reference implementations of the distributed algorithms."""

import unicodedata


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def trigrams(text: str) -> set[str]:
    return {text[start : start + 3] for start in range(len(text) - 2)}


def find_similar_pairs(
    texts: dict[str, str], threshold: float
) -> dict[tuple[str, str], float]:
    """Return the trigram Jaccard similarity of each key pair at or above the threshold."""
    trigram_sets = sorted(
        (key, trigrams(text)) for key, text in texts.items() if trigrams(text)
    )
    return {
        (left_key, right_key): similarity
        for index, (left_key, left) in enumerate(trigram_sets)
        for right_key, right in trigram_sets[index + 1 :]
        if (similarity := len(left & right) / len(left | right)) >= threshold
    }


def normalize_for_search(text: str | None) -> str | None:
    decomposed = unicodedata.normalize("NFD", text or "")
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()
    cleaned = "".join(c if c.isalpha() or c.isdecimal() else " " for c in unaccented)
    return " ".join(cleaned.split()) or None


def follow_links(links: dict[str, str], node: str) -> tuple[list[str], str | None]:
    """Return the path from ``node`` and the cycle's entry node, or None if there is no cycle."""
    path = {node: None}
    while node in links:
        node = links[node]
        if node in path:
            return list(path), node
        path[node] = None
    return list(path), None


def components(edges) -> set[frozenset[str]]:
    node_components = {}
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            merged = node_components.get(src, frozenset([src])) | node_components.get(
                dst, frozenset([dst])
            )
            node_components.update(dict.fromkeys(merged, merged))
    return set(node_components.values())
