"""Brute-force reference implementations that compute the expected output of each operator."""

import re
from collections import Counter
from itertools import combinations

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def compute_mixture_targets(
    sizes: dict, weights: dict, total: float, max_epochs: float
) -> dict:
    targets, budget = dict.fromkeys(sizes, 0.0), total * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        shares = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: cap
            for source in uncapped
            if shares[source] > (cap := max_epochs * sizes[source])
        }
        if not capped:
            return targets | shares
        targets, budget, uncapped = (
            targets | capped,
            budget - sum(capped.values()),
            uncapped - set(capped),
        )
    return targets


def compute_text_stats(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 8))
    repeat_starts = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_distinct_words": len(set(tokens)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(8)}
        ),
    }


def runs(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )


def remove_repeated_spans(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        ngrams = [data[start : start + width] for start in range(len(data) - width + 1)]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        result[doc_id] = runs(removed), bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        seen.update(ngrams)
    return result


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def find_benchmark_hits(
    texts: dict, items: list[tuple], width: int = 13
) -> dict[int, tuple[int, list, list[str]]]:
    """Return the word count, matched word spans and matched benchmark item IDs for each document."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = tokenize_words(text)
        for ngram in sliding_windows(tokens, min(width, len(tokens))) if tokens else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    result = {}
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        tokens, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (
            len(tokens),
            runs(hit_positions),
            sorted(str(item) for item in matched_ids - {None}),
        )
    return result


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").translate(_LOWER))
    return frozenset(sliding_windows(tokens, min(width, len(tokens))) if tokens else [])


def links(
    shingle_sets: dict[int, frozenset], percent: int
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the pairs at or above the Jaccard similarity threshold, with their intersection and union sizes."""
    pairs = {}
    for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= percent * (
                union_size := len(left) + len(right) - intersection_size
            ):
                pairs[a, b] = intersection_size, union_size
    return pairs


def connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    findings = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])
