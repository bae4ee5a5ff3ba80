"""Brute-force reference implementations used to compute expected test results."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def split(text, fold_case=False) -> list[str]:
    text = (text or "").encode().lower().decode() if fold_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingles(text, width) -> set[tuple]:
    words = split(text, fold_case=True)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def remove_duplicate_spans(docs, window=100) -> list[tuple]:
    """Remove repeated byte windows, processing documents in input order.

    Return ``(doc_id, n_bytes, kept, removed)`` for each document.
    """
    seen, rows = set(), []
    for doc_id, text in docs:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                mask[i : i + window] = b"\1" * window
            seen.add(data[i : i + window])
        cleaned = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                cleaned,
                [run.span() for run in re.finditer(b"\1+", mask)],
            )
        )
    return rows


def components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def similarity_classes(docs, width, threshold_pct) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if 100 * min(len(set_a), len(set_b))
        >= threshold_pct * max(len(set_a), len(set_b), 1)
        and 100 * (overlap := len(set_a & set_b))
        >= threshold_pct * (len(set_a) + len(set_b) - overlap)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in components(shingle_sets, edges).items()
    ]


def contamination(docs, items, width=5, threshold_pct=80) -> list[tuple]:
    benchmark = [
        (item_id, shingles(text, width))
        for item_id, text in items
        if len(split(text)) >= width
    ]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingles(text, width)) for doc_id, text in docs
        )
        for item_id, item_shingles in benchmark
        if 100 * len(item_shingles & doc_shingles) >= threshold_pct * len(item_shingles)
    ]


def quality_counts(text) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigram_starts = defaultdict(list)
    for i in range(len(words) - 2):
        trigram_starts[tuple(words[i : i + 3])].append(i)
    repeated_positions = {
        i + k
        for starts in trigram_starts.values()
        if len(starts) > 1
        for i in starts
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def unigram_scores(train_docs, docs) -> list[tuple]:
    """Return ``doc_id, n_tokens, n_known`` and the smoothed log10 probability per document."""
    counts = Counter(
        token for _, text in train_docs for token in [*split(text, True), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    rows = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*split(text, True), None]]
        score = math.fsum(math.log10((count + 0.1) / total) for count in token_counts)
        rows.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return rows


def find_rule_based_pii_spans(text) -> list[tuple]:
    """Return ``(kind, start, end)`` for each email, IP address, card number and phone number."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(value)))
        ]
        return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
