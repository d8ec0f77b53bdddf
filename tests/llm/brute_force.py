"""Brute-force reference implementations of the operators. A text's index is its document ID."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

from tests.llm.corpora import ascii_lower, words_of


def deduplicate_word_windows(
    texts: Sequence[str | None], window_size: int = 13
) -> list[list[str]]:
    seen, results = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[pos : pos + window_size])
            for pos in range(len(words) - window_size + 1)
        ]
        removed = {
            pos + i
            for pos, window in enumerate(windows)
            if window in seen
            for i in range(window_size)
        }
        results.append([word for pos, word in enumerate(words) if pos not in removed])
        seen.update(windows)
    return results


def remove_duplicate_substrings(
    texts: Sequence[str | None], length: int = 100
) -> list[tuple[bytes, list]]:
    """Return the remaining bytes and removed spans for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                removal_mask[pos : pos + length] = b"x" * length
            seen.add(data[pos : pos + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (kept_bytes, [match.span() for match in re.finditer(b"x+", removal_mask)])
        )
    return results


def longest_previous_match_lengths(sequences: Sequence[Sequence]) -> list[list[int]]:
    """Return, for each position, the length of the longest run from there that also starts earlier."""
    trie, lengths = {}, []
    for sequence in sequences:
        lengths.append([])
        for start in range(len(sequence)):
            node, length = trie, 0
            for item in sequence[start:]:
                length += item in node
                node = node.setdefault(item, {})
            lengths[-1].append(length)
    return lengths


def deduplicate_lines(
    texts: Sequence[str | None], min_lines: int = 1, min_bytes: int = 50
) -> list:
    lines_by_doc = [(text or "").split("\n") for text in texts]
    results = []
    for text, lines, lengths in zip(
        texts, lines_by_doc, longest_previous_match_lengths(lines_by_doc)
    ):
        removed = set()
        for pos, length in enumerate(lengths):
            passage = "\n".join(lines[pos : pos + length])
            if length >= min_lines and (
                any(map(str.isalnum, passage)) or len(passage.encode()) >= min_bytes
            ):
                removed.update(range(pos, pos + length))
        results.append(
            text
            and "\n".join(line for pos, line in enumerate(lines) if pos not in removed)
        )
    return results


def shingles(text: str | None, n: int = 5) -> set[tuple]:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[pos : pos + n])
        for pos in range(max(len(words) - n + 1, bool(words)))
    }


def jaccard_pairs(
    texts: Sequence[str | None], n: int = 5, percent: int = 75
) -> set[tuple]:
    shingle_sets = [shingles(text, n) for text in texts]
    return {
        (id_a, id_b, n_shared, len(set_a) + len(set_b) - n_shared)
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(shingle_sets), 2)
        if 100 * min(len(set_a), len(set_b)) >= percent * max(len(set_a), len(set_b), 1)
        and 100 * (n_shared := len(set_a & set_b))
        >= percent * (len(set_a) + len(set_b) - n_shared)
    }


def connected_components(n_nodes: int, edges: set[tuple]) -> list[int]:
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def contamination(
    texts: Sequence[str | None], items: Sequence[tuple], window_size: int = 13
) -> list:
    """Return the word count, matched word count and matched benchmark item IDs for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(len(words) - window_size + 1, bool(words))):
            items_by_window.setdefault(
                tuple(words[pos : pos + window_size]), set()
            ).add(item_id)
    results = []
    for words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, items_by_window)):
            for pos in range(len(words) - size + 1):
                if item_ids := items_by_window.get(tuple(words[pos : pos + size])):
                    hit_positions.update(range(pos, pos + size))
                    matched_ids |= item_ids
        results.append(
            (len(words), len(hit_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def quality_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
