"""Brute-force reference implementations of the operators in plain Python. No code is shared with the library."""

import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32_of_ids(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def find_benchmark_hits(
    texts: list, items: list[tuple], window: int = 13
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matching benchmark item IDs for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in sliding_windows(words, min(window, len(words))):
                ngram_index[ngram].add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for words in map(tokenize, texts):
        matches = [
            (start, ngram)
            for size in sizes
            for start, ngram in enumerate(sliding_windows(words, size))
            if ngram in ngram_index
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in ngram_index[ngram]
            if item_id is not None
        }
        results.append((len(words), len(hit_positions), sorted(item_ids)))
    return results


def find_unrepeated_words(texts: list, size: int) -> list[list[str]]:
    """Return each text's words, excluding those covered by an n-gram that occurs more than once in the corpus."""
    tokenized_texts = list(map(words_of, texts))
    ngram_counts = Counter(
        ngram for words in tokenized_texts for ngram in sliding_windows(words, size)
    )
    results = []
    for words in tokenized_texts:
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(words, size))
            if ngram_counts[ngram] > 1
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(size)
        }
        results.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return results


def compute_base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count the words, characters in words, symbols, duplicate lines, and words in repeated 5-grams."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_repeated_words = len(words) - len(find_unrepeated_words([text], 5)[0])
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
    )


def extract_shingles(text: str | None) -> frozenset:
    words = words_of((text or "").translate(_ASCII_LOWER))
    return frozenset(sliding_windows(words, min(5, len(words))) if words else ())


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_components(
    texts: dict[int, str | None], jaccard_percent: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: frozenset(map(hash, extract_shingles(text)))
        for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if 100 * min(len(left), len(right))
        >= jaccard_percent * max(len(left), len(right), 1)
        and (100 + jaccard_percent) * len(left & right)
        >= jaccard_percent * (len(left) + len(right))
    ]
    return find_connected_components(list(shingle_sets), edges)


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    """Allocate ``budget`` by weight, redistributing the excess until no source exceeds its cap."""
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped_sources:
        scale = budget / sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in uncapped_sources
        }
        capped_sources = {
            source
            for source in uncapped_sources
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            break
        budget -= sum(targets[source] for source in capped_sources)
        uncapped_sources -= capped_sources
    return targets


def remove_recurring_template_lines(
    texts: list[str], min_documents: int, similarity_percent: int = 70
) -> list[str]:
    """Remove lines with recurring templates, found by comparing each line token by token with all lines in its leaf."""

    def mask_fields(line: str) -> str:
        tokens = words_of(line)
        masked_tokens = [
            "<#>" if re.search("[0-9@]", token) else token for token in tokens
        ]
        return " ".join(masked_tokens if set(masked_tokens) != {"<#>"} else tokens)

    leaves = defaultdict(list)
    for tokens in {
        tuple(words_of(mask_fields(line)))
        for text in texts
        for line in text.split("\n")
    }:
        leaves[len(tokens), *tokens[:2]].append(tokens)

    def extract_template(line: str) -> tuple:
        tokens = words_of(mask_fields(line))
        leaf = leaves[len(tokens), *tokens[:2]]
        rarity_keys = [
            (sum(other[pos] != token for other in leaf), pos)
            for pos, token in enumerate(tokens)
        ]
        word_ranks = [
            sorted(rarity_keys).index(key)
            for token, key in zip(tokens, rarity_keys)
            if token != "<#>"
        ]
        rank_cutoff = max(
            similarity_percent * len(tokens) / 100, 3, min(word_ranks, default=0) + 1
        )
        return tuple(
            token if sorted(rarity_keys).index(key) < rank_cutoff else None
            for token, key in zip(tokens, rarity_keys)
        )

    doc_freq = Counter(
        template
        for text in texts
        for template in set(map(extract_template, text.split("\n")))
        if template
    )
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if doc_freq[extract_template(line)] < min_documents
        )
        for text in texts
    ]
