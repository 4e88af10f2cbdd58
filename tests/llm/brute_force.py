"""Brute-force reference implementations of the operators, over a dict of texts keyed by ID."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

Texts = dict[int, str | None]

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def windows(items, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def _find_repeated_positions(
    words: list[str], length: int, counts: Counter
) -> set[int]:
    repeated_starts = [
        pos for pos, window in enumerate(windows(words, length)) if counts[window] > 1
    ]
    return {pos for start in repeated_starts for pos in range(start, start + length)}


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeated_words = len(
        _find_repeated_positions(words, 5, Counter(windows(words, 5)))
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


def deduplicate_word_windows(texts: Texts, length: int) -> list[tuple]:
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    counts = Counter(
        window for words in words_by_doc.values() for window in windows(words, length)
    )
    rows = []
    for doc_id, words in words_by_doc.items():
        removed_positions = _find_repeated_positions(words, length, counts)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), deduped_text))
    return rows


def deduplicate_byte_spans(texts: Texts, length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        byte_windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for start, window in enumerate(byte_windows):
            if window in seen:
                mask[start : start + length] = b"x" * length
        seen.update(byte_windows)
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                mask.count(b"x"),
                len(re.findall(b"x+", mask)),
                deduped_bytes,
            )
        )
    return rows


def find_unambiguous_pii(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10)) for pos, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, match.start(), match.end())
        for kind, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def count_shingles(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(windows(words, 5) or [tuple(words)])


def probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        frequency
        / sum(count * max(a / p, b / q) for (a, b), count in weight_pair_counts.items())
        for (p, q), frequency in weight_pair_counts.items()
        if p and q
    )


def cluster_near_duplicates(texts: Texts, threshold: float = 0.8) -> dict[int, int]:
    shingles = {doc_id: count_shingles(text) for doc_id, text in sorted(texts.items())}
    inverted_index = defaultdict(list)
    for doc_id, counts in shingles.items():
        for shingle in counts:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }:
        low, high = sorted((clusters[a], clusters[b]))
        if (
            low != high
            and probability_jaccard(shingles[a], shingles[b]) >= threshold - 1e-9
        ):
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def find_greedy_tiles(
    item: list, doc: list, min_length: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(i: int, j: int) -> int:
        pairs = list(zip(item[i:], doc[j:]))
        return next(
            (n for n, (a, b) in enumerate(pairs) if a is None or a != b), len(pairs)
        )

    while item and doc:
        neg_length, i, j = min(
            (-get_match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        )
        length = -neg_length
        if length < min_length:
            break
        tiles.append((i, j, length))
        item[i : i + length] = doc[j : j + length] = [None] * length
    return tiles
