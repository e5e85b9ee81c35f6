"""Plain Python versions of what the operators compute, for comparison."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))


def phrase_places(text: str | None, phrases: dict[str, str]) -> dict[str, list[int]]:
    words = words_of(text)
    return {
        label: [k for k in range(len(words)) if words[k : k + len(p.split())] == p.split()] for p, label in phrases.items()
    }


def personal_spans(text: str | None) -> dict[str, list[tuple[int, int]]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return {
        kind: [m.span() for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
        for kind, pattern in patterns.items()
    }


def equal_texts(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    """doc_id: (smallest doc_id with an equal text, group size, digest)."""
    spaced = [(k, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for k, text in rows]
    groups = defaultdict(list)
    for k, text in spaced:
        groups[text].append(k)
    digest = {text: hashlib.sha256(text.encode()).hexdigest() for text in groups}
    return {k: (min(groups[text]), len(groups[text]), digest[text]) for k, text in spaced}


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER_TO_LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def linked(prints: dict[int, int], max_bits: int = 3) -> dict[int, int]:
    """The smallest key that each key reaches over links of ``max_bits`` or fewer."""
    keys = sorted(prints)
    values = np.array([prints[k] for k in keys], np.uint64)
    root = {}
    for start in range(len(keys)):
        queue = [start] if keys[start] not in root else []
        while queue:
            at = queue.pop()
            if keys[at] not in root:
                root[keys[at]] = keys[start]
                near = np.flatnonzero(np.bitwise_count(values ^ values[at]) <= max_bits)
                queue.extend(k for k in near.tolist() if keys[k] not in root)
    return root


def archived(pages: list[tuple[int, str | None]]) -> dict[int, tuple[int, str, str, int | None]]:
    """page_id: (payload bytes, digest, record type, the page it refers to)."""
    largest = {}
    for k, html in pages:
        largest[html or ""] = max(k, largest.get(html or "", k))
    out = {}
    for k, html in pages:
        payload, first = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out[k] = (len(payload), digest, "response", None) if first == k else (len(payload), digest, "revisit", first)
    return out
