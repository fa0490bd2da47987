"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
import string
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations, permutations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tillcast.llm.byte_pairs import SPLIT_PATTERN

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_uint32_le(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_duplicates(
    texts: Mapping[int, str | None], width: int, threshold_pct: int
) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_pct * (
            len(left) + len(right) - intersection_size
        )

    return components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )


def entity_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_contamination(
    texts: Iterable[str | None],
    benchmark_items: Iterable[tuple[int | None, str | None]],
    ngram_size: int = 10,
) -> list[tuple[int, int, list[int]]]:
    """Return the word count, contaminated word count and matching benchmark item ids for each text."""

    def split_words(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ngram_index: dict[tuple[str, ...], set] = {}
    for item_id, text in benchmark_items:
        if words := split_words(text):
            for i in range(max(len(words) - ngram_size + 1, 1)):
                ngram_index.setdefault(tuple(words[i : i + ngram_size]), set()).add(
                    item_id
                )
    results = []
    ngram_lengths = set(map(len, ngram_index))
    for words in map(split_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for i in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= ids
        results.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def encode_with_reference_tokenizer(
    tokenizer_path: str, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def build_token_index(
    tokenizer_path: str, texts: Mapping[int, str | None]
) -> list[tuple[int, int, int, int]]:
    """Return each document's id, start offset, token count and CRC32. Each token sequence is terminated by token id 0."""
    rows, offset, doc_ids = [], 0, sorted(texts)
    for doc_id, token_ids in zip(
        doc_ids,
        encode_with_reference_tokenizer(tokenizer_path, map(texts.get, doc_ids)),
        strict=True,
    ):
        rows.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(pack_uint32_le([*token_ids, 0])),
            )
        )
        offset += len(token_ids) + 1
    return rows


def tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def quantise_vectors(
    vectors: Mapping[int, Sequence[float | None] | None], scale: int
) -> dict[int, list[int]]:
    return {
        vec_id: [math.floor(scale * x) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }


def top_k(
    query_ids: Iterable[int], vectors: Mapping[int, Sequence[int]], k: int
) -> list[tuple[int, int, int, int]]:
    rows = []
    for query_id in sorted(query_ids):
        dot_products = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector, strict=False))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        neighbours = sorted(
            dot_products.items(), key=lambda entry: (-entry[1], entry[0])
        )[:k]
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (vec_id, score) in enumerate(neighbours, 1)
        ]
    return rows


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Count the words, distinct words, uppercase letters, code points and symbols in a text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    return (
        len(words),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(text),
        len(re.findall("[#$%&*|]", text)),
    )


def filter_audit(
    rows: Sequence[tuple[str, str, bool, bool]], filter_codes: str
) -> list[tuple]:
    """Compute per-step statistics for every filter order, given rows of (part, failed filter codes, good, toxic)."""
    report = []
    for part in {row[0] for row in rows}:
        part_rows, steps, total_dropped = (
            [row for row in rows if row[0] == part],
            [],
            Counter(),
        )
        for order in map("".join, permutations(filter_codes)):
            remaining = part_rows
            for step, code in enumerate(order, 1):
                dropped, remaining = [row for row in remaining if code in row[1]], [
                    row for row in remaining if code not in row[1]
                ]
                n_redundant = sum(code in row[1] for row in part_rows) - len(dropped)
                dropped_by_label = sum(row[2] for row in dropped), sum(
                    row[3] for row in dropped
                )
                n_unique = sum(row[1] == code for row in part_rows)
                steps.append(
                    (
                        part,
                        order,
                        step,
                        len(remaining),
                        len(dropped),
                        n_redundant,
                        n_unique,
                        *dropped_by_label,
                    )
                )
                total_dropped[code] += len(dropped)
        report += [(*step, total_dropped[step[1][step[2] - 1]]) for step in steps]
    return sorted(report)


def one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def group_spelling_variants(
    word_counts: Mapping[str, int], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    """Return (word, canonical form, root, count, neighbour count, canonical form count) for each eligible word."""
    vocab = {
        word: n
        for word, n in word_counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in vocab if one_edit_apart(word, other)]
        for word in vocab
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-vocab[other], other))
        for word, others in neighbours.items()
        if others
    }
    canonical = {
        word: form
        for word, form in top_neighbour.items()
        if vocab[form] >= 5 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(canonical[word]) if word in canonical else word

    return sorted(
        (
            w,
            canonical.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            vocab.get(canonical.get(w)),
        )
        for w, n in vocab.items()
    )


def remove_repeated_spans(
    texts: Sequence[str | None], width: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Remove repeated sequences of `width` bytes and return the remaining bytes and removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if ngram_counts[data[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                remaining_bytes,
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return results


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def gru_step(
    drive: np.ndarray, echo: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    (candidate_x, reset_x, update_x), (candidate_h, reset_h, update_h) = np.split(
        drive, 3
    ), np.split(echo, 3)
    update_gate = sigmoid(update_x + update_h)
    state = update_gate * state + (1 - update_gate) * np.tanh(
        candidate_x + sigmoid(reset_x + reset_h) * candidate_h
    )
    return state, state


def lstm_step(
    drive: np.ndarray, echo: np.ndarray, cell_state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    candidate, input_gate, forget_gate, output_gate = np.split(drive + echo, 4)
    cell_state = sigmoid(forget_gate) * cell_state + sigmoid(input_gate) * np.tanh(
        candidate
    )
    return sigmoid(output_gate) * np.tanh(cell_state), cell_state


def run_bidirectional(
    step_fn: Callable, weights: Mapping[str, np.ndarray], inputs: np.ndarray
) -> np.ndarray:
    """Compute the outputs of a bidirectional recurrent layer for one sequence, one time step at a time."""
    outputs_by_direction = []
    for direction, stride in enumerate((1, -1)):
        outputs = [np.zeros(weights["recurrent"].shape[2])]
        state = 0
        for x in inputs[::stride]:
            input_projection = (
                weights["input"][direction] @ x + weights["gate_bias"][direction, :, 0]
            )
            output, state = step_fn(
                input_projection, weights["recurrent"][direction] @ outputs[-1], state
            )
            outputs.append(output)
        outputs_by_direction.append(outputs[1:][::stride])
    return np.hstack(outputs_by_direction)


def compute_disclosure_scores(
    texts: Sequence[str], threshold: float
) -> dict[str, float]:
    """Return each term's maximum confidence-weighted disclosure score for an email address, if at least `threshold`."""
    entity_sets = [
        frozenset(text[start:end].lower() for _, start, end in entity_spans(text))
        for text in texts
    ]
    documents = [
        (entities, frozenset(re.findall(r"[^\W_]+", text.lower())))
        for entities, text in zip(entity_sets, texts)
    ]
    total, max_scores = len(documents) + 1, Counter()
    for entity, term in {
        (entity, term)
        for entities, terms in documents
        for entity in entities
        for term in terms
    }:
        entity_doc_freq = sum(entity in entities for entities, _ in documents)
        term_doc_freq = sum(term in terms for _, terms in documents)
        cooccurrences = [
            (entities, terms)
            for entities, terms in documents
            if entity in entities and term in terms
        ]
        pmi_ratio = math.log(
            len(cooccurrences) * total / entity_doc_freq / term_doc_freq
        ) / math.log(total / entity_doc_freq)
        observed = len(set(cooccurrences)) - 1
        n_excluded = len(cooccurrences) - observed
        expected = (
            (term_doc_freq - n_excluded)
            / (total - n_excluded)
            * (entity_doc_freq - n_excluded)
        )
        if observed > expected:
            confidence = (
                1 - math.exp(observed - expected) * (expected / observed) ** observed
            )
            max_scores[term] = max(max_scores[term], pmi_ratio * confidence)
    return {term: score for term, score in max_scores.items() if score >= threshold}
