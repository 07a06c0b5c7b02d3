"""Plain-Python reference implementations of the corpus operators."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash

ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nulls_last(value):
    return (value is None, value)


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def compute_conversation_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((nulls_last(turn), role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        turns.sort()
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def split_normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def detect_contamination(docs, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = split_normalized_words(text)
        width = min(window, len(tokens))
        for start in range(len(tokens) - width + 1 if tokens else 0):
            item_ids_by_ngram[tuple(tokens[start : start + width])].add(
                "" if item_id is None else str(item_id)
            )
    widths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in docs:
        tokens = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(tokens) - width + 1):
                if (ngram := tuple(tokens[start : start + width])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                tuple(sorted(matched_ids)),
                0 < len(tokens) <= 20 * len(hit_positions),
            )
        )
    return results


def longest_matches(docs, items):
    """Yield each document's id and the length and first offset, in words, of its longest benchmark match."""
    tokenized_items = [split_normalized_words(text) for _, text in items]
    ngrams_by_length = {}
    for doc_id, text in docs:
        tokens = split_normalized_words(text)
        longest = 0
        start = None
        for offset in range(len(tokens)):
            while offset + (length := longest + 1) <= len(tokens):
                if length not in ngrams_by_length:
                    ngrams_by_length[length] = {
                        tuple(item[i : i + length])
                        for item in tokenized_items
                        for i in range(len(item))
                    }
                if (
                    tuple(tokens[offset : offset + length])
                    not in ngrams_by_length[length]
                ):
                    break
                longest, start = length, offset
        yield doc_id, longest, start


def compute_token_digests(docs, tokenizer):
    start, results = 0, []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        results.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    return results


def simhash(text):
    tokens = words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, radius):
    """Return pairs of keys whose fingerprints are within Hamming distance `radius`."""
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def classify_url(url, rules):
    _, has_scheme, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = host.translate(ASCII_LOWERCASE_MAP), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if has_scheme
        and (host == domain or host.endswith("." + domain))
        and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def compute_mix_targets(sizes):
    """Return each source's target size using cyclic weights 1, 2, 3, capped at three epochs."""
    weights = {
        source: i % 3 + 1 for i, source in enumerate(sorted(sizes, key=nulls_last))
    }
    capped_targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: Fraction(remaining * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 3 * sizes[source]]
        if not over_cap:
            return capped_targets | shares
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def hash_merkle_leaf(doc):
    values = (doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(digests):
    """Return the Merkle root and each leaf's inclusion proof as bottom-up (left siblings, right siblings) pairs."""
    proofs, leaves_per_node = [[] for _ in digests], 1
    while len(digests) > 1:
        sibling_groups = [
            digests[start : start + 8] for start in range(0, len(digests), 8)
        ]
        for leaf, proof in enumerate(proofs):
            group, position = divmod(leaf // leaves_per_node, 8)
            proof.append(
                (
                    "".join(sibling_groups[group][:position]),
                    "".join(sibling_groups[group][position + 1 :]),
                )
            )
        digests, leaves_per_node = [
            sha256("".join(siblings)) for siblings in sibling_groups
        ], leaves_per_node * 8
    return digests[0], proofs


def verify_merkle_rows(docs, received):
    """Yield the result of verifying each `received` row with the proof for the `docs` row at the same index."""
    leaves_by_lang = defaultdict(list)
    for doc, received_doc in zip(docs, received):
        leaves_by_lang[doc["lang"]].append(
            (
                nulls_last(doc["doc_id"]),
                hash_merkle_leaf(doc),
                hash_merkle_leaf(received_doc),
            )
        )
    leaf_groups = [
        sorted(leaves_by_lang[lang])
        for lang in sorted(leaves_by_lang, key=lambda lang: (lang is not None, lang))
    ]
    subtrees = [
        build_merkle_tree([leaf for _, leaf, _ in leaves]) for leaves in leaf_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    for leaves, (subroot, leaf_proofs), subroot_proof in zip(
        leaf_groups, subtrees, subroot_proofs
    ):
        first_proof_by_leaf = {}
        for ((_, doc_id), leaf, digest), leaf_proof in zip(leaves, leaf_proofs):
            proof = first_proof_by_leaf.setdefault(leaf, leaf_proof) + subroot_proof
            for left, right in proof:
                digest = sha256(left + digest + right)
            yield doc_id, leaf, subroot, root, sha256(
                "".join(map("".join, proof))
            ), digest, digest == root


def build_shingles(text, shingle_size):
    tokens = words((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def cluster_by_jaccard(docs, shingle_size, threshold_percent):
    """Compare all pairs and return each document's id, shingle count and the smallest id in its cluster."""
    shingles = [build_shingles(text, shingle_size) for _, text in docs]
    candidates = (
        (a, b)
        for b, right in enumerate(shingles)
        for a, left in enumerate(shingles[:b])
        if not left.isdisjoint(right)
    )
    edges = [
        (a, b)
        for a, b in candidates
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(range(len(docs)), edges)
    ids_by_root = defaultdict(list)
    for i, (doc_id, _) in enumerate(docs):
        ids_by_root[roots[i]].append(doc_id)
    return [
        (doc[0], len(shingles[i]), min(ids_by_root[roots[i]], key=nulls_last))
        for i, doc in enumerate(docs)
    ]
