"""Distances between sources against sums over single terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from feelink.llm import divergence
from feelink.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda one: one[0].lower(), term) for term in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    found = set()
    for lang in held.keys() | {lang for lang, _ in counts}:
        kept = [term for term, n in held[lang].items() if n >= min_documents]
        groups = {source: own for (of, source), own in counts.items() if of == lang}
        whole = sum(groups.values(), Counter())

        def share(own: Counter, term: str) -> int:
            return 1 + 10**9 * (own[term] + 2) // (sum(own[one] for one in kept) + 2 * len(kept))

        def distance(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        for source, own in groups.items():
            p = {term: share(own, term) for term in kept}
            pairs = [
                (-sum(distance(p[term], share(other, term)) for term in kept), item)
                for item, other in groups.items()
                if item != source
            ]
            q = {term: share(whole, term) for term in kept}
            typical = [(-distance(p[term], q[term]), term) for term in kept if own[term] and p[term] > q[term]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(typical, key=lambda one: (one[0], one[1].encode()))[:top])):
                found |= {(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(values)}
    return found


def test_divergence_equals_sums_over_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 40)
    monkeypatch.setattr(divergence, "NUMBERED_TOGETHER", 30)
    rnd = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ("Wort", "étÉ", "x", "\U0001f600") for b in "abcdefghijklmnopqrstuvwxyzäöü"]
    rows = [
        (
            at,
            rnd.choice((" ", "_", "1\n")).join(rnd.choices(vocabulary, [1 / (1 + one) for one in range(len(vocabulary))], k=rnd.randint(0, 60))),
            rnd.choice(("de", "fr", None)),
            rnd.choice(("a", "a", "B", "ü", "", None)),
        )
        for at in range(500)
    ]
    # Made-up odd rows: no text, a source without any term, a language too small for common terms.
    rows += [(1, None, "de", "silent"), (2, "12 34", "it", "one"), (3, "ciao", "it", "two"), (None, "ciao", "it", "two")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    expected = _expected(rows, 10, 10)
    found = [tuple(row) for row in source_divergence(documents).collect()]
    assert len(found) == len(set(found)) == len(expected)
    assert set(found) == expected
    assert source_divergence(documents.limit(0)).count() == 0
