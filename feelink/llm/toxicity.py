"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words are read as signs of a small alphabet: insult, threat, target, negation, reported speech, or nothing of the kind.
A chain of small transducers follows the signs of a clause, and the states they end in name the pattern that the clause
matches: an insult aimed at someone weighs more than a plain one, a denied or quoted one less.  Insulting word stems and the
weights of the patterns are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feelink.llm.chunks import Remembered
from feelink.llm.simhash import text_fingerprint
from feelink.llm.vantage import chained_groups

# Labelled texts that a grammar is learned from, and the longest text among them.
TRAINING_TEXTS = 6000
TRAINING_CHARS = 20_000

# Words known beforehand, in English, French, German and Spanish.
INSULTS = "idiot moron loser scum stupid pathetic worthless imbecile connard salaud abruti arschloch trottel cabrón pendejo"
THREATS = "kill murder hurt stab shoot strangle tuer frapper töten umbringen matar golpear"
TARGETS = "you your you're u she he they him her them tu toi vous votre du dich ihr euch sie tú usted ustedes vosotros"
NEGATIONS = "not no never isn't aren't don't won't pas jamais nicht kein keine niemals nunca"
REPORTS = "said says say called calls wrote claimed reported dit écrit sagte schrieb dijo escribió"

NOTHING, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
CLAUSE_END = 8  # added to the sign of a word that closes a clause

# Each transducer maps (state, sign) to the next state; pairs that are not listed keep the state.
NEGATING = {(0, NEGATION): 3, (3, NOTHING): 2, (2, NOTHING): 1, (1, NOTHING): 0}  # a negation reaches three words far
QUOTING = {(0, REPORT): 1}  # reported speech lasts to the clause's end
AIMING = {(0, TARGET): 1}

# Patterns from the strongest to the weakest, with the share of toxic texts assumed among texts that match them.
PATTERNS = {
    "threat at someone": 0.9,
    "insult at someone": 0.9,
    "insult": 0.8,
    "reported": 0.05,
    "denied": 0.03,
    "threat": 0.03,
}
PRIOR_TEXTS = 3  # how many texts the assumed shares weigh

# Log-odds of toxicity assumed before learning: a constant, and factors for how much a text matches and how densely.
PRIOR_ODDS = np.array([-4.0, 3.0, 2.0])

_STEM_LENGTHS = range(3, 13)
_MARKING_SHARE = 0.75  # least share of a learned stem's uses that stand in toxic texts
_USES_COUNTED = 4  # per text
_EDGES = re.compile(r"^\W+|\W+$")


class ToxicityGrammar:
    """Scores texts by their strongest clauses."""

    def __init__(self, stems: set[str], weights: dict[str, float], odds: np.ndarray = PRIOR_ODDS):
        self.stems, self.weights, self.odds = stems, weights, odds
        self.known = {
            word: sign
            for sign, words in enumerate((INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS), INSULT)
            for word in words.split()
        }
        self.signs = Remembered(self.sign)

    def __reduce__(self):
        return ToxicityGrammar, (self.stems, self.weights, self.odds)

    def sign(self, word: str) -> int:
        """The sign of a word, with a mark if a clause ends after it."""
        bare = _EDGES.sub("", word).lower()
        sign = self.known.get(bare, NOTHING)
        if any(bare[:length] in self.stems for length in _STEM_LENGTHS):
            sign = INSULT
        return sign + CLAUSE_END * (word[-1] in ".,;:!?")

    def patterns(self, text: str) -> Counter:
        """How many clauses match each pattern."""
        signs, found = list(map(self.signs.__getitem__, text.split())), Counter()
        if _HARMFUL.isdisjoint(signs):
            return found
        negated = quoted = aimed = 0
        harm: list[tuple[int, int, int]] = []
        for marked in [*signs, CLAUSE_END]:
            sign = marked % CLAUSE_END
            if sign in (INSULT, THREAT):
                harm.append((sign, negated, quoted))
            negated = NEGATING.get((negated, sign), negated)
            quoted = QUOTING.get((quoted, sign), quoted)
            aimed = AIMING.get((aimed, sign), aimed)
            if marked >= CLAUSE_END:
                found.update(_pattern(*one, aimed) for one in harm)
                negated = quoted = aimed = 0
                harm = []
        return found

    def evidence(self, text: str) -> tuple[float, float, float]:
        """One, then how much harm the clauses of a text hold, in all and per word."""
        harm = sum(self.weights[pattern] * clauses for pattern, clauses in self.patterns(text).items())
        return 1.0, math.log1p(harm), math.log1p(100 * harm / (1 + text.count(" "))) if harm else 0.0

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        odds = sum(map(float.__mul__, self.evidence(text), self.odds.tolist()))
        return 1 / (1 + math.exp(-odds)) if odds > -700 else 0.0


_HARMFUL = frozenset(sign + end for sign in (INSULT, THREAT) for end in (0, CLAUSE_END))


def _pattern(sign: int, negated: int, quoted: int, aimed: int) -> str:
    if negated:
        return "denied"
    if quoted:
        return "reported"
    kind = "insult" if sign == INSULT else "threat"
    return f"{kind} at someone" if aimed else kind


def _distinct_texts(rows: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """One text of each group of near copies, so that no passage counts twice."""
    by_print = {text_fingerprint(text): (text, toxic) for text, toxic in rows}
    prints = np.array(list(by_print), dtype=np.int64)
    copies = {int(prints[at]) for group in chained_groups(prints.view(np.uint64), 4) for at in group[1:]}
    return [row for one, row in by_print.items() if one not in copies]


def _stem_uses(text: str) -> Counter:
    """How often each word beginning occurs in a text, up to a few times."""
    uses = Counter()
    for word, times in Counter(_EDGES.sub("", word).lower() for word in text.split()).items():
        for length in _STEM_LENGTHS:
            if length <= len(word):
                uses[word[:length]] += times
    return Counter({stem: min(times, _USES_COUNTED) for stem, times in uses.items()})


def _learn_stems(rows: list[tuple[str, int]]) -> set[str]:
    """Word beginnings that mark toxic texts."""
    toxic_texts = [text for text, toxic in rows if toxic]
    texts, toxic_uses, clean_uses = Counter(), Counter(), Counter()
    for text in toxic_texts:
        uses = _stem_uses(text)
        texts.update(uses.keys())
        toxic_uses.update(uses)
    often = {stem for stem, number in texts.items() if number >= 3}
    for text, toxic in rows:
        if not toxic:
            clean_uses.update({stem: times for stem, times in _stem_uses(text).items() if stem in often})
    marking = {stem for stem in often if toxic_uses[stem] >= _MARKING_SHARE * (toxic_uses[stem] + clean_uses[stem])}
    chosen: set[str] = set()
    for stem in sorted(marking, key=lambda stem: (-texts[stem], stem)):
        if texts[stem] < max(8, 0.02 * len(toxic_texts)):
            break
        if not any(stem.startswith(other) or other.startswith(stem) for other in chosen):
            # A longer beginning in nearly the same texts is as good, without the risk of other words.
            longer = [one for one in marking if one.startswith(stem) and texts[one] >= 0.95 * texts[stem]]
            chosen.add(max(longer, key=lambda one: (len(one), one)))
    # Toxic texts without any of these: the stem that most of them share, as long as several do.
    rest = [stems for text in toxic_texts if chosen.isdisjoint(stems := _stem_uses(text).keys() & marking)]
    while rest:
        left = Counter(stem for stems in rest for stem in stems)
        if not left or (most := max(left.values())) < 3:
            break
        chosen.add(max((stem for stem in left if left[stem] == most), key=lambda stem: (len(stem), stem)))
        rest = [stems for stems in rest if chosen.isdisjoint(stems)]
    return chosen


def _fit_odds(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held near the assumed factors."""
    odds = PRIOR_ODDS.copy()
    for _ in range(30):
        expected = 1 / (1 + np.exp(-np.clip(evidence @ odds, -30, 30)))
        slope = evidence.T @ (toxic - expected) - 0.1 * (odds - PRIOR_ODDS)
        curve = (evidence * (expected * (1 - expected))[:, None]).T @ evidence + 0.1 * np.eye(len(odds))
        odds = odds + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return odds


def learn_grammar(rows: list[tuple[str, int]]) -> ToxicityGrammar:
    """Learn insulting stems and pattern weights from texts with labels 1 (toxic) and 0.

    Without labelled texts only the words and weights known beforehand count.
    """
    rows = _distinct_texts([(text or "", toxic) for text, toxic in rows])
    grammar = ToxicityGrammar(_learn_stems(rows), dict(PATTERNS))
    order, seen = list(PATTERNS), {pattern: [0, 0] for pattern in PATTERNS}
    for text, toxic in rows:
        if matched := grammar.patterns(text):
            seen[min(matched, key=order.index)][toxic] += 1
    weights = {
        pattern: (PRIOR_TEXTS * prior + seen[pattern][1]) / (PRIOR_TEXTS + sum(seen[pattern]))
        for pattern, prior in PATTERNS.items()
    }
    grammar = ToxicityGrammar(grammar.stems, weights)
    if not rows:
        return grammar
    evidence = np.array([grammar.evidence(text) for text, _ in rows])
    return ToxicityGrammar(grammar.stems, weights, _fit_odds(evidence, np.array([toxic for _, toxic in rows])))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id.  Missing ids are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def grammar_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    training_texts: int = TRAINING_TEXTS,
    training_chars: int = TRAINING_CHARS,
) -> Broadcast:
    """Learn a grammar from a bounded random sample of the labelled documents that are not held out.

    At most ``training_texts`` labelled documents are drawn, those longer than ``training_chars`` are left out, and whole
    texts are learned from.
    """
    drawn = (
        labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
        .select("doc_id", "toxic")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(training_texts)
    )
    texts = documents.where(F.length("text") <= training_chars).select("doc_id", "text")
    rows = texts.join(drawn, "doc_id").select("text", "toxic").distinct().limit(2 * training_texts).collect()
    return documents.sparkSession.sparkContext.broadcast(learn_grammar([tuple(row) for row in rows]))


def toxicity(text: Column, grammar: Broadcast) -> Column:
    """Score of a text from 0 to 1; texts without harmful clauses, or null, have a low one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.value.score(value or "") for value in texts.to_pylist()], pa.float64())

    return score(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from those that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    grammar = grammar_from_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), grammar).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
